"""Read raw telemetry and store results."""
