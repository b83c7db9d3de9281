"""Telemetry transformations that take and return DataFrames or series."""
