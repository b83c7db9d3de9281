"""Thresholds and parameters shared by devices and analyses."""

CLIMATE = ("temperature", "humidity")
SENSORS = (*CLIMATE, "gas_value")
MEASURES = (*SENSORS, "motion")

# Maps each cloud channel field to the measurement it contains.
CHANNEL_FIELDS = {
    "field1": "temperature",
    "field2": "humidity",
    "field3": "gas_value",
    "field4": "motion",
}

# Device rules: thresholds that must be exceeded and intervals that must have elapsed.
FAN_HUMIDITY = 50.0
ALARM_HUMIDITY = 60.0
ALARM_GAS = 90
NOTIFICATION_COOLDOWN_MS = 60_000
UPLOAD_INTERVAL_MS = 20_000

# Early-warning thresholds: 60% of the gas alarm and 85% of the humidity alarm.
WARNING_GAS = 54.0
WARNING_HUMIDITY = 51.0

# Mold grows within this temperature range, at or above this humidity.
MOLD_TEMPERATURE = (20.0, 40.0)
MOLD_HUMIDITY = 65.0

# Anomaly detection: the expected fraction of anomalous readings.
CONTAMINATION = 0.05

# Forecasting: resampling interval, horizon in bins (48 hours), lookback in readings, train split.
BIN_MINUTES = 20
FORECAST_STEPS = 144
LOOKBACK = 72
TRAIN_SHARE = 0.8

SEED = 42
