"""Synthetic readings for running the fan jobs before a silo has any history."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siloscope.functions.clock import MILLISECOND, period_start
from siloscope.settings import SEED, UPLOAD_INTERVAL_MS

# Per sensor: mean, amplitude, number of cycles in the series, noise standard deviation.
WAVE_PARAMS = {
    "temperature": (25.0, 8.0, 2, 1.0),
    "humidity": (40.0, 20.0, 4, 3.0),
    "gas_value": (40.0, 0.0, 0, 10.0),
}


def generate_synthetic_readings(
    spark: SparkSession, n_readings: int = 5000, n_silos: int = 1, noise: float = 1.0
) -> DataFrame:
    """Generate ``n_readings`` noisy sine-wave readings per silo, one per upload interval."""
    step = F.col("id") % n_readings
    phase = 2 * math.pi * step / max(n_readings - 1, 1)

    def build_sensor_column(seed: int, sensor: str) -> Column:
        mean, amplitude, n_cycles, stddev = WAVE_PARAMS[sensor]
        value = (
            mean + amplitude * F.sin(phase * n_cycles) + noise * stddev * F.randn(seed)
        )
        return value.alias(sensor)

    return spark.range(n_readings * n_silos).select(
        F.floor(F.col("id") / n_readings).alias("silo_id"),
        (step + 1).alias("entry_id"),
        period_start(step, UPLOAD_INTERVAL_MS * MILLISECOND).alias("ts"),
        *[
            build_sensor_column(seed, sensor)
            for seed, sensor in enumerate(WAVE_PARAMS, SEED)
        ],
        F.lit(0).alias("motion"),
    )
