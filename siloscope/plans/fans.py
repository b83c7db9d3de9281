"""Queries that replay, compare and train fan control policies."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from siloscope.functions.ventilation import humidity_after_action
from siloscope.jobs import fans
from siloscope.models import action_values
from siloscope.operators import fan_policies, fan_replay
from siloscope.operators.cleaning import READING_ID
from siloscope.series import Series
from siloscope.sources.storage import Workspace
from siloscope.sources.tables import read_readings, read_table


def _load_fan_series(spark: SparkSession, data_dir: str) -> Series:
    return fan_replay.fan_series(read_readings(spark, data_dir))


def fan_baseline_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the baseline humidity threshold policy step by step over historical readings."""
    return fan_replay.baseline_steps(_load_fan_series(spark, data_dir))


def fan_response_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the humidity one step after each reading, with the fan on and off."""
    return fan_replay.steps(_load_fan_series(spark, data_dir)).select(
        *READING_ID,
        "humidity",
        "next_humidity",
        humidity_after_action(fan_on=True).alias("humidity_if_on"),
        humidity_after_action(fan_on=False).alias("humidity_if_off"),
    )


def hysteresis_fan_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and duration of simulated fan runs under each hysteresis policy."""
    replay_fn = partial(fan_replay.fan_runs, _load_fan_series(spark, data_dir))
    return fan_policies.replay_valid_policies(
        read_table(spark, data_dir, "fan_policies"), replay_fn
    )


def fan_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hysteresis policy with the baseline on historical humidity (open loop)."""
    replay_fn = partial(fan_replay.compare_policies, _load_fan_series(spark, data_dir))
    return fan_policies.replay_valid_policies(
        read_table(spark, data_dir, "fan_policies"), replay_fn
    )


def fan_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute operating cost and unventilated humid time over a grid of on/off thresholds."""
    return fan_replay.sweep_thresholds(_load_fan_series(spark, data_dir))


def timed_fan_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate fan runs that last eight minutes once triggered, with a five-minute cooldown."""
    return fan_replay.timed_runs(read_readings(spark, data_dir))


def controller_threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved controller's on/off humidity thresholds at four temperatures."""
    return fan_policies.threshold_grid(read_table(spark, data_dir, "fan_controllers"))


def recommended_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive on/off thresholds and the hysteresis band from each silo's latest controller."""
    settings = fan_policies.device_settings(
        read_table(spark, data_dir, "fan_controllers")
    )
    return Workspace.fresh(spark, "thresholds").save("device_settings", settings)


def fan_action_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the action values (Q-values) of fan on and fan off at each humidity level."""
    policy = action_values.learn_action_values(
        fan_replay.steps(_load_fan_series(spark, data_dir)).rows
    )
    return Workspace.fresh(spark, "action-values").save("policy", policy)


def fan_optimization_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each silo's best hysteresis policy in a closed-loop backtest against the baseline."""
    policies = read_table(spark, data_dir, "fan_policies")
    workspace = Workspace.fresh(spark, "fan-settings")
    return fans.optimise_fans(read_readings(spark, data_dir), policies, workspace)


def fan_controller_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each silo's saved controller in a closed-loop backtest against the baseline."""
    controllers = read_table(spark, data_dir, "fan_controllers")
    workspace = Workspace.fresh(spark, "fan-evaluation")
    return fans.evaluate_controllers(
        read_readings(spark, data_dir), controllers, workspace
    )


def fan_control_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fan state and resulting humidity at each step of the controller evaluation."""
    controllers = read_table(spark, data_dir, "fan_controllers")
    return fans.trace_controllers(read_readings(spark, data_dir), controllers)


def fan_controller_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear controller per silo and return it with its reward and the baseline reward."""
    workspace = Workspace.fresh(spark, "fan-training")
    return fans.train_controllers(read_readings(spark, data_dir), workspace)
