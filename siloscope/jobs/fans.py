"""Jobs that select fan policies and train and evaluate fan controllers for each silo."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siloscope.errors import MissingInputError
from siloscope.functions.ventilation import BASELINE_BOUNDS, BASELINE_WEIGHTS
from siloscope.models import controller_search
from siloscope.operators import fan_backtest, fan_policies
from siloscope.operators.fan_backtest import (
    backtest,
    build_observation_segments,
    with_silo_settings,
    with_shared_settings,
)
from siloscope.operators.fan_policies import WEIGHTS, Policy
from siloscope.series import Series
from siloscope.session import cached
from siloscope.sources.storage import Workspace, exists
from siloscope.sources.tables import read_table, table_path

_NO_CONTROLLER_MESSAGE = "No fan controller is saved. Train one first."


def optimise_fans(
    readings: DataFrame, policies: DataFrame, workspace: Workspace
) -> DataFrame:
    """Backtest every valid policy on every silo and return the best policy per silo.

    Writes ``rejected_policies``, ``policy_totals`` and ``recommended_settings``.
    """
    segments = build_observation_segments(readings)

    def backtest_policies(candidates: list[Policy]) -> DataFrame:
        names, settings = zip(*[(name, bounds) for name, *bounds in candidates])
        totals = backtest(with_shared_settings(segments, [BASELINE_BOUNDS, *settings]))
        return totals.where("candidate > 0").select(
            "silo_id",
            F.get(F.lit(list(names)), F.col("candidate") - 1).alias("policy"),
            F.col("settings")[0].alias("on_above"),
            F.col("settings")[1].alias("off_below"),
            *fan_backtest.TOTALS,
        )

    totals = workspace.save_all(
        policy_totals=fan_policies.replay_valid_policies(policies, backtest_policies),
        rejected_policies=fan_policies.rejected_policies(policies),
    )["policy_totals"]
    sort_key = F.struct(-F.round("reward", 6), "policy")
    best_policy = F.min_by(F.struct(*totals.drop("silo_id").columns), sort_key).alias(
        "best"
    )
    recommended = totals.groupBy("silo_id").agg(best_policy).select("silo_id", "best.*")
    return workspace.save("recommended_settings", recommended)


def load_controllers(workspace: Workspace, data_dir: str | None = None) -> DataFrame:
    """Load trained controllers from ``workspace``, falling back to the table in ``data_dir``."""
    if workspace.table("controllers").exists():
        return workspace.read("controllers")
    if data_dir and exists(workspace.spark, table_path(data_dir, "fan_controllers")):
        return read_table(workspace.spark, data_dir, "fan_controllers")
    raise MissingInputError(_NO_CONTROLLER_MESSAGE)


def _get_current_controllers(controllers: DataFrame) -> DataFrame:
    if controllers.isEmpty():
        raise MissingInputError(_NO_CONTROLLER_MESSAGE)
    return fan_policies.latest_controllers(controllers)


def _simulate_with_baseline(
    readings: DataFrame, current_controllers: DataFrame
) -> Series:
    settings = F.array(F.lit(BASELINE_WEIGHTS), F.array(*WEIGHTS))
    return with_silo_settings(
        build_observation_segments(readings), current_controllers, settings
    )


def derive_thresholds(controllers: DataFrame, workspace: Workspace) -> None:
    """Write ``threshold_grid`` (by temperature) and ``device_settings`` for current controllers."""
    workspace.save_all(
        threshold_grid=fan_policies.threshold_grid(
            _get_current_controllers(controllers)
        ),
        device_settings=fan_policies.device_settings(controllers),
    )


def evaluate_controllers(
    readings: DataFrame, controllers: DataFrame, workspace: Workspace
) -> DataFrame:
    """Backtest each silo's current controller against the baseline and write ``comparison``."""
    current_controllers = _get_current_controllers(controllers)
    totals = backtest(_simulate_with_baseline(readings, current_controllers)).where(
        "candidate > 0"
    )
    joined = totals.join(current_controllers, "silo_id")
    comparison = joined.select("silo_id", "controller_id", *fan_backtest.TOTALS)
    return workspace.save("comparison", comparison)


def trace_controllers(readings: DataFrame, controllers: DataFrame) -> DataFrame:
    """Return per-step fan state and humidity for the saved controller and baseline threshold."""
    control_label = F.when(F.col("candidate") == 0, "threshold").otherwise("controller")
    trace = fan_backtest.trace(
        _simulate_with_baseline(readings, _get_current_controllers(controllers))
    )
    return trace.withColumn("candidate", control_label).withColumnRenamed(
        "candidate", "control"
    )


def train_controllers(
    readings: DataFrame,
    workspace: Workspace,
    generations: int = controller_search.GENERATIONS,
) -> DataFrame:
    """Train a controller per silo, write ``training`` and append new versions to ``controllers``."""
    segments = build_observation_segments(readings)
    with cached(segments.rows):
        trained = workspace.save(
            "training", controller_search.train(segments, generations)
        )
    saved_at = F.current_timestamp()
    controller_id = F.xxhash64("silo_id", saved_at).alias("controller_id")
    controllers = trained.select(
        controller_id, "silo_id", saved_at.alias("saved_at"), *WEIGHTS
    )
    workspace.table("controllers").append(controllers)
    return trained
