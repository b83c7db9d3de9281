"""Fleet-wide linear model for direct multi-step forecasting over a long horizon.

The features are a series' recent bins relative to the latest one (the forecast origin), plus the
time of day. The model predicts the change from the origin at each step, so errors do not compound
across steps and silos with different baselines can share training data. Like the next-reading
model, it is solved in closed form from a single matrix of summed cross-products.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siloscope.functions.clock import BIN, DAY, period_start
from siloscope.operators.sequences import histories
from siloscope.settings import CLIMATE
from siloscope.tasks import (
    to_matrix,
    to_vectors,
    create_small_dataframe,
    sum_over_partitions,
)

# Ridge penalty: shrinks the weights as if this many average examples had shown no change.
PRIOR_EXAMPLES = 20

_DAILY_HARMONICS = np.array([1, 2])


def _build_features(lookbacks: np.ndarray, origins: np.ndarray) -> np.ndarray:
    """Build the feature matrix from (example, bin, sensor) values and origin bin indices."""
    relative = (lookbacks[:, :-1] - lookbacks[:, -1:]).reshape(len(lookbacks), -1)
    angles = (
        2 * np.pi * (origins % (DAY // BIN))[:, None] * _DAILY_HARMONICS / (DAY // BIN)
    )
    return np.column_stack(
        [relative, np.sin(angles), np.cos(angles), np.ones(len(origins))]
    )


def _with_bin_positions(bins: DataFrame) -> DataFrame:
    """Add each bin's 1-based position in its silo (``up_to``) and the bins remaining (``after``)."""
    silo_window = Window.partitionBy("silo_id")
    first_bin = F.min("bin").over(silo_window)
    last_bin = F.max("bin").over(silo_window)
    return bins.withColumns(
        {"up_to": F.col("bin") - first_bin + 1, "after": last_bin - F.col("bin")}
    )


@dataclass(frozen=True)
class OutlookModel:
    """Linear forecaster. ``weights`` has a row per feature and a column per (step, sensor)."""

    lookback: int
    horizon: int
    weights: np.ndarray

    @classmethod
    def fit(cls, bins: DataFrame, lookback: int, horizon: int) -> "OutlookModel":
        """Fit on regularly spaced ``bins``, holding out each silo's last ``horizon`` bins.

        With no training examples, all weights are 0 and the forecast repeats the origin's values.
        """
        n_features = _build_features(
            np.zeros((1, lookback, len(CLIMATE))), np.zeros(1)
        ).shape[1]
        shape = n_features, n_features + horizon * len(CLIMATE)

        def sum_cross_products(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            total = np.zeros(shape)
            for batch, windows in histories(batches, lookback + horizon, CLIMATE):
                past, future = np.split(windows, [lookback], axis=1)
                features = _build_features(past, batch["bin"].to_numpy() - horizon - 1)
                deltas = (future - past[:, -1:]).reshape(len(features), -1)
                total += features.T @ np.hstack([features, deltas])
            return total

        # Each row represents the training example that ends at the previous bin.
        is_training_row = (F.col("up_to") > lookback + horizon) & (
            F.col("after") + 1 >= horizon
        )
        rows = _with_bin_positions(bins).sortWithinPartitions("silo_id", "bin")
        rows = rows.select(is_training_row.alias("wanted"), "bin", *CLIMATE)
        sums = sum_over_partitions(rows, sum_cross_products, np.prod(shape)).reshape(
            shape
        )
        gram, cross = np.hsplit(sums, [n_features])
        ridge = np.diag(gram) * PRIOR_EXAMPLES / max(gram[-1, -1], 1) + 1e-6
        return cls(lookback, horizon, np.linalg.solve(gram + np.diag(ridge), cross))

    @classmethod
    def load(cls, table: DataFrame) -> "OutlookModel":
        """Load a model from a DataFrame produced by :meth:`table`."""
        row = table.first()
        return cls(row.lookback, row.horizon, np.array(row.weights))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a single-row DataFrame."""
        row = self.lookback, self.horizon, self.weights.tolist()
        return create_small_dataframe(
            spark, [row], "lookback int, horizon int, weights array<array<double>>"
        )

    def predict(self, lookbacks: np.ndarray, origins: np.ndarray) -> np.ndarray:
        deltas = _build_features(lookbacks, origins) @ self.weights
        return lookbacks[:, -1:] + deltas.reshape(
            len(origins), self.horizon, len(CLIMATE)
        )

    def forecast(self, bins: DataFrame) -> DataFrame:
        """Forecast every step from two origins per silo, skipping any without a full lookback.

        The 'live' ``kind`` starts at the last bin. 'holdout' starts one horizon earlier, so its
        rows also include the actual values, which were excluded from training.
        """

        @F.arrow_udf("array<double>")
        def predict_batch(lookbacks: pa.Array, origins: pa.Array) -> pa.Array:
            past = to_matrix(lookbacks, len(CLIMATE)).reshape(
                -1, self.lookback, len(CLIMATE)
            )
            return to_vectors(
                self.predict(past, origins.to_numpy()).reshape(len(origins), -1)
            )

        step = F.col("step")
        origin_offsets = F.create_map(*map(F.lit, ["live", 0, "holdout", self.horizon]))
        sorted_bins = F.sort_array(
            F.collect_list(F.struct("bin", F.array(*CLIMATE).alias("values")))
        )
        lookback = F.slice("recent", F.col("known") - self.lookback + 1, self.lookback)
        steps = (
            _with_bin_positions(bins)
            .where(F.col("after") < self.lookback + self.horizon)
            .groupBy("silo_id")
            .agg(F.max("bin").alias("last_bin"), sorted_bins["values"].alias("recent"))
            .select("*", F.explode(origin_offsets).alias("kind", "back"))
            .withColumn("origin", F.col("last_bin") - F.col("back"))
            .withColumn("known", F.size("recent") - F.col("back"))
            .where(F.col("known") >= self.lookback)
            .withColumn("path", predict_batch(F.flatten(lookback), "origin"))
            .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(self.horizon))))
        )
        actual = F.get("recent", F.col("known") + step - 1)
        return steps.select(
            "silo_id",
            "kind",
            step,
            period_start(F.col("origin") + step, BIN).alias("ts"),
            *[actual[index].alias(name) for index, name in enumerate(CLIMATE)],
            *[
                F.get("path", (step - 1) * len(CLIMATE) + index).alias(
                    f"{name}_predicted"
                )
                for index, name in enumerate(CLIMATE)
            ],
        )
