"""Isolation forest anomaly detectors, trained per silo or fleet-wide.

Each tree samples independently from all readings of its silo or fleet, and only the sampled
readings are shuffled to the task that builds it. All readings are scored.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siloscope.errors import MissingInputError
from siloscope.models import isolation
from siloscope.models.isolation import N_TREES, TREE_SAMPLES
from siloscope.operators.features import FEATURES, MIN_DEVIATION
from siloscope.series import Series
from siloscope.session import repartition_by_keys
from siloscope.settings import SEED
from siloscope.sources.storage import Workspace
from siloscope.tasks import ascending, extend_schema, apply_per_group, apply_per_cogroup

_NODE_SCHEMA = (
    "tree_id int, node_id int, depth int, feature int, threshold double, n_samples int"
)
_FEATURE_STRUCT = f"struct<{', '.join(f'{name}: double' for name in FEATURES)}>"
_MODEL_SCHEMA = f"struct<n_readings: bigint, mean: {_FEATURE_STRUCT}, deviation: {_FEATURE_STRUCT}, forest: binary>"


def _values(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([rows[name].to_numpy() for name in FEATURES])


def _to_feature_matrix(rows: pa.Table | pa.RecordBatch, scaler: dict) -> np.ndarray:
    """Return the standardised feature matrix for ``rows``.

    Values are rounded first so that trees do not split on floating-point noise.
    """
    mean, stddev = (
        [scaler[stat][name] for name in FEATURES] for stat in ("mean", "deviation")
    )
    scale = np.where(np.less(stddev, MIN_DEVIATION), np.inf, stddev)
    return (_values(rows).round(9) - mean) / scale


def _make_score_fn(model: dict) -> Callable[[pa.Table | pa.RecordBatch], np.ndarray]:
    scorer = isolation.Scorer(isolation.from_bytes(model["forest"]))
    return lambda rows: scorer.raw_scores(_to_feature_matrix(rows, model))


def _fit_local_scaler(rows: pa.Table) -> dict:
    """Compute the same statistics as ``fit_scaler`` on an in-memory Arrow table."""
    values = _values(rows)
    stddev = values.std(axis=0) * (np.ptp(values, axis=0) > 0)
    return {
        "n_readings": len(rows),
        "mean": dict(zip(FEATURES, values.mean(axis=0))),
        "deviation": dict(zip(FEATURES, stddev)),
    }


def detect_in_unsplit_silos(
    features: Series, contamination: float, seed: int = SEED
) -> DataFrame:
    """Scale, fit, score and compute the cutoff in one pass, for silos not split into segments.

    Adds ``raw_score`` and the silo's ``cutoff`` to every row, and ``model`` to one row per silo.
    ``model`` is a single-element array because Arrow would otherwise serialise every field of a
    null struct for each row.
    """

    def fit_and_score(silo: pa.Table) -> pa.Table:
        silo = ascending(silo, "position")
        scaler = _fit_local_scaler(silo)
        points = _to_feature_matrix(silo, scaler)
        forest = isolation.build_forest(
            points, isolation.draw_samples(len(silo), seed), seed
        )
        scores = isolation.Scorer(forest).raw_scores(points)
        model = pa.array([[scaler | {"forest": isolation.to_bytes(forest)}]])
        new_columns = {
            "raw_score": scores,
            "cutoff": np.full(len(silo), np.quantile(scores, contamination)),
            "model": pa.concat_arrays([model, pa.nulls(len(silo) - 1, model.type)]),
        }
        return pa.table(dict(zip(silo.column_names, silo.columns)) | new_columns)

    columns_ddl = f"raw_score double, cutoff double, model array<{_MODEL_SCHEMA}>"
    return apply_per_group(
        features.rows,
        features.parts,
        fit_and_score,
        extend_schema(features.rows.schema, columns_ddl),
    )


def fit_forests(features: Series, scalers: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a ``forest`` to each silo's scaler, matching what :func:`detect_in_unsplit_silos` fits.

    Sample indices depend only on the seed and the silo's row count, so each segment can select
    its sampled rows independently.
    """

    def select_sampled_rows(segment: pa.Table) -> pa.Table:
        samples = isolation.draw_samples(segment["length"][0].as_py(), seed)
        return segment.filter(np.isin(segment["position"].to_numpy() - 1, samples))

    def fit_forest(sampled: pa.Table, scalers: pa.Table) -> pa.Table:
        sampled, (scaler,) = ascending(sampled, "position"), scalers.to_pylist()
        samples = isolation.draw_samples(scaler["n_readings"], seed)
        row_indices = np.searchsorted(sampled["position"].to_numpy() - 1, samples)
        forest = isolation.build_forest(
            _to_feature_matrix(sampled, scaler), row_indices, seed
        )
        return scalers.append_column("forest", [[isolation.to_bytes(forest)]])

    sampled = repartition_by_keys(
        apply_per_group(
            features.rows, features.parts, select_sampled_rows, features.rows.schema
        ),
        "silo_id",
    )
    schema = extend_schema(scalers.schema, "forest binary")
    return apply_per_cogroup(sampled, scalers, ["silo_id"], fit_forest, schema)


def score_per_silo(features: Series, forests: DataFrame) -> Series:
    """Add ``raw_score`` to each reading, using its silo's model from :func:`fit_forests`.

    The number of forests scales with the fleet, so they are shuffled to their segments rather
    than broadcast.
    """

    def score_segment(rows: pa.Table, models: pa.Table) -> pa.Table:
        (model,) = models.to_pylist()
        return rows.append_column("raw_score", [_make_score_fn(model)(rows)])

    rows = repartition_by_keys(features.rows, *features.parts)
    models = features.per_segment(forests)
    schema = extend_schema(rows.schema, "raw_score double")
    return features.with_rows(
        apply_per_cogroup(rows, models, features.parts, score_segment, schema)
    )


def node_table(forests: DataFrame) -> DataFrame:
    """Explode serialised forests into one row per node, keeping the other columns."""

    @F.arrow_udf(f"array<struct<{_NODE_SCHEMA}>>")
    def deserialise_nodes(blobs: pa.Array) -> pa.Array:
        forests = [isolation.from_bytes(blob.as_py()) for blob in blobs]
        nodes = np.concatenate(forests)
        names = isolation.NODE.names
        fields = [
            nodes[name].astype("f8" if name == "threshold" else "i4") for name in names
        ]
        offsets = np.cumsum([0, *map(len, forests)])
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, names)
        )

    is_internal = F.col("feature") != isolation.LEAF
    other_columns = forests.drop("forest").columns
    return forests.select(*other_columns, F.inline(deserialise_nodes("forest"))).select(
        *other_columns,
        "tree_id",
        "node_id",
        "depth",
        F.get(F.lit(list(FEATURES)), "feature").alias("feature"),
        F.when(is_internal, F.col("threshold")).alias("threshold"),
        F.when(is_internal, 2 * F.col("node_id") + 1).alias("left_id"),
        F.when(is_internal, 2 * F.col("node_id") + 2).alias("right_id"),
        "n_samples",
    )


def sample_tree_candidates(
    readings: DataFrame, n_readings: int, seed: int = SEED
) -> DataFrame:
    """Draw an independent uniform sample per ``tree_id``, about twice the size the tree needs.

    Each (reading, tree) pair is an independent Bernoulli trial. A single hash gives a geometric
    draw of the first tree to select a reading, which filters out nearly all readings without
    evaluating their trials individually.
    """

    def uniform_hash(trial: Column) -> Column:
        hashed = F.xxhash64("silo_id", "entry_id", F.lit(seed), trial)
        return F.shiftrightunsigned(hashed, 11) / 2**53

    fraction = min(2 * TREE_SAMPLES / n_readings, 1)
    n_skipped = F.log1p(-uniform_hash(F.lit(-1))) / (
        math.log1p(-fraction) if fraction < 1 else -math.inf
    )
    first_tree_id = F.col("_first")
    tree_id = F.col("tree_id")
    return (
        readings.withColumn("_first", F.floor(n_skipped))
        .where(first_tree_id < N_TREES)
        .withColumn("tree_id", F.explode(F.sequence(first_tree_id, F.lit(N_TREES - 1))))
        .where((tree_id == first_tree_id) | (uniform_hash(tree_id) < fraction))
        .drop("_first")
    )


def fit_fleet_forest(
    features: DataFrame, scaler: DataFrame, seed: int = SEED
) -> DataFrame:
    """Fit a ``forest`` on all ``features`` and add it to their single-row scaler.

    Each tree is built in a separate group. Returns no rows if ``features`` is empty.
    """
    scaler_stats = scaler.first().asDict(recursive=True)

    def fit_tree(candidates: pa.Table) -> pa.Table:
        tree_id = candidates["tree_id"][0].as_py()
        points = _to_feature_matrix(
            ascending(candidates, "silo_id", "entry_id"), scaler_stats
        )
        sample = isolation.draw_samples(len(points), seed + tree_id, n_trees=1)
        tree = isolation.build_forest(points, sample, seed + tree_id)
        tree["tree_id"] = tree_id
        return pa.table({"nodes": [tree.tobytes()]})

    candidates = repartition_by_keys(
        sample_tree_candidates(features, max(scaler_stats["n_readings"], 1), seed),
        "tree_id",
    )
    trees = apply_per_group(
        candidates, ["tree_id"], fit_tree, StructType.fromDDL("nodes binary")
    )
    nodes = np.frombuffer(
        b"".join(trees.toArrow()["nodes"].to_pylist()), isolation.NODE
    )
    forest = isolation.to_bytes(np.sort(nodes, order=["depth", "tree_id", "node_id"]))
    return scaler.where("n_readings > 0").withColumn("forest", F.lit(forest))


@dataclass(frozen=True)
class FleetDetector:
    """A saved scaler, forest and cutoff shared by all silos.

    They are stored in a single row so that retraining replaces all three together. The forest is
    small enough to broadcast: at most 200 trees of 511 nodes, under 2 MB.
    """

    model: Broadcast

    @classmethod
    def load(cls, workspace: Workspace, name: str = "detector") -> "FleetDetector":
        table = workspace.table(name)
        if not table.exists():
            raise MissingInputError(
                f"No detector is saved in {workspace.root}. Train one first."
            )
        row = table.read().first()
        return cls(
            workspace.spark.sparkContext.broadcast(row.asDict(True) if row else {})
        )

    @property
    def cutoff(self) -> Column:
        return F.lit(self.model.value.get("cutoff"))

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``raw_score``. Returns no rows if the detector was trained on empty data."""
        model = self.model

        @F.arrow_udf("double")
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            score_fn = _make_score_fn(model.value)
            for batch in batches:
                yield pa.array(score_fn(pa.RecordBatch.from_struct_array(batch)))

        scorable = features if model.value else features.limit(0)
        return scorable.withColumn("raw_score", score_batches(F.struct(*FEATURES)))
