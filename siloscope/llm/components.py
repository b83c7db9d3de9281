"""Connected components of a graph represented as an edge list (``a``, ``b``)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siloscope.session import broadcast_if_small, checkpoint

EDGES_PER_TASK = 250_000


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge new edges into ``roots`` and return the smallest index in each node's component."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` in ``edges`` with a ``label``, its component's representative node.

    Each pass contracts every node into its neighbour with the lowest random priority, shrinking
    even long chains by a constant factor (Lacki, Mirrokni and Wlodarczyk, 2018). Partial
    aggregation handles high-degree nodes like any other. Once at most ``links_per_task`` edges
    remain, union-find labels the rest. Every pass is checkpointed.
    """
    leaders_by_pass = []
    edges = checkpoint(edges.select("a", "b").distinct())
    while edges.count() > links_per_task:
        leaders_by_pass.append(
            checkpoint(_select_leaders(edges, seed=len(leaders_by_pass)))
        )
        edges = checkpoint(_contract_edges(edges, leaders_by_pass[-1]))

    labels = checkpoint(
        edges.coalesce(1).mapInArrow(
            _label_remaining_components, "node bigint, label bigint"
        )
    )
    for leaders in reversed(leaders_by_pass):
        joined = leaders.join(
            broadcast_if_small(labels.toDF("leader", "label")), "leader", "left"
        )
        labels = checkpoint(
            joined.select("node", F.coalesce("label", "leader").alias("label"))
        )
    return labels


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def priority(node):
        return F.xxhash64(node, F.lit(seed))

    edge_leader = F.when(priority("a") <= priority("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), edge_leader.alias("leader")
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", priority("leader")).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    leaders = broadcast_if_small(leaders)
    return (
        edges.join(leaders.toDF("a", "of_a"), "a")
        .join(leaders.toDF("b", "of_b"), "b")
        .where(F.col("of_a") != F.col("of_b"))
        .select(
            F.least("of_a", "of_b").alias("a"), F.greatest("of_a", "of_b").alias("b")
        )
        .distinct()
    )


def _label_remaining_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = union_components(np.arange(len(nodes)), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "label": nodes[roots]})
