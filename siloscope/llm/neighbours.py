"""Cosine nearest-neighbour search that shuffles queries to the inverted lists they probe."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siloscope.llm.dimension_scan import (
    MAX_SQUARED_DISTANCE,
    top_k_per_query,
    scan_list,
)
from siloscope.llm.relational import bounded_sample
from siloscope.llm.vector_index import (
    BLOCK_ROWS,
    IndexGeometry,
    VectorIndex,
    l2_normalise,
    filter_valid_vectors,
)
from siloscope.session import checkpoint
from siloscope.tasks import to_matrix, to_vectors, chunk_slices, apply_per_cogroup

_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"
_TILE_KEYS = ["list_id", "member_part", "query_part"]


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.98,
    trial_queries: int = 256,
    epsilon: float = 2.1,
    tile_rows: int = 4096,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of ``queries`` (``vec_id``, ``embedding``).

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact cosine similarity.
    The number of probed lists is tuned to reach the target ``recall`` on a sample of at most
    ``trial_queries`` queries. Each query scans its nearest list first, and the resulting distance
    bound prunes most candidates in the other lists early. Lists with many members or queries are
    split into tiles of about ``tile_rows`` of each, so neither side is broadcast or collected.

    A query never matches its own id, and gets fewer than ``k`` rows if there are too few
    candidates. Ties go to the smaller ``vec_id``, and duplicate rows count once. Queries with
    invalid vectors produce no rows, and an empty index yields an empty result. Other columns are
    ignored.
    """
    geometry = index.geometry
    members = checkpoint(_limit_duplicate_vectors(index.entries, k + 1))
    valid_queries = checkpoint(
        filter_valid_vectors(queries)
        .where(F.size("vector") == geometry.dimensions)
        .groupBy(F.col("vec_id").alias("query_id"))
        .agg(F.min("vector").alias("vector"))
    )
    sample = bounded_sample(valid_queries, "query_id", trial_queries).toArrow()
    n_probes = _probes_for_recall(members, sample, geometry, k, recall)
    routed = checkpoint(_with_probe_lists(valid_queries, geometry, n_probes))

    def scan(probes: DataFrame) -> DataFrame:
        scan_tile = partial(scan_list, geometry=geometry, k=k, epsilon=epsilon)
        tiles = _assign_tiles(probes, members, tile_rows)
        return apply_per_cogroup(
            *tiles, _TILE_KEYS, scan_tile, StructType.fromDDL(_RESULT_SCHEMA)
        )

    def explode_probes(
        df: DataFrame, start: int, count: int, limit: Column
    ) -> DataFrame:
        list_id = F.explode(F.slice("lists", start, count)).alias("list_id")
        return df.select("query_id", "vector", limit.alias("limit"), list_id)

    first_pass = checkpoint(
        _select_top_k(
            scan(explode_probes(routed, 1, 1, F.lit(MAX_SQUARED_DISTANCE))), k
        )
    )
    with_kth_score = routed.join(
        first_pass.where(F.col("rank") == k), "query_id", "left"
    )
    distance_bound = F.coalesce(2 - 2 * F.col("score"), F.lit(MAX_SQUARED_DISTANCE))
    second_pass = scan(explode_probes(with_kth_score, 2, n_probes, distance_bound))
    return _select_top_k(first_pass.drop("rank").unionByName(second_pass), k)


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    other_cols = candidates.drop("query_id").columns
    return candidates.select("query_id", rank.alias("rank"), *other_cols).where(
        F.col("rank") <= k
    )


def _limit_duplicate_vectors(entries: DataFrame, max_ids: int) -> DataFrame:
    """Keep the ``max_ids`` smallest ids per distinct vector, as the rest always lose the tie."""
    id_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    top_ranked = entries.withColumn("place", id_rank).where(F.col("place") <= max_ids)
    return top_ranked.dropDuplicates(["vector", "vec_id"]).drop("place")


def _with_probe_lists(
    queries: DataFrame, geometry: IndexGeometry, n_probes: int
) -> DataFrame:
    @F.arrow_udf("array<int>")
    def nearest_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for chunk in chunk_slices(len(vectors), BLOCK_ROWS):
                list_ids = geometry.lists_by_nearness(
                    to_matrix(vectors[chunk], geometry.dimensions)
                )
                yield to_vectors(list_ids[:, :n_probes].astype(np.int32))

    return queries.withColumn("lists", nearest_lists("vector"))


def _assign_tiles(
    probes: DataFrame, members: DataFrame, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Add tile keys to both sides so each (probe, member) pair of a list is in exactly one tile."""

    def count_parts(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("list_id").agg(
            F.ceil(F.count("*") / tile_rows).alias(f"{side}_parts")
        )

    # Safe to broadcast: one row per list, and the index's training sample bounds the list count.
    grid = F.broadcast(
        checkpoint(
            count_parts(probes, "query").join(count_parts(members, "member"), "list_id")
        )
    )

    def add_tile_keys(df: DataFrame, key: str, side: str, other_side: str) -> DataFrame:
        return (
            df.join(grid, "list_id")
            .withColumn(
                f"{side}_part", F.pmod(F.xxhash64(key), F.col(f"{side}_parts")) + 1
            )
            .withColumn(
                f"{other_side}_part",
                F.explode(F.sequence(F.lit(1), f"{other_side}_parts")),
            )
            .drop("query_parts", "member_parts")
        )

    return add_tile_keys(probes, "query_id", "query", "member"), add_tile_keys(
        members, "vec_id", "member", "query"
    )


def _probes_for_recall(
    members: DataFrame, sample: pa.Table, geometry: IndexGeometry, k: int, recall: float
) -> int:
    """Estimate the probe count for the target recall by brute-force search on sample queries."""
    query_ids = sample["query_id"].to_numpy()
    vectors = l2_normalise(to_matrix(sample["vector"], geometry.dimensions))

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (
                batch[chunk] for chunk in chunk_slices(len(batch), 4 * BLOCK_ROWS)
            ):
                vec_ids = rows["vec_id"].to_numpy()
                scores = (
                    vectors
                    @ l2_normalise(to_matrix(rows["vector"], geometry.dimensions)).T
                )
                scores[query_ids[:, None] == vec_ids] = -np.inf
                kth = max(len(rows) - k, 0)
                thresholds = np.maximum(
                    np.partition(scores, kth, axis=1)[:, kth, None], -2
                )
                query, row = np.nonzero(scores >= thresholds)
                pairs = {
                    "query_id": query,
                    "vec_id": vec_ids[row],
                    "score": scores[query, row],
                }
                top_k = top_k_per_query(*pairs.values(), k)
                yield pa.record_batch(
                    pairs | {"list_id": rows["list_id"].take(row)}
                ).take(top_k)

    candidates = members.select("vec_id", "vector", "list_id")
    ground_truth = _select_top_k(
        candidates.mapInArrow(search_exact, f"{_RESULT_SCHEMA}, list_id int"), k
    ).toArrow()
    if not len(ground_truth):
        return 1
    list_ranks = np.argsort(geometry.lists_by_nearness(vectors), axis=1) + 1
    probes_needed = list_ranks[
        ground_truth["query_id"].to_numpy(), ground_truth["list_id"].to_numpy()
    ]
    n_probes = int(np.quantile(probes_needed, recall, method="higher"))
    return max(n_probes, _min_probes_for_k(members, geometry, k))


def _min_probes_for_k(members: DataFrame, geometry: IndexGeometry, k: int) -> int:
    """Return the worst-case probe count needed to cover ``k`` rows other than the query itself."""
    list_sizes = members.groupBy("list_id").count().toArrow()["count"].to_numpy()
    n_empty = len(geometry.centroids) - len(list_sizes)
    return n_empty + int(np.searchsorted(np.cumsum(np.sort(list_sizes)), k + 1)) + 1
