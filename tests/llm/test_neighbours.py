import math
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from siloscope.llm import queries
from siloscope.llm.dimension_scan import MAX_SQUARED_DISTANCE, prune_candidates
from siloscope.llm.neighbours import nearest_neighbours
from siloscope.llm.vector_index import build_index, l2_normalise
from tests.llm.texts import collect_records


def embeddings(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    vectors = pa.array(list(vectors), pa.list_(pa.float64()))
    conflicting_cols = dict.fromkeys(
        ["vector", "score", "rank", "query_id", "list_id"], ids
    )
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": vectors} | conflicting_cols)
    )


def search(df, workspace, query_filter="true", **settings):
    neighbours_df = nearest_neighbours(
        build_index(df, workspace), df.where(query_filter), **settings
    )
    return collect_records(neighbours_df, "query_id", "rank")


def compute_recall(rows, vectors, query_ids):
    """Validate scores and ordering, then return recall@5 against brute-force cosine search."""
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert [(row["query_id"], row["rank"]) for row in rows] == list(
        product(query_ids, range(1, 6))
    )
    hits = 0
    for start, query_id in zip(range(0, len(rows), 5), query_ids):
        similarities = vectors @ vectors[query_id]
        similarities[query_id] = -2
        ids, scores = zip(
            *((row["vec_id"], row["score"]) for row in rows[start : start + 5])
        )
        assert scores == pytest.approx(
            sorted(similarities[list(ids)], reverse=True), abs=1e-12
        )
        hits += len(set(ids) & set(np.argsort(-similarities)[:5]))
    return hits / len(rows)


@pytest.mark.parametrize("cluster_scale", [0, 2])
def test_recall_with_more_queries_than_trials_and_small_tiles(
    spark, workspace, cluster_scale
):
    rng = np.random.default_rng(0)
    centroids = cluster_scale * rng.standard_normal((12, 40))
    vectors = centroids[rng.geometric(0.35, 4000) % 12] + rng.standard_normal(
        (4000, 40)
    )
    settings = {"trial_queries": 50, "tile_rows": 60}
    rows = search(embeddings(spark, vectors), workspace, "vec_id % 20 = 0", **settings)
    assert compute_recall(rows, vectors, range(0, 4000, 20)) >= 0.93


def test_prunes_distant_candidates_before_reading_remaining_blocks():
    class ReadCountingBlock(np.ndarray):
        rows_read = 0

        def __getitem__(self, indices):
            ReadCountingBlock.rows_read += np.size(indices)
            return np.asarray(self)[indices]

    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((2000, 64))
    vectors[1:9] = vectors[0] + 0.3 * rng.standard_normal((8, 64))
    vectors = l2_normalise(vectors)
    first_block, *remaining_blocks = np.hsplit(vectors, 4)
    candidate_blocks = [
        first_block,
        *(block.view(ReadCountingBlock) for block in remaining_blocks),
    ]
    self_mask = np.arange(2000)[None] == 0
    _, retained_ids = prune_candidates(
        np.hsplit(vectors[:1], 4),
        candidate_blocks,
        self_mask,
        np.array([MAX_SQUARED_DISTANCE]),
        5,
        2.1,
    )
    assert set(retained_ids) == set(np.argsort(-vectors @ vectors[0])[1:6])
    assert ReadCountingBlock.rows_read < 0.05 * 3 * 2000


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark, workspace):
    vectors = np.random.default_rng(2).standard_normal((600, 20))
    vectors[::3] = vectors[0]
    rows = search(embeddings(spark, vectors), workspace, "vec_id in (0, 300)")
    assert [row["vec_id"] for row in rows] == [3, 6, 9, 12, 15, 0, 3, 6, 9, 12]


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(
    spark, workspace
):
    valid_vectors = {1: [1e200, 0], 2: [3, 4], 3: [-1e-200, 0]}
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 2, 3],
    ]
    vectors = [*valid_vectors.values(), [3, 4], [1, 1], *invalid_vectors]
    df = embeddings(spark, vectors, ids=[*valid_vectors, 2, None, *range(10, 17)])
    rows = search(df, workspace)
    pairs = [(row["query_id"], row["vec_id"]) for row in rows]
    assert pairs == [(1, 2), (1, 3), (2, 1), (2, 3), (3, 2), (3, 1)]
    assert [row["score"] for row in rows] == pytest.approx(
        [0.6, -1, 0.6, -0.6, -0.6, -1]
    )


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]]])
def test_returns_empty_result_without_candidates(spark, workspace, vectors):
    assert search(embeddings(spark, vectors), workspace) == []


def test_recall_on_sample_embeddings(spark, corpus_dir):
    table = pq.read_table(f"{corpus_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    rows = collect_records(
        queries.embedding_neighbours(spark, corpus_dir), "query_id", "rank"
    )
    assert compute_recall(rows, vectors, range(0, len(vectors), 50)) >= 0.95
