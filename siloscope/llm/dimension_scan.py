"""Scan one inverted list for a batch of queries, pruning candidates on partial distances.

After d of D randomly rotated dimensions, D / d times the partial squared distance estimates the
full squared distance. A candidate is pruned once the estimate exceeds the query's k-th best by
more than an error margin, a factor of (1 + epsilon / sqrt(d))^2 (ADSampling; Gao and Long, 2023).
"""

import numpy as np
import pyarrow as pa

from siloscope.llm.vector_index import IndexGeometry, rescale_vectors
from siloscope.tasks import to_matrix, chunk_slices

# Upper bound on the squared distance between two unit vectors.
MAX_SQUARED_DISTANCE = 4.0

_BLOCK_PAIRS = 1 << 16
_SINGLE_PRECISION_ERROR = 1e-5
_SEEDS_PER_NEIGHBOUR = 4


def cosine_similarities(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the row-wise cosine similarity of ``a`` and ``b``."""
    return (a * b).sum(axis=1) / (
        np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
    )


def top_k_per_query(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top k scores, breaking ties by smallest vector id."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    ranks = np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
    return order[ranks < k]


def prune_candidates(
    queries: list[np.ndarray],
    members: list[np.ndarray],
    excluded: np.ndarray,
    thresholds: np.ndarray,
    k: int,
    epsilon: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, member) index pairs that pass the distance test after every column block.

    ``thresholds`` holds each query's squared distance bound; ``excluded`` masks the pairs to skip.
    """
    dims_scanned = np.cumsum([block.shape[1] for block in members])
    ratios = np.minimum(
        dims_scanned / dims_scanned[-1] * (1 + epsilon / np.sqrt(dims_scanned)) ** 2, 1
    )

    partial_distances = (queries[0] ** 2).sum(axis=1)[:, None] + (members[0] ** 2).sum(
        axis=1
    )
    partial_distances -= 2 * queries[0] @ members[0].T
    partial_distances[excluded] = np.inf
    thresholds = np.minimum(
        thresholds, _initial_distance_bounds(queries, members, partial_distances, k)
    )

    query_idx, member_idx = np.nonzero(
        partial_distances <= thresholds[:, None] * ratios[0] + _SINGLE_PRECISION_ERROR
    )
    distances = partial_distances[query_idx, member_idx]
    for query_block, member_block, ratio in zip(queries[1:], members[1:], ratios[1:]):
        diff = query_block[query_idx] - member_block[member_idx]
        distances += np.einsum("ij,ij->i", diff, diff)
        within_bound = (
            distances <= thresholds[query_idx] * ratio + _SINGLE_PRECISION_ERROR
        )
        query_idx = query_idx[within_bound]
        member_idx = member_idx[within_bound]
        distances = distances[within_bound]
    return query_idx, member_idx


def _initial_distance_bounds(
    queries: list[np.ndarray],
    members: list[np.ndarray],
    partial_distances: np.ndarray,
    k: int,
) -> np.ndarray | float:
    """Return the k-th smallest full squared distance among the first block's nearest members."""
    n_seeds = min(_SEEDS_PER_NEIGHBOUR * k, partial_distances.shape[1])
    if n_seeds < k:
        return MAX_SQUARED_DISTANCE
    seeds = np.argpartition(partial_distances, n_seeds - 1, axis=1)[:, :n_seeds]
    distances = np.take_along_axis(partial_distances, seeds, axis=1)
    for query_block, member_block in zip(queries[1:], members[1:]):
        distances += ((query_block[:, None] - member_block[seeds]) ** 2).sum(axis=2)
    return np.sort(distances, axis=1)[:, k - 1]


def scan_list(
    queries: pa.Table,
    members: pa.Table,
    geometry: IndexGeometry,
    k: int,
    epsilon: float,
) -> pa.Table:
    """Return each query's top k members within its ``limit``, scored on the original vectors."""
    query_ids = queries["query_id"].to_numpy()
    vec_ids = members["vec_id"].to_numpy()
    thresholds = queries["limit"].to_numpy()
    query_vectors = rescale_vectors(to_matrix(queries["vector"], geometry.dimensions))
    member_vectors = rescale_vectors(to_matrix(members["vector"], geometry.dimensions))
    rotated = geometry.rotate(query_vectors)
    query_blocks = [
        np.ascontiguousarray(rotated[:, dim_slice])
        for dim_slice in geometry.columns.values()
    ]
    member_blocks = [
        to_matrix(members[name], block.shape[1])
        for name, block in zip(geometry.columns, query_blocks)
    ]

    results = []
    for chunk in chunk_slices(len(queries), max(_BLOCK_PAIRS // len(members), 1)):
        self_matches = query_ids[chunk, None] == vec_ids
        chunk_blocks = [block[chunk] for block in query_blocks]
        query_idx, member_idx = prune_candidates(
            chunk_blocks, member_blocks, self_matches, thresholds[chunk], k, epsilon
        )
        pairs = {
            "query_id": query_ids[chunk][query_idx],
            "vec_id": vec_ids[member_idx],
            "score": cosine_similarities(
                query_vectors[chunk][query_idx], member_vectors[member_idx]
            ),
        }
        results.append(pa.table(pairs).take(top_k_per_query(*pairs.values(), k)))
    return pa.concat_tables(results)
