"""Inverted-file (IVF) index of randomly rotated vectors, stored in blocks of dimensions."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siloscope.llm.relational import bounded_sample
from siloscope.sources.storage import Workspace
from siloscope.tasks import to_matrix, to_vectors, chunk_slices

BLOCK_ROWS = 1024

_SAMPLE_ROWS_PER_LIST = 8
_KMEANS_PASSES = 10


class IndexGeometry(NamedTuple):
    """Parameters for assigning vectors to IVF lists. Their size is independent of the row count."""

    rotation: np.ndarray
    centroids: np.ndarray
    block_dimensions: int

    @property
    def dimensions(self) -> int:
        return len(self.rotation)

    @property
    def columns(self) -> dict[str, slice]:
        """Mapping from each block column name to its slice of the rotated dimensions."""
        slices = chunk_slices(self.dimensions, self.block_dimensions)
        return {f"block_{index}": dims for index, dims in enumerate(slices)}

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        return (l2_normalise(vectors) @ self.rotation).astype(np.float32)

    def lists_by_nearness(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(
            -self.rotate(vectors) @ self.centroids.T, axis=1, kind="stable"
        )


class VectorIndex(NamedTuple):
    geometry: IndexGeometry
    entries: DataFrame
    """``vec_id``, ``list_id``, the original ``vector`` and the block columns."""


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two (an exact operation) so squaring cannot overflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with an id and a finite, non-zero vector."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = (
        F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda value: value != 0)
    )
    return embeddings.where(is_valid).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), vector.alias("vector")
    )


def build_index(
    embeddings: DataFrame,
    workspace: Workspace,
    sample_size: int = 32_768,
    block_dimensions: int = 16,
    seed: int = 42,
) -> VectorIndex:
    """Index the valid rows of ``embeddings`` (``vec_id``, ``embedding``) in ``workspace``.

    About sqrt(n) list centroids are fitted on a hash-based sample of at most ``sample_size``
    vectors. After a random rotation, any prefix of dimensions gives an unbiased distance estimate.

    A row is dropped if its id is null, or if its vector is null, empty or zero, has a null or
    non-finite component, or does not have the most common length. Other columns are ignored.
    """
    vectors = filter_valid_vectors(embeddings)
    length_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    dimensions, n_vectors = length_counts.orderBy(
        F.desc("count"), "length"
    ).first() or (1, 0)
    vectors = vectors.where(F.size("vector") == dimensions)

    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
    sample = bounded_sample(vectors, "vec_id", sample_size).toArrow()["vector"]
    sample = (l2_normalise(to_matrix(sample, dimensions)) @ rotation).astype(np.float32)
    n_lists = max(min(math.isqrt(n_vectors), len(sample) // _SAMPLE_ROWS_PER_LIST), 1)
    geometry = IndexGeometry(
        rotation, _spherical_kmeans(sample, n_lists), block_dimensions
    )

    def assign_to_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (
                batch[chunk] for chunk in chunk_slices(len(batch), BLOCK_ROWS)
            ):
                rotated = geometry.rotate(to_matrix(rows["vector"], dimensions))
                list_ids = np.argmax(rotated @ geometry.centroids.T, axis=1).astype(
                    np.int32
                )
                block_columns = {
                    name: to_vectors(rotated[:, dims])
                    for name, dims in geometry.columns.items()
                }
                base_columns = {
                    "vec_id": rows["vec_id"],
                    "vector": rows["vector"],
                    "list_id": list_ids,
                }
                yield pa.record_batch(base_columns | block_columns)

    block_schema = ", ".join(f"{name} array<float>" for name in geometry.columns)
    schema = f"vec_id bigint, vector array<double>, list_id int, {block_schema}"
    return VectorIndex(
        geometry,
        workspace.save("vector_index", vectors.mapInArrow(assign_to_lists, schema)),
    )


def _spherical_kmeans(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit unit-norm centroids, initialised from the first rows of a randomly ordered sample."""
    centroids = sample[:n_clusters].copy()
    for _ in range(_KMEANS_PASSES):
        sums = np.zeros_like(centroids)
        for chunk in chunk_slices(len(sample), BLOCK_ROWS):
            np.add.at(
                sums, np.argmax(sample[chunk] @ centroids.T, axis=1), sample[chunk]
            )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids
