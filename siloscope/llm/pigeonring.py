"""Hamming distance search over 64-bit fingerprints using the pigeonring principle.

Split the bits into a ring of m segments. If two fingerprints differ in at most d bits, there is a
starting segment from which every chain of k consecutive segments differs in at most k d / m bits
(Qin and Xiao, 2018). With m = d + 1, the first segment of that chain matches exactly and each
additional segment raises the distance budget by one bit.

The chain prefix is used as a shuffle key: its segments are halved, and each assignment of the
allowed differences to halves gives one mask of bits that must match. For d = 3 this produces 20
keys of 32 bits, compared with 16-bit keys from the pigeonhole principle. Within a bucket, the full
chain prunes candidate pairs before their distance is checked.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siloscope.llm.arrays import balanced_slices
from siloscope.llm.components import union_components
from siloscope.session import broadcast_if_small, checkpoint

_KEY_SEGMENTS = 3
_BUCKET_KEYS = ("start", "mask", "key")
_BLOCK_FINGERPRINTS = 1 << 16


def _mask(bits: np.ndarray) -> int:
    """Return a signed 64-bit mask with the given bit positions set."""
    return int(np.bitwise_or.reduce(np.int64(1) << bits.astype(np.int64)))


@dataclass(frozen=True)
class Ring:
    """Segment layout and distance budgets for a given maximum Hamming distance."""

    max_distance: int

    @property
    def size(self) -> int:
        return self.max_distance + 1

    def budget(self, chain_length: int) -> int:
        return chain_length * self.max_distance // self.size

    def chain(self, start: int, fixed_mask: int = 0) -> list[np.ndarray]:
        """Split the bits outside ``fixed_mask`` into segments, rotated to begin at ``start``."""
        bits = np.array([bit for bit in range(64) if not fixed_mask >> bit & 1])
        segments = np.array_split(bits, self.size)
        return segments[start:] + segments[:start]

    def masks(self, start: int, fixed_mask: int = 0) -> list[int]:
        """Return the bucket key masks for the chain beginning at ``start``.

        Two fingerprints whose chain stays within its budgets match on at least one mask.
        """
        first, *rest = self.chain(start, fixed_mask)[:_KEY_SEGMENTS]
        halves = [
            (length, _mask(half))
            for length, segment in enumerate(rest, 2)
            for half in np.array_split(segment, 2)
        ]
        full_mask = fixed_mask | _mask(np.concatenate([first, *rest]))
        return [
            reduce(lambda mask, half: mask & ~half[1], excluded, full_mask)
            for excluded in combinations(halves, self.budget(len(rest) + 1))
            if all(
                count <= self.budget(length)
                for count, (length, _) in enumerate(excluded, 1)
            )
        ]

    def finer_masks(self, fixed_mask: int) -> list[int]:
        """Return the masks that subdivide a bucket keyed on ``fixed_mask``.

        Near duplicates that match on ``fixed_mask`` also match on at least one returned mask.
        """
        return sorted(
            {
                mask
                for start in range(self.size)
                for mask in self.masks(start, fixed_mask)
            }
        )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = 4096
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints that connect all near duplicates.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    Buckets larger than ``bucket_size`` are split recursively on a ring of their remaining bits,
    which limits skew without losing pairs. Each task emits a spanning forest of its matches
    instead of every matching pair.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31.")
    ring = Ring(max_distance)

    @F.arrow_udf("array<bigint>")
    def refine_masks(masks: pa.Array) -> pa.Array:
        encoded = masks.dictionary_encode()
        refined = map(ring.finer_masks, encoded.dictionary.to_pylist())
        return pa.array(refined, pa.list_(pa.int64())).take(encoded.indices)

    chains = [
        F.struct(F.lit(start).alias("start"), F.lit(mask).cast("bigint").alias("mask"))
        for start in range(ring.size)
        for mask in ring.masks(start)
    ]
    entries = fingerprints.select("fingerprint", F.inline(F.array(*chains)))
    finalized = []
    while True:
        entries = entries.withColumn(
            "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        can_split = 64 - F.bit_count("mask") >= ring.size
        sizes = entries.groupBy(*_BUCKET_KEYS).count()
        oversized = checkpoint(
            sizes.where((F.col("count") > bucket_size) & can_split).drop("count")
        )
        if not oversized.count():
            break
        oversized = broadcast_if_small(oversized)
        finalized.append(entries.join(oversized, list(_BUCKET_KEYS), "anti"))
        split_entries = entries.join(oversized, list(_BUCKET_KEYS), "semi").select(
            "fingerprint", "start", F.explode(refine_masks("mask")).alias("mask")
        )
        entries = checkpoint(split_entries.distinct())

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["members"]).to_numpy()
            for block in balanced_slices(sizes, _BLOCK_FINGERPRINTS):
                yield _spanning_edges(batch[block], ring)

    return (
        reduce(DataFrame.unionByName, finalized, entries)
        .groupBy(*_BUCKET_KEYS)
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("start", "members")
        .mapInArrow(generate_edges, "a bigint, b bigint")
    )


def _spanning_edges(buckets: pa.RecordBatch, ring: Ring) -> pa.RecordBatch:
    """Return a spanning forest of the near-duplicate pairs in ``buckets``.

    Each pass compares members ``offset`` positions apart, vectorised across all buckets.
    """
    members = buckets["members"].flatten().to_numpy()
    sizes = pc.list_value_length(buckets["members"]).to_numpy()
    ends = np.repeat(np.cumsum(sizes), sizes)
    chain_starts = np.repeat(buckets["start"].to_numpy(), sizes)
    chains = [
        list(accumulate(map(_mask, ring.chain(i)), int.__or__))
        for i in range(ring.size)
    ]
    chain_masks = np.array(chains, np.int64).view(np.uint64).T

    nodes, node_ids = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))
    active = np.arange(len(members))
    for offset in range(1, sizes.max()):
        left = active = active[active + offset < ends[active]]
        diff_bits = (members[left] ^ members[left + offset]).view(np.uint64)
        for length in range(2, ring.size):
            chain_distance = np.bitwise_count(
                diff_bits & chain_masks[length - 1][chain_starts[left]]
            )
            within_budget = chain_distance <= ring.budget(length)
            left = left[within_budget]
            diff_bits = diff_bits[within_budget]
        left = left[np.bitwise_count(diff_bits) <= ring.max_distance]
        roots = union_components(roots, node_ids[left], node_ids[left + offset])
    non_root = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[roots[non_root]], "b": nodes[non_root]})
