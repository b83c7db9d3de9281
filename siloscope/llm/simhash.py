"""Near-duplicate detection and document deduplication using SimHash fingerprints."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from siloscope.llm.components import connected_components
from siloscope.llm.corpus import (
    filter_by_keys,
    row_key,
    temp_column_name,
    with_text_metrics,
)
from siloscope.llm.pigeonring import find_near_duplicate_edges
from siloscope.llm.relational import skew_join
from siloscope.session import broadcast_if_small, checkpoint

SEED = 42

# Limit the block size so that per-bit counts fit in 16-bit counters.
_BLOCK_SHINGLES = (1 << 16) - 1


def fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Return the little-endian SimHash: the bits set in over half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(block := np.fromiter(islice(hashes, _BLOCK_SHINGLES), "<u8")):
        bits = np.unpackbits(block.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(block)
    return np.packbits(2 * bit_counts > n_shingles, bitorder="little").tobytes()


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a ``fingerprint`` column. Words are split on ASCII whitespace and ASCII-lowercased.

    A text shorter than a shingle is treated as one shingle. A text with no words has fingerprint 0.
    """

    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[dict]:
        for texts in batches:
            fingerprints = (
                fingerprint(text.as_py(), shingle_words)
                for text in texts.cast(pa.binary())
            )
            yield {"fingerprint": np.frombuffer(b"".join(fingerprints), "<i8")}

    return with_text_metrics(docs, compute_fingerprints, "fingerprint bigint")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return one row per input row with its ``fingerprint`` and near-duplicate group.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``.
    ``component_size`` is the group's row count, ``component_id`` its minimum ``doc_id``, and
    ``keeper`` the ``row_key`` of that canonical row. Texts are read once and never shuffled, and
    fingerprints are deduplicated before the search.

    Null, empty and blank texts share a fingerprint and therefore a group. Long texts are not
    truncated. Duplicate rows are all returned. A row with a null id is canonical only if every id
    in its group is null. Empty input gives empty output; other columns are ignored.
    """
    keyed_docs = docs.select("doc_id", "text", row_key("text").alias("row_key"))
    fingerprints = checkpoint(with_fingerprints(keyed_docs, shingle_words).drop("text"))
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "row_key")
    unique_fingerprints = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("claim"), F.count("*").alias("copies")
        )
    )

    labels = connected_components(
        find_near_duplicate_edges(
            unique_fingerprints.select("fingerprint"), max_distance
        )
    )
    labels = broadcast_if_small(labels.toDF("fingerprint", "label"))
    labelled = unique_fingerprints.join(labels, "fingerprint", "left")
    components = checkpoint(
        labelled.where(F.isnotnull("label"))
        .groupBy("label")
        .agg(F.min("claim").alias("claim"), F.sum("copies").alias("component_size"))
    )
    connected = skew_join(labelled.drop("claim"), components, "label", "component_size")
    isolated = labelled.where(F.isnull("label")).withColumn(
        "component_size", F.col("copies")
    )
    groups = checkpoint(connected.unionByName(isolated).drop("label"))
    return skew_join(fingerprints, groups, "fingerprint", "copies").select(
        "doc_id",
        "fingerprint",
        F.col("claim.row_key.id").alias("component_id"),
        "component_size",
        "row_key",
        F.col("claim.row_key").alias("keeper"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each group, with all columns unchanged.

    If that row has exact duplicates, one copy is kept. See :func:`near_duplicate_groups`.
    """
    key = row_key("text")
    grouped = near_duplicate_groups(docs, shingle_words, max_distance).where(
        "component_size > 1"
    )
    key_counts = grouped.groupBy(
        "row_key", (F.col("row_key") == F.col("keeper")).alias("leads")
    ).count()
    duplicate_keys = checkpoint(
        key_counts.where(~F.col("leads") | (F.col("count") > 1))
    )
    unique_docs = filter_by_keys(docs, key, duplicate_keys, "anti")
    canonical_dup_keys = duplicate_keys.where("leads")
    if not canonical_dup_keys.count():
        return unique_docs
    key_col = temp_column_name()
    canonical_copies = filter_by_keys(docs, key, canonical_dup_keys, "semi").withColumn(
        key_col, key
    )
    return unique_docs.union(canonical_copies.dropDuplicates([key_col]).drop(key_col))
