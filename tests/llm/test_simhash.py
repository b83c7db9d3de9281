import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from siloscope.llm import queries
from siloscope.llm.components import connected_components
from siloscope.llm.pigeonring import Ring, find_near_duplicate_edges
from siloscope.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    with_fingerprints,
)
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_prose, collect_records


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance):
    """Link fingerprints by Hamming distance and label each with its component's lowest index."""
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        labels, updated := np.where(adjacency, labels, len(labels)).min(axis=1)
    ):
        labels = updated
    return labels.tolist()


def labels_to_groups(labels):
    return {
        frozenset(n for n in labels if labels[n] == label) for label in labels.values()
    }


def flip_random_bits(rng, value, bits, count):
    return value ^ sum(1 << bit for bit in rng.sample(bits, count))


def test_fingerprints_match_reference_on_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", "same " * 70_000]
    rows = collect_records(with_fingerprints(documents(spark, texts)))
    assert [row["fingerprint"] % 2**64 for row in rows] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 6])
def test_near_duplicates_match_under_some_mask_at_each_depth(distance):
    ring, rng = Ring(distance), random.Random(0)
    for _ in range(200):
        diff_bits, mask = flip_random_bits(rng, 0, range(64), distance), 0
        for _ in range(3 if distance else 1):
            mask = next(
                refined for refined in ring.finer_masks(mask) if not refined & diff_bits
            )


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(3, 4096), (3, 25), (1, 5), (6, 4096)]
)
def test_groups_match_brute_force_reference(spark, distance, bucket_size):
    rng = random.Random(distance)
    centre = rng.getrandbits(64)
    noisy_bits = rng.sample(range(64), 26)
    fingerprints = {
        flip_random_bits(rng, centre, noisy_bits, rng.randint(2, 6)) for _ in range(500)
    }
    for _ in range(300):
        value = rng.getrandbits(64)
        fingerprints |= {
            value,
            flip_random_bits(rng, value, range(64), distance + rng.randint(0, 1)),
        }
    fingerprints = np.array(list(fingerprints), np.uint64)
    signed = fingerprints.view(np.int64)

    df = spark.createDataFrame(pa.table({"fingerprint": signed}))
    labels = dict(
        connected_components(
            find_near_duplicate_edges(df, distance, bucket_size)
        ).collect()
    )
    actual = {node: labels.get(node, node) for node in signed.tolist()}
    assert labels_to_groups(actual) == labels_to_groups(
        dict(zip(actual, reference_connected_components(fingerprints, distance)))
    )


def test_contraction_finds_components_of_path_and_star_graphs(spark, no_broadcasts):
    edges = (
        [(n, n + 1) for n in range(400)]
        + [(1000, n) for n in range(1001, 1400)]
        + [(-1, -2)]
    )
    edges_df = spark.createDataFrame(edges, "a bigint, b bigint")
    labels = dict(connected_components(edges_df, links_per_task=20).collect())
    assert labels_to_groups(labels) == {
        *map(frozenset, (range(401), range(1000, 1400), (-1, -2)))
    }


def test_deduplication_keeps_one_row_per_group(spark, no_broadcasts):
    text = generate_prose(0, 4000)
    other = generate_prose(1, 300)
    rows = [
        (9, text),
        (None, text),
        (7, f"{text} more"),
        (3, other),
        (3, other),
        (5, None),
    ]
    rows += [(6, " "), (None, generate_prose(2, 99)), (None, generate_prose(3, 99))]
    rows += [(doc_id, other) for doc_id in range(100, 400)]
    df = documents(
        spark, [text for _, text in rows], ids=[doc_id for doc_id, _ in rows]
    )
    deduped = [
        (row["doc_id"], row["text"])
        for row in collect_records(drop_near_duplicates(df))
    ]
    assert len(deduped) == 5 and set(deduped) == {rows[i] for i in (2, 3, 5, 7, 8)}
    groups_df = (
        near_duplicate_groups(df).groupBy("component_id", "component_size").count()
    )
    assert set(groups_df.collect()) == {
        (7, 3, 3),
        (3, 302, 302),
        (5, 2, 2),
        (None, 1, 2),
    }


def test_simhash_groups_on_stored_corpus(spark, corpus_dir, stored_texts):
    ids = sorted(stored_texts)
    fingerprints = [plain_fingerprint(stored_texts[doc_id]) for doc_id in ids]
    rows = collect_records(queries.simhash_groups(spark, corpus_dir))
    assert [row["fingerprint"] for row in rows] == [
        f"{value:016x}" for value in fingerprints
    ]
    assert [row["component_id"] for row in rows] == [
        ids[i] for i in reference_connected_components(fingerprints, 3)
    ]
