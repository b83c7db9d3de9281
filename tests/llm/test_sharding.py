from collections import Counter

import pytest
from pyspark.sql import functions as F

from siloscope.llm import queries
from siloscope.llm.sharding import assign_shards, write_shards
from tests.llm.texts import documents, generate_prose, collect_records

LIMIT = 4000


def reference_shard_assignments(rows, shard_id=1):
    """Map doc_id to shard_id by splitting (doc_id, hash, size) rows one hash bit at a time."""
    if (
        sum(size for *_, size in rows) <= LIMIT
        or len({row_hash for _, row_hash, _ in rows}) == 1
    ):
        return {doc_id: shard_id for doc_id, *_ in rows}
    shift = 64 - shard_id.bit_length()
    buckets = [[row for row in rows if row[1] >> shift & 1 == bit] for bit in (0, 1)]
    return reference_shard_assignments(
        buckets[0], 2 * shard_id
    ) | reference_shard_assignments(buckets[1], 2 * shard_id + 1)


@pytest.fixture
def uneven(spark):
    texts = [generate_prose(seed, seed % 70) for seed in range(300)] + [
        generate_prose(0, 40)
    ] * 150
    return documents(
        spark, [*texts, None, "x" * LIMIT, "y" * (LIMIT + 1), generate_prose(1, 9000)]
    )


def assert_matches_reference(df):
    rows = collect_records(
        assign_shards(df, LIMIT).withColumn("hash", F.xxhash64("doc_id", "text"))
    )
    expected = reference_shard_assignments(
        [(row["doc_id"], row["hash"], row["n_bytes"]) for row in rows]
    )
    assert len(rows) == df.count()
    assert {row["doc_id"]: row["shard_id"] for row in rows} == expected
    for row in rows:
        doc_sizes = [
            other["n_bytes"] for other in rows if other["shard_id"] == row["shard_id"]
        ]
        assert row["n_bytes"] == len((row["text"] or "").encode())
        assert row["shard_bytes"] == sum(doc_sizes)
        assert row["shard_depth"] == row["shard_id"].bit_length() - 1
        assert row["oversized"] == (sum(doc_sizes) > LIMIT) == (row["n_bytes"] > LIMIT)


def test_only_oversized_buckets_split(uneven):
    assert_matches_reference(uneven)


def test_shard_assignment_without_broadcast_joins(uneven, no_broadcasts):
    assert_matches_reference(uneven)


def test_appending_data_moves_documents_only_to_descendant_shards(uneven):
    before = collect_records(assign_shards(uneven.where("doc_id < 100"), LIMIT))
    for old, new in zip(before, collect_records(assign_shards(uneven, LIMIT))):
        assert (
            new["shard_id"] >> (new["shard_depth"] - old["shard_depth"])
            == old["shard_id"]
        )


def test_duplicate_rows_are_split_to_fit_shard_limit(spark):
    input_rows = (
        [(7, "x" * 30)] * 400
        + [(8, "y" * 1001)] * 2
        + [(9, "z")] * 3
        + [(None, None)] * 2
    )
    ids, texts = zip(*input_rows)
    df = documents(spark, texts, ids, extra=["rows", "low", "total", "a.b"])
    sharded_df = assign_shards(df, 1000)
    rows = collect_records(sharded_df, "doc_id", "shard_id")
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row["shard_id"]] += row["n_bytes"]
    assert sharded_df.columns[: len(df.columns)] == df.columns
    assert [(row["doc_id"], row["text"]) for row in rows] == input_rows
    for row in rows:
        assert (
            row["shard_bytes"]
            == shard_sizes[row["shard_id"]]
            <= max(1000, row["n_bytes"])
        )
        assert row["oversized"] == (row["doc_id"] == 8)
    assert len({row["shard_id"] for row in rows if row["doc_id"] == 9}) == 1
    assert (
        collect_records(assign_shards(df.repartition(7), 1000), "doc_id", "shard_id")
        == rows
    )


def test_writes_one_file_per_shard_without_python_udfs(uneven, tmp_path):
    written_df = write_shards(uneven, str(tmp_path / "shards"), 10 * LIMIT)
    assert collect_records(written_df.select(*uneven.columns)) == collect_records(
        uneven
    )
    files = list(tmp_path.glob("shards/shard_id=*/*.parquet"))
    assert len(files) == written_df.select("shard_id").distinct().count() > 1
    plan = assign_shards(uneven)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_document_sizes_on_stored_corpus(spark, corpus_dir, stored_texts):
    sizes = dict(
        queries.document_shards(spark, corpus_dir).select("doc_id", "n_bytes").collect()
    )
    assert sizes == {
        doc_id: len(text.encode()) for doc_id, text in stored_texts.items()
    }
