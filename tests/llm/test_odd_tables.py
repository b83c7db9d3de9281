"""Test queries and pipeline stages on empty tables and tables with edge cases in every column."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from siloscope.llm import queries
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_prose, collect_records

ROW_PRESERVING_QUERIES = [
    queries.license_report,
    queries.document_shards,
    queries.language_model_scores,
    queries.quality_scores,
    queries.quality_verdicts,
    queries.byte_bpe_round_trip,
    queries.token_counts,
    queries.simhash_groups,
]

CONFLICTING_COLUMNS = (
    "score ids n_tokens n_words n_bytes kept host row row_key fingerprint label quality held_out "
    "shard_id slot hash size licenses decoded cell run count component_id a.b"
).split()

TEXTS = [
    *EDGE_CASE_TEXTS,
    *[generate_prose(7, 60)] * 2,
    generate_prose(8, 60),
    generate_prose(9, 60),
    None,
]
IDS = [*range(len(EDGE_CASE_TEXTS)), 50, 50, 2**63 - 1, None, None]


def write_documents(spark, data_dir, docs):
    docs.write.parquet(str(data_dir / "documents.parquet"))
    labels = docs.select(
        "doc_id", F.expr("int(length(text) between 200 and 900)").alias("quality")
    )
    labels.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def hostile(spark, tmp_path_factory):
    docs = documents(spark, TEXTS, IDS, extra=CONFLICTING_COLUMNS)
    text_with_invalid_utf8 = F.expr("if(doc_id = 3, string(x'6f6eff65'), text)")
    return write_documents(
        spark,
        tmp_path_factory.mktemp("hostile"),
        docs.withColumn("text", text_with_invalid_utf8),
    )


@pytest.fixture(scope="module", params=[[], [None, ""]], ids=["no rows", "no words"])
def barren(spark, tmp_path_factory, request):
    return write_documents(
        spark, tmp_path_factory.mktemp("barren"), documents(spark, request.param)
    )


@pytest.mark.parametrize("query", ROW_PRESERVING_QUERIES)
def test_queries_preserve_rows_and_return_identical_results_for_duplicates(
    spark, hostile, query
):
    rows = collect_records(query(spark, hostile))
    assert [row["doc_id"] for row in rows] == IDS
    assert rows[IDS.index(50)] == rows[IDS.index(50) + 1]


@pytest.mark.parametrize("query", [*ROW_PRESERVING_QUERIES, queries.packed_sequences])
def test_queries_handle_empty_tables_and_texts(spark, barren, query):
    expected = spark.read.parquet(f"{barren}/documents.parquet").count()
    assert len(collect_records(query(spark, barren))) == expected


def test_pipeline_returns_no_rows_for_empty_tables_and_texts(spark, barren):
    assert corpus_pipeline.run(spark, barren).count() == 0


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_filter_stages_return_unmodified_subset_of_input(spark, hostile, stage):
    docs = spark.read.parquet(f"{hostile}/documents.parquet")
    filtered_docs = stage(spark, docs, hostile)
    assert filtered_docs.schema == docs.schema
    assert Counter() < Counter(filtered_docs.collect()) < Counter(docs.collect())


def test_packing_stage_includes_every_row(spark, hostile):
    docs = spark.read.parquet(f"{hostile}/documents.parquet")
    chunks = collect_records(corpus_pipeline.pack_sequences(spark, docs, hostile))
    assert [chunk["doc_id"] for chunk in chunks if chunk["start"] == 0] == IDS
