import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from siloscope.llm import queries
from siloscope.llm.corpus import read_documents, read_labels
from siloscope.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    term_frequencies,
)
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_prose, collect_records


def made_up(seed):
    """Return a synthetic (text, label) pair: corrupted (0) for every third seed, else clean (1)."""
    text = generate_prose(seed, 30 + seed % 200)
    repeated = f"{text[:5].strip()} " * 70
    corrupted = [text.upper().replace(" ", "!! "), text.replace(" ", " | "), repeated]
    return (text, 1) if seed % 3 else (corrupted[seed // 3 % 3], 0)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*map(made_up, range(200)))
    return fit_quality_model(
        documents(spark, texts), make_labels_df(spark, enumerate(labels)), 90, 24
    )


def scores(spark, texts, model, **kwargs):
    scored_df = score_quality(documents(spark, texts), model, **kwargs)
    return [row["score"] for row in collect_records(scored_df)]


def test_model_has_bounded_size_and_classifies_unseen_texts(spark, model):
    assert model.vectors.shape == (90, 24)
    texts, labels = zip(*map(made_up, range(200, 320)))
    assert np.mean((np.array(scores(spark, texts, model)) >= 0.7) == labels) > 0.98


def test_score_matches_exact_weighted_knn(spark, model):
    def reference_score(text):
        if not (text or "").encode().split():
            return 0
        vector = term_frequencies(text.encode()) @ model.projection
        cosines = [vector @ other / np.linalg.norm(vector) for other in model.vectors]
        nearest = sorted(zip(cosines, model.labels), reverse=True)[:45]
        return np.average(
            [label for _, label in nearest], weights=np.exp([c for c, _ in nearest])
        )

    actual = scores(spark, EDGE_CASE_TEXTS, model, neighbours=45, temperature=1)
    assert actual == pytest.approx(
        [reference_score(text) for text in EDGE_CASE_TEXTS], abs=1e-8
    )
    assert any(0.1 < score < 0.9 for score in actual)


def test_knn_includes_ties_and_ignores_invalid_labels(spark):
    text = generate_prose(0, 50)
    labels_df = make_labels_df(
        spark, [(0, 1), (0, 1), (1, 0), (2, None), (3, 1), (99, 1), (None, 1)]
    )
    model = fit_quality_model(documents(spark, [text, text, text, None]), labels_df)
    assert scores(spark, [text], model, neighbours=1) == [0.5]


def test_empty_training_set_rejects_only_blank_texts(spark):
    model = fit_quality_model(
        documents(spark, ["some words"]), make_labels_df(spark, [])
    )
    assert scores(spark, ["some words", " ", None], model) == [1, 0, 0]


def test_held_out_accuracy_on_stored_corpus(spark, corpus_dir, stored_texts):
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pydict()
    true_labels = dict(zip(labels["doc_id"], labels["quality"]))
    rows = collect_records(queries.quality_scores(spark, corpus_dir))
    assert len(rows) == len(stored_texts)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    for label in (0, 1):
        holdout = [
            row
            for row in rows
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in holdout]) >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, small_fleet, tmp_path):
    read_documents(spark, small_fleet).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped = F.expr("if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    labels_df = read_labels(spark, small_fleet).withColumn("quality", flipped)
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    original = collect_records(queries.quality_scores(spark, small_fleet))
    assert collect_records(queries.quality_scores(spark, str(tmp_path))) == original
