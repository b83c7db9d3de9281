import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from siloscope.llm import queries
from siloscope.llm.quality_rules import (
    evaluate_documents,
    evaluate_hosts,
    filter_passing_documents,
)
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_prose, collect_records

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    }


def test_statistics_match_reference_on_edge_cases(spark):
    ngram = "a b c d e f g h"
    filler = " ".join(map(str, range(38)))
    texts = [
        *EDGE_CASE_TEXTS,
        *[ngram] * 9,
        f"{ngram} {filler} {ngram}",
        "x " * 8,
        "x " * 9,
        "#* <é>|",
    ]
    for row, text in zip(
        collect_records(evaluate_documents(documents(spark, texts))), texts, strict=True
    ):
        assert expected(text).items() <= row.items()


@pytest.fixture
def web(spark):
    """Build synthetic documents from (passing, failing) counts per host; failures are too short."""
    hosts = {f"site{i}.example": (18, i % 5) for i in range(12)}
    hosts |= {"https://WWW.Spam.example:80/a": (2, 20), "spam.example": (3, 20)}
    hosts |= {"unlucky.example": (1, 2), None: (2, 30), "huge.example": (200, 10)}
    rows = [
        (h, n)
        for h, (n_pass, n_fail) in hosts.items()
        for n in [40] * n_pass + [5] * n_fail
    ]
    texts = [generate_prose(seed, n_words) for seed, (_, n_words) in enumerate(rows)]
    return documents(spark, texts, sources=[host for host, _ in rows])


def check_quality_results(df):
    rows = collect_records(evaluate_documents(df))
    assert len(rows) == df.count()
    assert {row["host"] for row in rows if row["host_rejected"]} == {"spam.example"}
    passing_ids = [
        r["doc_id"] for r in rows if r["n_words"] == 40 and r["host"] != "spam.example"
    ]
    assert [row["doc_id"] for row in rows if row["kept"]] == passing_ids
    assert collect_records(filter_passing_documents(df)) == collect_records(
        df.where(df.doc_id.isin(passing_ids))
    )


def test_rejects_spam_host_but_not_host_with_small_sample(web):
    check_quality_results(web)


def test_host_filtering_without_broadcast_joins(web, no_broadcasts):
    check_quality_results(web)


def test_shrinkage_estimates_are_nearly_as_accurate_as_with_true_prior(spark):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(3, 12, 1500)
    sizes = rng.integers(1, 30, 1500)
    host_ids = np.repeat(np.arange(1500), sizes)
    failed = rng.random(len(host_ids)) < true_rates[host_ids]
    table = pa.table(
        {"host": [f"{host_id:04}" for host_id in host_ids], "any_failed": failed}
    )
    hosts = collect_records(evaluate_hosts(spark.createDataFrame(table)), "host")
    shrunk = [row["host_failure_rate"] for row in hosts]
    failures = np.bincount(host_ids, failed)
    shrunk_mse, oracle_mse, raw_mse = (
        np.mean((estimate - true_rates) ** 2)
        for estimate in (shrunk, (failures + 3) / (sizes + 15), failures / sizes)
    )
    assert shrunk_mse < 1.1 * oracle_mse < 0.5 * raw_mse


def test_rows_with_duplicate_or_null_ids_are_evaluated_independently(spark):
    valid_text = generate_prose(0, 40)
    ids = [1, 1, 1, None, None]
    passing_df = filter_passing_documents(
        documents(spark, [valid_text, valid_text, "short", valid_text, None], ids=ids)
    )
    rows = [(row["doc_id"], row["text"]) for row in collect_records(passing_df)]
    assert rows == [(1, valid_text), (1, valid_text), (None, valid_text)]


def test_quality_verdicts_on_stored_corpus(spark, corpus_dir, stored_texts):
    rows = collect_records(queries.quality_verdicts(spark, corpus_dir))
    assert len(rows) == len(stored_texts)
    for row in rows:
        assert expected(stored_texts[row["doc_id"]]).items() <= row.items()
        assert row["kept"] != row["base_failed"]
