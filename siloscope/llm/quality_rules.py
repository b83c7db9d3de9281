"""Rule-based document quality checks and rejection of hosts with high failure rates."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siloscope.llm.arrays import (
    rebatch_by_bytes,
    flatten_bytes,
    split_words,
    segment_sums,
)
from siloscope.llm.corpus import filter_by_keys, row_key, with_text_metrics
from siloscope.llm.relational import skew_join
from siloscope.session import checkpoint

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

STATISTICS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"

_SLICE_BYTES = 1 << 18
_URL_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document and host quality checks.

    Failing the word count or repetition check rejects a document and counts towards its host's
    failure rate. The symbol and duplicate line checks only affect the host's rate, because good
    tables and code often fail them.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbol_percent: int = 10
    max_dup_lines_per_100_words: int = 10
    max_host_failure_rate: float = 0.5
    prior_documents: tuple[float, float] = (2.0, 1000.0)
    """Lower and upper bounds on the fitted prior's effective sample size, in documents."""


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the text statistics used by the quality rules; all are 0 for null or empty text.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words in any 8-word window that repeats in the text.
    """

    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[dict]:
        return map(_compute_statistics, rebatch_by_bytes(batches, _SLICE_BYTES))

    return with_text_metrics(docs, compute_metrics, STATISTICS_SCHEMA)


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per input row with its text statistics, host evaluation and ``kept`` flag.

    ``source`` is a host name or a URL. A document is kept unless it fails a document-level rule
    (``base_failed``) or its host is rejected. Texts are read once and never shuffled.

    Null or empty texts fail the word count check; long texts are not truncated. Rows without a
    source are exempt from host rejection. Duplicate rows are counted separately, and values exactly
    at a threshold pass. Empty input gives empty output; other columns are ignored.
    """
    host = F.regexp_extract(F.lower(F.col("source").cast("string")), _URL_HOST, 1)
    keyed_docs = docs.select(
        "doc_id",
        "text",
        _document_key().alias("row_key"),
        F.coalesce(host, F.lit("")).alias("host"),
    )
    base_failed = (F.col("n_words") < rules.min_words) | _above(
        "n_repeat_words", rules.max_repeat_percent, "n_words"
    )
    any_failed = (
        base_failed
        | _above("n_symbols", rules.max_symbol_percent, "word_chars")
        | _above("n_dup_lines", rules.max_dup_lines_per_100_words, "n_words")
    )
    flags = {"base_failed": base_failed, "any_failed": any_failed}
    doc_stats = checkpoint(
        with_text_statistics(keyed_docs).drop("text").withColumns(flags)
    )
    evaluated = skew_join(
        doc_stats, evaluate_hosts(doc_stats, rules), "host", "host_documents"
    )
    return evaluated.withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))


def filter_passing_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_documents`, with all columns unchanged."""
    return filter_by_keys(
        docs,
        _document_key(),
        evaluate_documents(docs, rules).where(~F.col("kept")),
        "anti",
    )


def evaluate_hosts(
    doc_stats: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute each host's ``any_failed`` rate, smoothed towards the mean across hosts.

    A host is rejected only if both its observed and smoothed rates exceed the threshold. This
    keeps small hosts from being rejected because of sampling noise or a high corpus-wide rate.
    """
    hosts = checkpoint(
        doc_stats.groupBy("host").agg(
            F.count("*").alias("host_documents"),
            F.count_if("any_failed").alias("host_failures"),
        )
    )
    has_host = F.col("host") != ""
    mean, strength = _estimate_beta_prior(hosts.where(has_host), rules)
    failures = F.col("host_failures")
    documents = F.col("host_documents")
    smoothed_rate = (failures + mean * strength) / (documents + strength)
    rejected = has_host & (
        F.least(smoothed_rate, failures / documents) > rules.max_host_failure_rate
    )
    return hosts.withColumns(
        {"host_failure_rate": smoothed_rate, "host_rejected": rejected}
    )


def _estimate_beta_prior(hosts: DataFrame, rules: QualityRules) -> tuple[float, float]:
    """Estimate the mean and strength (alpha + beta) of a beta prior on host failure rates.

    Uses the method of moments. Hosts are weighted equally so the largest does not dominate.
    """
    rate = F.col("host_failures") / F.col("host_documents")
    mean, variance, mean_inv_count = hosts.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("host_documents"))
    ).first()
    min_strength, max_strength = rules.prior_documents
    if not variance or mean_inv_count == 1:
        return mean or 0.0, max_strength
    # Var(rate) = mean (1 - mean) (mean_inv_count + (1 - mean_inv_count) / (strength + 1))
    dispersion = (variance / (mean * (1 - mean)) - mean_inv_count) / (
        1 - mean_inv_count
    )
    return mean, (
        min(max(1 / dispersion - 1, min_strength), max_strength)
        if dispersion > 0
        else max_strength
    )


def _document_key() -> Column:
    return row_key("text", "source")


def _above(count_col: str, percent: int, total_col: str) -> Column:
    return 100 * F.col(count_col) > percent * F.col(total_col)


def _compute_statistics(texts: pa.Array) -> dict:
    words, offsets = split_words(texts)
    data, byte_offsets = flatten_bytes(texts)
    symbol_positions = np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[data])
    dup_line_counts = map(_count_duplicate_lines, texts.cast(pa.binary()).to_pylist())
    return {
        "n_words": np.diff(offsets),
        "word_chars": segment_sums(pc.utf8_length(words).to_numpy(), offsets),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, byte_offsets)),
        "n_dup_lines": np.fromiter(dup_line_counts, np.int64),
        "n_repeat_words": segment_sums(_in_repeated_window(words, offsets), offsets),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _in_repeated_window(words: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the words covered by a window that repeats within their text.

    Windows get collision-free ids by prefix doubling. Word ids are distinct between texts, so a
    window that spans two texts never matches another window.
    """
    n_words = len(words)
    text_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    window_ids = pd.factorize(
        text_ids * n_words + words.dictionary_encode().indices.to_numpy()
    )[0]
    width = 1
    while width < REPEAT_WINDOW:
        window_ids = pd.factorize(window_ids[:-width] * n_words + window_ids[width:])[0]
        width *= 2
    starts = np.flatnonzero(np.bincount(window_ids)[window_ids] > 1)
    covered = np.zeros(n_words, bool)
    for step in range(REPEAT_WINDOW):
        covered[starts + step] = True
    return covered
