"""Synthetic texts and DataFrame helpers for testing the corpus operators."""

import random
from itertools import product

import pyarrow as pa

_SYLLABLES = ("an", "ber", "cho", "di", "é", "fur", "gé", "hal", "in", "ßo", "ta", "ul")
WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(WORDS) + 1)]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences and lines of synthetic words with Zipf-distributed frequencies."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=n_words)
    return "".join(
        map(str.__add__, rng.choices(WORDS, _ZIPF_WEIGHTS, k=n_words), separators)
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two Words",
    "  leading and  doubled\t\tand trailing \n",
    "It's 2025; we'll pay $1,000.50 — naïve É İ ΟΔΟΣ e\u0301 \u0301x 語。\n語 😀",
    "no\u00a0break\u00a0 \u00a0wide\u3000 \u2003gap\u0085 \x1c\x00 mark▁ ▁",
    "<|endoftext|> special<|startoftext|>strings <s> </s>",
    "same line\nsame line\n\n\n \n \nsame line\r\nother",
    "again " * 60,
    "a" * 3000 + " " * 700 + "=-" * 300,
    generate_prose(1, 30_000),
]


def documents(spark, texts, ids=None, sources=None, extra=()):
    """Build a documents DataFrame with three partitions; ``extra`` names additional columns."""
    n_rows = len(texts)
    columns = {
        "doc_id": pa.array(range(n_rows) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(n_rows, pa.string()),
        "source": pa.array(sources or [None] * n_rows, pa.string()),
        "n_chars": pa.nulls(n_rows, pa.int64()),
    }
    columns |= {name: pa.array([name] * n_rows, pa.string()) for name in extra}
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def collect_records(df, *sort_cols):
    """Collect rows as dictionaries, sorted by ``sort_cols`` (``doc_id`` by default)."""
    return (
        df.toArrow()
        .sort_by([(name, "ascending") for name in sort_cols or ["doc_id"]])
        .to_pylist()
    )
