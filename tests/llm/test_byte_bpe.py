import base64
import hashlib
import random
import string

import numpy as np
import pytest
import tiktoken

from siloscope.llm import queries
from siloscope.llm.byte_bpe import MAX_QUERY_WORD_BYTES, SPLIT_PATTERN, BytePairCodec
from siloscope.llm.tokenizing import tokenizer_file
from tests.llm.texts import EDGE_CASE_TEXTS, documents, collect_records


def make_reference_encoder(name):
    lines = map(bytes.split, tokenizer_file(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def assert_round_trip(spark, name, texts):
    codec = BytePairCodec(spark, tokenizer_file(name))
    encode = make_reference_encoder(name)
    rows = collect_records(codec.decode(codec.encode(documents(spark, texts))))
    assert [
        row["doc_id"] for row, text in zip(rows, texts) if row["ids"] != encode(text)
    ] == []
    assert [row["decoded"] for row in rows] == [(text or "").encode() for text in texts]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_round_trips_edge_cases_and_long_words(spark, name):
    rng = random.Random(0)
    lengths = (MAX_QUERY_WORD_BYTES, MAX_QUERY_WORD_BYTES + 1, 100_000)
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=length)) for length in lengths
    ]
    merge_ties = [char * length for char in "a=0 " for length in range(1, 20)]
    long_runs = [
        "x" + "a" * 50_001,
        "+" + "=" * 9000 + "-" * 4001,
        "語の" * 3000,
        "é" + "ÃÂ" * 999,
    ]
    assert_round_trip(spark, name, [*EDGE_CASE_TEXTS, *words, *merge_ties, *long_runs])


def test_pretokenization_matches_tiktoken_across_unicode(spark):
    code_points = [
        code_point for code_point in range(0x34000) if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(
            f"{chr(code_point)}'s" for code_point in code_points[start : start + 2048]
        )
        for start in range(0, len(code_points), 2048)
    ]
    assert_round_trip(spark, queries.BYTE_RANKS, texts)


def test_invalid_token_ids_decode_to_null(spark):
    packed_ids = [
        None,
        b"",
        np.array([64, 99_999], "<u4").tobytes(),
        b"abc",
        b"@\0\0\0",
    ]
    encoded = spark.createDataFrame(
        list(enumerate(packed_ids)), "doc_id bigint, ids binary"
    ).coalesce(1)
    decoded = BytePairCodec(spark, tokenizer_file(queries.BYTE_RANKS)).decode(encoded)
    assert [row["decoded"] for row in collect_records(decoded)] == [
        None,
        b"",
        None,
        None,
        b"a",
    ]


def test_round_trip_matches_tiktoken_on_sample_corpus(spark, corpus_dir, stored_texts):
    encode = make_reference_encoder(queries.BYTE_RANKS)
    assert collect_records(queries.byte_bpe_round_trip(spark, corpus_dir)) == [
        {
            "doc_id": doc_id,
            "n_tokens": len(encode(text)) // 4,
            "ids_sha256": hashlib.sha256(encode(text)).hexdigest(),
            "decoded_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
        for doc_id, text in sorted(stored_texts.items())
    ]
