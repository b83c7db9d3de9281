import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from siloscope.errors import MissingInputError
from siloscope.llm import queries
from siloscope.llm.token_counts import count_tokens
from siloscope.llm.tokenizing import TextEncoder, tokenizer_file
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_prose, collect_records

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]


@pytest.fixture(scope="module", params=VOCABULARIES)
def path(request):
    return tokenizer_file(request.param)


@pytest.fixture(scope="module")
def encode_whole(path):
    if path.suffix == ".model":
        return SentencePieceProcessor(model_file=str(path)).encode
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path):
    return TextEncoder(path.suffix, path.read_bytes())


@pytest.mark.parametrize("sizes", [{}, {"batch_bytes": 500, "piece_bytes": 7}])
def test_counts_match_reference_tokenizer(spark, path, encode_whole, sizes):
    counts_df = count_tokens(documents(spark, EDGE_CASE_TEXTS), path, **sizes)
    assert [
        (row["n_bytes"], row["n_tokens"]) for row in collect_records(counts_df)
    ] == [
        (len((text or "").encode()), len(encode_whole(text or "")))
        for text in EDGE_CASE_TEXTS
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text("  \n\t\r\x01.,!'sA1é語\u0301\u00a0▁\u3000", max_size=12), min_size=1
    )
)
def test_splitting_preserves_token_ids(encoder, encode_whole, texts):
    chunks, offsets = encoder.split(pa.array(texts))
    lookup = encoder.glossary([chunks])
    ids = lookup.ids.take(lookup.entries[0]).to_pylist()
    concatenated = [sum(ids[start:end], []) for start, end in zip(offsets, offsets[1:])]
    assert concatenated == [encode_whole(text) for text in texts]


def test_word_cache_is_bounded(encoder, monkeypatch):
    monkeypatch.setattr("siloscope.llm.tokenizing._REMEMBERED_BYTES", 40)
    for seed in range(3):
        chunks = encoder.split(pa.array([generate_prose(seed, 200)])).texts
        words, ids, (indices,) = encoder.glossary([chunks])
        assert ids.take(indices).to_pylist() == encoder.ids(chunks.to_pylist())
    assert len(words) <= len(chunks.unique()) + 41


def test_only_long_texts_are_split_into_bounded_chunks(encoder):
    chunks, offsets = encoder.split(
        pa.array([generate_prose(0, 50), generate_prose(1, 5000)]), piece_bytes=1000
    )
    assert offsets[1] == 1
    assert max(len(chunk.encode()) for chunk in chunks.to_pylist()) < 1100


def test_token_counts_on_stored_corpus(spark, corpus_dir, stored_texts, word_tokenizer):
    rows = collect_records(queries.token_counts(spark, corpus_dir))
    assert len(rows) == len(stored_texts)
    for row in rows:
        expected = len(
            word_tokenizer.encode(stored_texts[row["doc_id"]], add_special_tokens=False)
        )
        assert (row["n_tokens"], row["over_limit"]) == (expected, expected > 2048)


def test_missing_tokenizer_raises(tmp_path):
    with pytest.raises(MissingInputError):
        tokenizer_file("absent.json", str(tmp_path))
