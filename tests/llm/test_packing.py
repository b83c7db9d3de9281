import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from siloscope.llm import queries
from siloscope.llm.packing import (
    PackingConfig,
    find_optimal_cuts,
    assign_sequence_ids,
    pack_documents,
    build_padded_sequences,
)
from siloscope.llm.tokenizing import tokenizer_file
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_prose, collect_records


def run_packing(docs, **settings):
    chunks = pack_documents(
        docs, tokenizer_file(queries.WORD_TOKENIZER), PackingConfig(**settings)
    )
    return collect_records(assign_sequence_ids(chunks), "sequence_id", "offset")


def get_token_ids(chunk):
    return np.frombuffer(chunk["ids"], "<u4").tolist()


def check_sequence_lengths(chunks, window):
    """Assert that chunks and sequence IDs are contiguous, then return each sequence's token count."""
    sequence_lengths = Counter()
    doc_lengths = Counter()
    for chunk in chunks:
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        assert chunk["start"] == doc_lengths[chunk["doc_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
        doc_lengths[chunk["doc_id"]] += chunk["length"]
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= window
    )
    assert doc_lengths == {chunk["doc_id"]: chunk["doc_tokens"] for chunk in chunks}
    return list(sequence_lengths.values())


@pytest.mark.parametrize("seed", range(20))
def test_optimal_cuts_match_reference_minimum_cost(seed):
    rng, window = random.Random(seed), 30
    boundaries = np.cumsum([0, *rng.choices(range(1, 14), k=80)]).tolist()
    penalties = {boundary: rng.choice([0, 3, 11]) for boundary in boundaries}

    def compute_cost(start, end):
        return window - (end - start) + penalties[end]

    min_cost = {0: 0}
    for end in boundaries[1:]:
        min_cost[end] = min(
            min_cost[start] + compute_cost(start, end)
            for start in min_cost
            if end - start <= window
        )
    cuts = find_optimal_cuts(boundaries, list(penalties.values()), window)
    assert (cuts[0], cuts[-1]) == (0, boundaries[-1]) and max(np.diff(cuts)) <= window
    assert (
        sum(compute_cost(*pair) for pair in pairwise(cuts)) == min_cost[boundaries[-1]]
    )


def test_sequences_contain_every_token_once_in_order(
    spark, word_tokenizer, no_broadcasts
):
    texts = [*EDGE_CASE_TEXTS, *(generate_prose(seed, 5 * seed) for seed in range(60))]
    docs = documents(spark, texts, ids=[37 * i - 500 for i in range(len(texts))])
    chunks = run_packing(docs, window=128, run_bytes=5000)
    check_sequence_lengths(chunks, 128)
    encoded = [
        word_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [id_ for chunk in chunks for id_ in get_token_ids(chunk)] == [
        id_ for ids in encoded for id_ in [*ids, 1]
    ]
    assert run_packing(docs.repartition(7), window=128, run_bytes=5000) == chunks


def test_splits_at_sentence_or_document_boundaries(spark, word_tokenizer):
    sentences = [f"{'so ' * (i % 9)}it goes." for i in range(300)]
    texts = [" ".join(sentences[start : start + 25]) for start in range(0, 300, 25)]
    last_ids = {
        get_token_ids(chunk)[-1]
        for chunk in run_packing(documents(spark, texts), window=100)
    }
    assert last_ids == {1, word_tokenizer.token_to_id(".</w>")}


def test_high_sentence_penalty_pads_instead_of_splitting_documents(spark):
    docs = documents(spark, ["it goes. " * 20] * 12)
    no_penalty_chunks, high_penalty_chunks = (
        run_packing(docs, window=100, sentence_penalty=penalty) for penalty in (0, 1000)
    )
    assert len(check_sequence_lengths(no_penalty_chunks, 100)) == 8
    assert check_sequence_lengths(high_penalty_chunks, 100) == [61] * 12


def test_consecutive_long_documents_are_distributed_across_tasks(spark):
    docs = documents(spark, [generate_prose(0, 300)] * 64)
    chunks = pack_documents(
        docs, tokenizer_file(queries.WORD_TOKENIZER), PackingConfig(run_bytes=4000)
    )
    docs_per_run = Counter(
        run for run, _ in chunks.select("run", "doc_id").distinct().collect()
    )
    assert max(docs_per_run.values()) <= 3


def test_skewed_doc_ids_are_distributed_across_tasks(spark):
    input_rows = [(5, generate_prose(seed, 60)) for seed in range(200)] + [
        (6, generate_prose(0, 60))
    ] * 200
    input_rows += [(None, generate_prose(1, 60))] * 200 + [
        (doc_id, "so it goes") for doc_id in (4, 7, 900)
    ]
    ids, texts = zip(*input_rows)
    docs = documents(spark, texts, ids)
    tokenizer = tokenizer_file(queries.WORD_TOKENIZER)
    chunks, repartitioned_chunks = (
        collect_records(
            pack_documents(df, tokenizer, PackingConfig(run_bytes=8000)),
            "run",
            "sequence_in_run",
            "offset",
        )
        for df in (docs, docs.repartition(7))
    )
    first_chunks = [chunk for chunk in chunks if chunk["start"] == 0]
    non_null_ids = [
        chunk["doc_id"] for chunk in first_chunks if chunk["doc_id"] is not None
    ]
    assert Counter(chunk["doc_id"] for chunk in first_chunks) == Counter(
        ids
    ) and non_null_ids == sorted(non_null_ids)
    assert max(Counter(chunk["run"] for chunk in first_chunks).values()) < 40
    assert repartitioned_chunks == chunks


def test_padded_sequences_concatenate_chunks_and_right_pad(spark):
    config = PackingConfig(window=64, pad_id=70_000)
    docs = documents(
        spark, [None, *(generate_prose(seed, 3 * seed) for seed in range(20))]
    )
    chunks = assign_sequence_ids(
        pack_documents(docs, tokenizer_file(queries.WORD_TOKENIZER), config)
    )
    by_sequence = defaultdict(list)
    for chunk in collect_records(chunks, "sequence_id", "offset"):
        by_sequence[chunk["sequence_id"]].append(chunk)
    rows = collect_records(build_padded_sequences(chunks, config), "sequence_id")
    for row, sequence_chunks in zip(rows, by_sequence.values(), strict=True):
        ids = [id_ for chunk in sequence_chunks for id_ in get_token_ids(chunk)]
        assert get_token_ids(row) == ids + [70_000] * (64 - len(ids)) and row[
            "n_tokens"
        ] == len(ids)
        assert row["doc_ids"] == [chunk["doc_id"] for chunk in sequence_chunks]
        assert row["offsets"] == [chunk["offset"] for chunk in sequence_chunks]
    assert build_padded_sequences(chunks.limit(0)).count() == 0


def test_packs_duplicate_rows_and_null_ids(spark):
    docs = documents(
        spark, ["it goes", "it goes", "so", None, "so it"], ids=[4, 4, None, None, 5]
    )
    chunk_counts = Counter(
        (chunk["doc_id"], chunk["length"]) for chunk in run_packing(docs)
    )
    assert chunk_counts == {(4, 3): 2, (None, 2): 1, (None, 1): 1, (5, 3): 1}


def test_packed_sequences_match_tokenizer_on_sample_corpus(
    spark, corpus_dir, stored_texts, word_tokenizer
):
    chunks = collect_records(
        queries.packed_sequences(spark, corpus_dir), "sequence_id", "offset"
    )
    assert np.mean(check_sequence_lengths(chunks, 2048)) > 0.98 * 2048
    by_document = defaultdict(list)
    for chunk in chunks:
        by_document[chunk["doc_id"]].append(chunk)
    for doc_id, text in stored_texts.items():
        ids = np.array(
            [*word_tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        assert by_document[doc_id][0]["doc_tokens"] == len(ids)
        for chunk in by_document[doc_id]:
            assert chunk["ids_crc32"] == zlib.crc32(
                ids[chunk["start"] :][: chunk["length"]]
            )
