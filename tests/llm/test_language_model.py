import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siloscope.llm import elias_fano, parcels, queries
from siloscope.llm.language_model import load_model, score, train
from siloscope.llm.ngram_trie import LOG10_PER_COST, quantise
from siloscope.llm.vocabulary import (
    build_vocabulary,
    assign_token_ids,
    iter_token_blocks,
)
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_prose, collect_records

END_TOKEN = b""


def extract_trigrams(text):
    tokens = [END_TOKEN, END_TOKEN, *(text or "").encode().lower().split(), END_TOKEN]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceNgramOrder:
    """Reference implementation of absolute discounting for a single n-gram order."""

    def __init__(self, counts):
        self.counts = counts
        self.totals = Counter()
        self.types = Counter()
        for ngram, count in counts.items():
            self.totals[ngram[:-1]] += count
            self.types[ngram[:-1]] += 1
        count_of_counts = Counter(counts.values())
        self.discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )

    def backoff(self, ngram):
        total = self.totals[ngram[:-1]]
        return self.discount * self.types[ngram[:-1]] / total if total else 1

    def own_share(self, ngram):
        count = self.counts[ngram]
        return (count - self.discount) / self.totals[ngram[:-1]] if count else 0


class ReferenceKneserNeyModel:
    """In-memory reference implementation of an interpolated Kneser-Ney trigram model."""

    def __init__(self, texts):
        ngrams = [ngram for text in texts for ngram in extract_trigrams(text)]
        self.words = Counter(ngram[2] for ngram in ngrams)
        self.tokens = len(ngrams)
        continuation_counts = Counter(ngram[1:] for ngram in set(ngrams))
        self.orders = {
            3: ReferenceNgramOrder(Counter(ngrams)),
            2: ReferenceNgramOrder(continuation_counts),
        }

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.words[ngram[0]] + 1) / (self.tokens + len(self.words) + 1)
        order = self.orders[len(ngram)]
        return order.own_share(ngram) + order.backoff(ngram) * self.probability(
            ngram[1:]
        )

    def stored_factors(self, ngram):
        if len(ngram) == 1 or self.orders[len(ngram)].counts[ngram]:
            return [self.probability(ngram)]
        return [self.orders[len(ngram)].backoff(ngram), *self.stored_factors(ngram[1:])]

    def check(self, row, text):
        ngrams = extract_trigrams(text)
        log_factors = np.log10(
            [factor for ngram in ngrams for factor in self.stored_factors(ngram)]
        )
        quantised = np.rint(np.sqrt(log_factors / LOG10_PER_COST)) ** 2 * LOG10_PER_COST
        base_score = sum(math.log10(self.probability(ngram[2:])) for ngram in ngrams)
        assert row["n_tokens"] == len(ngrams)
        assert row["n_known"] == sum(self.words[ngram[2]] > 0 for ngram in ngrams)
        assert row["base_score"] == pytest.approx(base_score, rel=1e-10)
        assert row["score"] == pytest.approx(quantised.sum(), rel=1e-10)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 300) | st.integers(0, 2**50), max_size=300),
    st.integers(0, 2**51),
)
def test_elias_fano_indexing_and_search_match_numpy(values, probe):
    values = np.sort(np.array(values, np.int64))
    encoded = elias_fano.EliasFano(elias_fano.encode(values))
    targets = np.concatenate([values, values + 1, [0, probe]])
    positions, is_match = encoded.successor(targets)
    assert np.array_equal(encoded[np.arange(len(values))], values)
    assert np.array_equal(positions, np.searchsorted(values, targets))
    assert np.array_equal(is_match, np.isin(targets, values))


def test_elias_fano_stays_within_size_bound():
    values = np.sort(np.random.default_rng(0).integers(0, 2**24, 2**14))
    assert 8 * len(elias_fano.encode(values)) / len(values) < 2 + 10 + 0.1


def test_quantisation_error_is_within_half_a_step():
    log_probs = -np.linspace(0, 16, 5000)
    error = np.abs(
        quantise(10**log_probs).astype(int) ** 2 * LOG10_PER_COST - log_probs
    )
    assert error.max() < 0.063 and error[log_probs > -1].max() < 0.016


def test_sum_stream_by_key_matches_in_memory_aggregation(monkeypatch):
    monkeypatch.setattr(parcels, "_MERGE_AFTER", 50)
    tables = np.random.default_rng(0).integers(0, 9, (40, 3, 30)) ** 9
    expected = Counter()
    for a, b, count in np.hstack(tables).T.tolist():
        expected[a, b] += count
    totals = parcels.sum_stream_by_key(
        map(parcels.unpack, map(parcels.pack, tables)), keys=2
    )
    assert totals.T.tolist() == [[*key, expected[key]] for key in sorted(expected)]


@pytest.mark.parametrize("shard_tokens", [700, 1 << 20])
def test_scores_match_kneser_ney_regardless_of_shard_size(
    spark, workspace, shard_tokens
):
    train_texts = [*EDGE_CASE_TEXTS, *[generate_prose(5, 80)] * 40, "of the " * 3000]
    train(documents(spark, train_texts), workspace, shard_tokens)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(5, 80),
        generate_prose(6, 5000),
        "unheard of the words of an",
    ]
    rows = collect_records(score(documents(spark, texts), load_model(workspace)))
    reference = ReferenceKneserNeyModel(train_texts)
    for row, text in zip(rows, texts, strict=True):
        reference.check(row, text)
    sizes = [row.trigrams for row in workspace.read("shards").collect()]
    assert (
        sum(sizes) == len(reference.orders[3].counts)
        and max(sizes) < 1.3 * shard_tokens
    )


def test_smoothed_probabilities_sum_to_one():
    reference = ReferenceKneserNeyModel([generate_prose(0, 500)])
    for context in [(END_TOKEN, END_TOKEN), (b"an", b"an"), (b"unheard", b"ber")]:
        total = sum(
            reference.probability((*context, word))
            for word in [*reference.words, b"unheard"]
        )
        assert total == pytest.approx(1)


def test_assigns_rare_word_ids_via_join(spark, workspace):
    texts = [generate_prose(0, 900), None, "unheard an unheard", generate_prose(1, 300)]
    vocabulary = build_vocabulary(documents(spark, texts[:2]), workspace)
    ids = {row.word.encode(): row.id for row in vocabulary.words.collect()}
    encoded_df = assign_token_ids(
        documents(spark, texts), vocabulary, workspace, common_words=5
    )
    blocks = iter_token_blocks(encoded_df.toArrow().sort_by("doc_id").to_batches())
    assert sorted(ids.values()) == list(range(len(ids)))
    assert np.concatenate([block.ids for block in blocks]).tolist() == [
        ids.get(ngram[2], len(ids))
        for text in texts
        for ngram in extract_trigrams(text)
    ]


def test_model_trained_on_empty_corpus_scores_zero(spark, workspace):
    model = train(documents(spark, []), workspace)
    [row] = collect_records(score(documents(spark, ["two words"]), model))
    assert (row["n_tokens"], row["n_known"], row["base_score"], row["score"]) == (
        3,
        0,
        0,
        0,
    )


def test_scores_match_reference_on_sample_corpus(spark, corpus_dir, stored_texts):
    held_out = {
        doc_id for doc_id in stored_texts if zlib.crc32(b"%d" % doc_id) % 7 == 2
    }
    reference = ReferenceKneserNeyModel(
        text for doc_id, text in stored_texts.items() if doc_id not in held_out
    )
    rows = collect_records(queries.language_model_scores(spark, corpus_dir))
    assert len(rows) == len(stored_texts)
    for row in rows:
        assert (row["held_out"], row["train_tokens"]) == (
            row["doc_id"] in held_out,
            reference.tokens,
        )
        reference.check(row, stored_texts[row["doc_id"]])
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0
