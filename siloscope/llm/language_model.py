"""Train a sharded trigram language model on a full corpus and score documents with it.

The model is unpruned, so it grows with the corpus and is never broadcast. Trigrams are shuffled
to their owning shard in compressed messages, and the shard returns one sum per document.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from siloscope.llm import parcels
from siloscope.llm.arrays import run_starts, argsort_by_keys, segment_sums
from siloscope.llm.ngram_trie import (
    LOG10_PER_COST,
    Discounts,
    Trie,
    build_trie,
    write_trie,
)
from siloscope.llm.parcels import MESSAGE_SCHEMA
from siloscope.llm.scratch import checkpoint_phase, scratch
from siloscope.llm.vocabulary import (
    END_ID,
    TokenBlock,
    Unigrams,
    Vocabulary,
    build_vocabulary,
    load_vocabulary,
    assign_token_ids,
    iter_token_blocks,
    select_token_columns,
)
from siloscope.session import repartition_by_keys
from siloscope.sources.storage import Workspace, qualify_path

SHARD_TOKENS = 1 << 20

_ASKS_BACKOFF, _ASKS_REST = 1, 2
_LOOKUPS_PER_BATCH = 1 << 18
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class ShardLayout(NamedTuple):
    """Assigns n-grams to shards.

    Shards are range-partitioned by the most recent context word, with about ``shard_tokens``
    occurrences each. To avoid skew, frequent words are salted with a hash of an adjacent word:
    the following word for trigrams, and the preceding word for contexts.
    """

    unigrams: Unigrams
    shard_tokens: int
    folder: str

    @property
    def shards(self) -> int:
        return self.unigrams.tokens // self.shard_tokens + 1

    def path(self, shard: int) -> str:
        return f"{self.folder}/{shard:08d}.arrow"

    def shards_of(self, recent: np.ndarray, *adjacent: np.ndarray) -> list[np.ndarray]:
        """Return the shard of each (recent, adjacent) word pair, one array per ``adjacent`` array."""
        starts = run_starts(recent)
        ids = recent[starts]
        run_lengths = np.diff(starts, append=len(recent))
        bucket = self.unigrams.steps(ids)
        count = self.unigrams.counts[bucket]
        offset = (
            self.unigrams.tokens_before[bucket]
            + (ids - self.unigrams.first_ids[bucket]) * count
        )
        salt_scale = np.where(4 * count > self.shard_tokens, count / 2**32, 0)
        offset, salt_scale = np.repeat(offset, run_lengths), np.repeat(
            salt_scale, run_lengths
        )
        salts = (
            (words.view(np.uint64) * _GOLDEN_RATIO >> 32).view(np.int64)
            for words in adjacent
        )
        return [
            (offset + (salt * salt_scale).astype(np.int64)) // self.shard_tokens
            for salt in salts
        ]


class LanguageModel(NamedTuple):
    vocabulary: Vocabulary
    layout: ShardLayout


def train(
    docs: DataFrame, workspace: Workspace, shard_tokens: int = SHARD_TOKENS
) -> LanguageModel:
    """Train an interpolated Kneser-Ney model on all of ``docs`` and save it in ``workspace``.

    The workspace must be on a file system that is mounted on every executor or accessible to
    PyArrow. ``shard_tokens`` controls per-task memory use and does not affect scores.
    """
    vocabulary = build_vocabulary(docs, workspace)
    with scratch(docs.sparkSession) as temp_workspace:
        tokenized = assign_token_ids(docs.select("text"), vocabulary, temp_workspace)
        return _train(tokenized, vocabulary, workspace, shard_tokens)


def load_model(workspace: Workspace) -> LanguageModel:
    vocabulary = load_vocabulary(workspace)
    metadata = workspace.read("shards").first()
    folder = qualify_path(workspace.spark, workspace.path(metadata.folder))
    return LanguageModel(
        vocabulary, ShardLayout(vocabulary.unigrams, metadata.shard_tokens, folder)
    )


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the ``doc_id`` and text log-likelihood of each row in ``docs``.

    ``score`` is the log10 probability of the ``n_tokens`` tokens, ``n_known`` of which were seen in
    training. ``base_score`` is the same under add-one unigrams, the model's final backoff.

    Null or empty text is scored as one end token. Long texts are not truncated. Duplicate rows and
    rows with a null id are each scored, and each count in training. A model trained on no
    documents has an empty vocabulary and gives every text a probability of 1. Empty input returns
    no rows; other columns are ignored.
    """
    temp_workspace = Workspace.fresh(docs.sparkSession, "numbered-tokens")
    return _score(
        assign_token_ids(
            docs.select("doc_id", "text"), model.vocabulary, temp_workspace
        ),
        model,
    )


def train_and_score(
    docs: DataFrame,
    held_out: Column,
    workspace: Workspace,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """:func:`train` on the rows that are not ``held_out``, then :func:`score` all rows.

    Token ids are assigned once for both steps. Adds ``held_out`` and ``train_tokens``.
    """
    docs = docs.select(
        "doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    vocabulary = build_vocabulary(docs.where("not held_out"), workspace)
    tokenized = assign_token_ids(docs, vocabulary, workspace)
    model = _train(tokenized.where("not held_out"), vocabulary, workspace, shard_tokens)
    train_tokens = F.lit(vocabulary.unigrams.tokens).cast("bigint")
    return _score(tokenized, model).withColumn("train_tokens", train_tokens)


def _trigrams(block: TokenBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (w[i-1], w[i-2], w[i]) for every token, left-padding each text with end tokens."""
    recent = np.roll(block.ids, 1)
    return recent, np.where(recent == END_ID, END_ID, np.roll(block.ids, 2)), block.ids


def _train(
    tokenized: DataFrame,
    vocabulary: Vocabulary,
    workspace: Workspace,
    shard_tokens: int,
) -> LanguageModel:
    spark = workspace.spark
    folder = f"tries-{uuid.uuid4().hex[:8]}"
    layout = ShardLayout(
        vocabulary.unigrams, shard_tokens, qualify_path(spark, workspace.path(folder))
    )
    with scratch(spark) as temp_workspace:
        messages = select_token_columns(tokenized).mapInArrow(
            partial(_route_trigrams, layout=layout), MESSAGE_SCHEMA
        )
        shard_counts = _group_by_shard(messages).applyInArrow(
            _count_shard, f"{MESSAGE_SCHEMA}, n1_n2 array<bigint>"
        )
        counts = checkpoint_phase(temp_workspace, "counts", shard_counts)
        discounts = _estimate_discounts(counts)

        partial_totals = counts.mapInArrow(
            partial(_route_context_counts, layout=layout), MESSAGE_SCHEMA
        )
        totals = _group_by_shard(partial_totals).applyInArrow(
            _aggregate_context_counts, MESSAGE_SCHEMA
        )
        # Write a file even for empty shards, so that a missing file is always an error.
        empty_payload = F.lit(parcels.pack(np.zeros((4, 0), np.int64)))
        placeholders = (
            spark.range(layout.shards)
            .select("id", "id", empty_payload)
            .toDF(*totals.columns)
        )

        def build(trigrams: pa.Table, contexts: pa.Table) -> pa.Table:
            return _build_shard(trigrams, contexts, layout, discounts)

        shard_stats = (
            _group_by_shard(counts.drop("n1_n2"))
            .cogroup(_group_by_shard(totals.union(placeholders)))
            .applyInArrow(build, "shard bigint, trigrams bigint, bytes bigint")
        )
        metadata = {"shard_tokens": F.lit(shard_tokens), "folder": F.lit(folder)}
        checkpoint_phase(workspace, "shards", shard_stats.withColumns(metadata))
    return LanguageModel(vocabulary, layout)


def _group_by_shard(messages: DataFrame) -> GroupedData:
    return repartition_by_keys(messages, "shard").groupBy("shard")


def _route_trigrams(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    for block in iter_token_blocks(batches):
        counts = parcels.sum_by_key(
            [*_trigrams(block), np.ones_like(block.ids)], keys=3
        )
        yield parcels.partition_by_shard(
            counts, *layout.shards_of(counts[0], counts[2]), block.rows[0]
        )


def _bigrams(trigrams: np.ndarray) -> np.ndarray:
    """Return each bigram with its continuation count (the number of distinct preceding words)."""
    return parcels.sum_by_key(
        [trigrams[0], trigrams[2], np.ones_like(trigrams[3])], keys=2
    )


def _count_shard(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate a shard's trigram counts and its bigram and trigram counts-of-counts (n1, n2)."""
    trigrams = parcels.sum_stream_by_key(
        (table for _, _, table in parcels.deserialize_messages(batches)), keys=3
    )
    n1_n2 = [
        np.sum(counts == n)
        for counts in (_bigrams(trigrams)[2], trigrams[3])
        for n in (1, 2)
    ]
    shard = key[0].as_py()
    message_batch = parcels.build_message_batch(
        [shard], shard, [parcels.pack(trigrams)]
    )
    yield message_batch.append_column("n1_n2", pa.array([n1_n2], pa.list_(pa.int64())))


def _estimate_discounts(counts: DataFrame) -> Discounts:
    """Compute Ney's discount n1 / (n1 + 2 n2) per order, smoothed to lie strictly within (0, 1)."""
    sums = counts.selectExpr(*[f"nvl(sum(n1_n2[{i}]), 0)" for i in range(4)]).first()
    return Discounts(*((n1 + 1) / (n1 + 2 * n2 + 2) for n1, n2 in (sums[:2], sums[2:])))


def _route_context_counts(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Route each context's partial token and distinct-successor counts to its owning shard.

    Single-word contexts use a sentinel older word, one past the last vocabulary id.
    """

    def sum_by_context(
        recent: np.ndarray, older: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        starts = run_starts(recent, older)
        n_distinct = np.diff(starts, append=len(recent))
        return np.stack(
            [recent[starts], older[starts], np.add.reduceat(counts, starts), n_distinct]
        )

    for shard, _, trigrams in parcels.deserialize_messages(batches):
        recent, _, continuation_counts = _bigrams(trigrams)
        single_word_contexts = sum_by_context(
            recent, np.full_like(recent, layout.unigrams.size), continuation_counts
        )
        contexts = np.hstack(
            [
                sum_by_context(trigrams[0], trigrams[1], trigrams[3]),
                single_word_contexts,
            ]
        )
        yield parcels.partition_by_shard(
            contexts, *layout.shards_of(contexts[0], contexts[1]), shard
        )


def _aggregate_context_counts(received: pa.Table) -> pa.Table:
    """Sum partial counts. Senders get the totals they contributed to; the owning shard gets all."""
    if received["sender"] == received["shard"]:
        return received
    owners, senders, partials = zip(
        *parcels.deserialize_messages(received.to_batches())
    )
    totals = parcels.sum_by_key(np.hstack(partials), keys=2)
    roots = np.unique(totals[0])
    radix = int(totals[1].max()) + 1

    def encode_keys(contexts: np.ndarray) -> np.ndarray:
        return np.searchsorted(roots, contexts[0]) * radix + contexts[1]

    context_keys = encode_keys(totals)
    responses = {owners[0]: parcels.pack(totals)}
    for sender, partial_counts in zip(senders, partials):
        if sender not in responses:
            responses[sender] = parcels.pack(
                totals[:, np.searchsorted(context_keys, encode_keys(partial_counts))]
            )
    return pa.table(
        parcels.build_message_batch(
            list(responses), owners[0], list(responses.values())
        )
    )


def _build_shard(
    counts: pa.Table, totals: pa.Table, layout: ShardLayout, discounts: Discounts
) -> pa.Table:
    shard = totals["shard"][0].as_py()
    trigrams, contexts = (
        np.hstack(
            [
                np.zeros((4, 0), np.int64),
                *(t for *_, t in parcels.deserialize_messages(messages.to_batches())),
            ]
        )
        for messages in (counts, totals)
    )
    contexts = contexts[:, argsort_by_keys(contexts[0], contexts[1])]
    trie = build_trie(trigrams, contexts, layout.unigrams, discounts)
    size_bytes = write_trie(trie, layout.path(shard))
    return pa.table(
        {"shard": [shard], "trigrams": [trigrams.shape[1]], "bytes": [size_bytes]}
    )


def _score(tokenized: DataFrame, model: LanguageModel) -> DataFrame:
    layout = model.layout
    tokens = select_token_columns(tokenized)
    costs = (
        tokens.mapInArrow(partial(_route_lookups, layout=layout), MESSAGE_SCHEMA)
        # Any task can open any shard, so Spark can split a hot shard's lookups across tasks.
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(partial(_resolve_lookups, layout=layout), MESSAGE_SCHEMA)
        .groupBy("sender")
        .applyInArrow(_sum_lookup_costs, "row bigint, cost bigint")
    )
    base_scores = tokens.mapInArrow(
        partial(_unigram_scores, unigrams=layout.unigrams),
        "row bigint, n_tokens bigint, n_known bigint, base_score double",
    )
    scored = (
        tokenized.drop("common_ids", "rare_ids")
        .join(base_scores, "row")
        .join(costs, "row")
    )
    return scored.withColumn("score", F.col("cost") * LOG10_PER_COST + 0.0).drop(
        "row", "cost"
    )


def _route_lookups(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Route lookups for each token's two cost terms: one request if co-located, otherwise two."""
    for block in iter_token_blocks(batches):
        recent, older, word = _trigrams(block)
        row = np.repeat(block.rows - block.rows.min(), np.diff(block.offsets))
        order = argsort_by_keys(recent, older)
        recent, older, word, row = recent[order], older[order], word[order], row[order]
        word_shards, context_shards = layout.shards_of(recent, word, older)
        cross_shard = np.flatnonzero(word_shards != context_shards)
        flags = np.full(
            len(word) + len(cross_shard), _ASKS_BACKOFF | _ASKS_REST, np.int8
        )
        flags[cross_shard], flags[len(word) :] = _ASKS_REST, _ASKS_BACKOFF
        requests = [
            np.append(column, column[cross_shard]) for column in (recent, older, row)
        ]
        requests += [np.pad(word, (0, len(cross_shard))), flags]
        yield parcels.partition_by_shard(
            requests,
            np.append(word_shards, context_shards[cross_shard]),
            block.rows.min(),
        )


def _resolve_lookups(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    for shard, received in groupby(
        parcels.deserialize_messages(batches), key=lambda message: message[0]
    ):
        trie = Trie(layout.path(shard), layout.unigrams)
        for senders, tables in parcels.batch_messages(received, _LOOKUPS_PER_BATCH):
            recent, older, _, word, flags = np.hstack(tables)
            backoff_costs, remaining_costs = trie.costs(recent, older, word)
            costs = backoff_costs * (flags & _ASKS_BACKOFF > 0) + remaining_costs * (
                flags & _ASKS_REST > 0
            )
            for sender, (_, _, row, _, _) in zip(senders, tables):
                sender_costs, costs = np.split(costs, [len(row)])
                rows, sums = parcels.sum_by_key([row, sender_costs], keys=1)
                response = [rows, np.maximum(sums, 0), np.maximum(-sums, 0)]
                yield parcels.build_message_batch(
                    [shard], sender, [parcels.pack(response)]
                )


def _sum_lookup_costs(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    responses = (table for _, _, table in parcels.deserialize_messages(batches))
    rows, positive_part, negative_part = parcels.sum_stream_by_key(responses, keys=1)
    yield pa.record_batch(
        {"row": rows + key[0].as_py(), "cost": positive_part - negative_part}
    )


def _unigram_scores(
    batches: Iterator[pa.RecordBatch], unigrams: Unigrams
) -> Iterator[pa.RecordBatch]:
    for rows, ids, offsets in iter_token_blocks(batches):
        yield pa.record_batch(
            {
                "row": rows,
                "n_tokens": np.diff(offsets),
                "n_known": segment_sums(ids < unigrams.size, offsets),
                "base_score": np.add.reduceat(
                    np.log10(unigrams.probabilities(ids)), offsets[:-1]
                ),
            }
        )
