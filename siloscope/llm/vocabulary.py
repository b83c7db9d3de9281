"""Build a frequency-ranked vocabulary of a whole corpus and encode documents as token ids.

Text is split on ASCII whitespace with A-Z lowercased, and each document gets one end token.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siloscope.llm.arrays import (
    balanced_slices,
    to_binary_array,
    rebatch_by_bytes,
    byte_lengths,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    split_words,
)
from siloscope.llm.corpus import text_or_empty, with_text_metrics
from siloscope.llm.relational import with_prefix_sum
from siloscope.llm.scratch import checkpoint_phase, scratch
from siloscope.sources.storage import Workspace

END_TOKEN = ""
END_ID = 0
MAX_COMMON_WORDS = 1 << 20

_MAX_COMMON_BYTES = 48
_RARE_ID = -1
_LOOKUP_TABLE_SIZE = 1 << 17
_BATCH_BYTES = 32 << 20
_SLICE_BYTES = 1 << 20
_BLOCK_TOKENS = 1 << 20


@dataclass(frozen=True)
class Unigrams:
    """Unigram counts by token id, run-length encoded as a decreasing step function.

    N tokens have at most sqrt(2N) distinct counts, so this stays small for any corpus. The last
    step has count 0 and holds the id shared by all out-of-vocabulary words.
    """

    first_ids: np.ndarray
    counts: np.ndarray

    @property
    def size(self) -> int:
        """The number of distinct tokens."""
        return int(self.first_ids[-1])

    @property
    def tokens_before(self) -> np.ndarray:
        """The cumulative number of corpus tokens before each step."""
        return lengths_to_offsets(np.diff(self.first_ids) * self.counts[:-1])

    @property
    def tokens(self) -> int:
        return int(self.tokens_before[-1])

    @cached_property
    def _first_steps(self) -> np.ndarray:
        return (
            np.searchsorted(self.first_ids, np.arange(_LOOKUP_TABLE_SIZE), "right") - 1
        )

    def steps(self, ids: np.ndarray) -> np.ndarray:
        """Return each id's step index, by table lookup if frequent and binary search otherwise."""
        steps = self._first_steps.take(ids, mode="clip")
        rare_indices = np.flatnonzero(ids >= _LOOKUP_TABLE_SIZE)
        steps[rare_indices] = (
            np.searchsorted(self.first_ids, ids[rare_indices], "right") - 1
        )
        return steps

    def probabilities(self, ids: np.ndarray) -> np.ndarray:
        """Return probabilities with add-one smoothing, including for the out-of-vocabulary id."""
        return (self.counts[self.steps(ids)] + 1) / (self.tokens + self.size + 1)


class Vocabulary(NamedTuple):
    words: DataFrame
    """``word``, ``id`` and ``count``. Id 0 is the end token; words follow by descending count."""
    unigrams: Unigrams


def build_vocabulary(docs: DataFrame, workspace: Workspace) -> Vocabulary:
    """Count the tokens in ``docs``, assign their ids and save the vocabulary to ``workspace``."""
    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        _count_words, "word string, n bigint"
    )
    totals = partial_counts.groupBy("word").agg(F.sum("n").alias("count"))
    with scratch(docs.sparkSession) as temp_workspace:
        counts = checkpoint_phase(temp_workspace, "counts", totals)
        sort_keys = [F.col("word") != END_TOKEN, F.desc("count"), F.col("word")]
        checkpoint_phase(
            workspace, "vocabulary", with_prefix_sum(counts, sort_keys, F.lit(1), "id")
        )
    return load_vocabulary(workspace)


def load_vocabulary(workspace: Workspace) -> Vocabulary:
    words = workspace.read("vocabulary")
    steps = words.groupBy("count", F.col("id") == END_ID).agg(
        (F.max("id") + 1).alias("end")
    )
    steps = steps.select("count", "end").toArrow().sort_by("end")
    first_ids = np.insert(steps["end"].to_numpy(), 0, 0)
    return Vocabulary(
        words, Unigrams(first_ids, np.append(steps["count"].to_numpy(), 0))
    )


def assign_token_ids(
    docs: DataFrame,
    vocabulary: Vocabulary,
    workspace: Workspace,
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Replace ``text`` with its token ids, add a unique ``row`` id and save the result.

    The ``common_words`` most frequent words, except unusually long ones, are broadcast for a
    map-side lookup. The remaining words are joined with the vocabulary; because they are rare,
    the join is not skewed.
    """
    is_frequent = F.col("id") < common_words
    is_short = F.octet_length("word") <= _MAX_COMMON_BYTES
    short_word = F.when(is_short, F.col("word")).alias("word")
    top_words = vocabulary.words.where(is_frequent).select("id", short_word).toArrow()
    broadcast_words = docs.sparkSession.sparkContext.broadcast(
        top_words.sort_by("id")["word"].combine_chunks()
    )

    def encode_common_words(batches: Iterator[pa.Array]) -> Iterator[dict]:
        for texts in rebatch_by_bytes(batches, _BATCH_BYTES):
            words, offsets = _words(texts)
            ids = (
                pc.index_in(words, broadcast_words.value).fill_null(_RARE_ID).to_numpy()
            )
            is_rare = ids == _RARE_ID
            terminated_ids = np.insert(ids, offsets[1:], END_ID)
            yield {
                "common_ids": to_binary_array(
                    terminated_ids, offsets + np.arange(len(offsets))
                ),
                "rare_words": to_list_array(
                    words.filter(is_rare).combine_chunks(),
                    np.searchsorted(np.flatnonzero(is_rare), offsets),
                ),
            }

    with scratch(docs.sparkSession) as temp_workspace:
        partly_encoded = with_text_metrics(
            docs, encode_common_words, "common_ids binary, rare_words array<string>"
        )
        partly_encoded = partly_encoded.drop("text", "rare_ids").withColumn(
            "row", F.monotonically_increasing_id()
        )
        partly_encoded = checkpoint_phase(
            temp_workspace, "partly_numbered", partly_encoded
        )
        position_and_id = F.struct(
            "place", F.coalesce("id", F.lit(vocabulary.unigrams.size)).alias("id")
        )
        rare_ids = (
            partly_encoded.select(
                "row", F.posexplode("rare_words").alias("place", "word")
            )
            .join(vocabulary.words.where(~(is_frequent & is_short)), "word", "left")
            .groupBy("row")
            .agg(F.sort_array(F.collect_list(position_and_id))["id"].alias("rare_ids"))
        )
        encoded_docs = partly_encoded.drop("rare_words").join(rare_ids, "row", "left")
        return checkpoint_phase(workspace, "tokens", encoded_docs)


class TokenBlock(NamedTuple):
    """Concatenated token ids for a batch of complete documents."""

    rows: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray


def select_token_columns(encoded_docs: DataFrame) -> DataFrame:
    """Select the :func:`assign_token_ids` output columns that :func:`iter_token_blocks` reads."""
    return encoded_docs.select("row", "common_ids", "rare_ids")


def iter_token_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenBlock]:
    for batch in batches:
        for chunk in balanced_slices(
            byte_lengths(batch["common_ids"]) // 4, _BLOCK_TOKENS
        ):
            docs = batch[chunk]
            data, offsets = flatten_bytes(docs["common_ids"])
            ids = data.view(np.int32).astype(np.int64)
            ids[ids == _RARE_ID] = docs["rare_ids"].flatten().to_numpy()
            yield TokenBlock(docs["row"].to_numpy(), ids, offsets // 4)


def _words(texts: pa.Array) -> tuple[pa.ChunkedArray, np.ndarray]:
    chunks = [
        split_words(pc.ascii_lower(chunk))
        for chunk in rebatch_by_bytes([texts], _SLICE_BYTES)
    ]
    word_counts = np.concatenate([np.diff(offsets) for _, offsets in chunks])
    return pa.chunked_array([words for words, _ in chunks]), lengths_to_offsets(
        word_counts
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in rebatch_by_bytes((batch["text"] for batch in batches), _BATCH_BYTES):
        words, counts = pc.value_counts(_words(texts)[0]).flatten()
        yield pa.record_batch({"word": words, "n": counts})
        yield pa.record_batch(
            {"word": pa.array([END_TOKEN], words.type), "n": [len(texts)]}
        )
