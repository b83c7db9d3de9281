"""Pack documents in order into training sequences, preferring document and sentence boundaries."""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siloscope.llm.arrays import (
    to_binary_array,
    rebatch_by_bytes,
    flatten_bytes,
    distinct,
    to_list_array,
    lengths_to_offsets,
    iter_with_memory_release,
)
from siloscope.llm.corpus import text_or_empty, with_text_metrics
from siloscope.llm.relational import number_hot_key_rows, with_prefix_sum
from siloscope.llm.tokenizing import TextEncoder, distribute_encoder
from siloscope.session import broadcast_if_small, checkpoint
from siloscope.tasks import ascending, apply_per_group

_TOKEN_SCHEMA = "ids binary, doc_tokens bigint, sentence_starts array<int>"
PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "run bigint, sequence_in_run bigint, offset bigint"
)

# Cumulative corpus size is tracked per cell (a bucket of adjacent ids) and interpolated within it.
_CELL_BITS = 6
_CELL_SLOTS = 1 << _CELL_BITS
_CELL_KEYS = ["cell", "cell_part"]
_DISTINCT_WORDS_BYTES = 16 << 20
_SLICE_BYTES = 1 << 20
_SENTENCE_END = r"[.!?。！？]['\"”’)\]]*$"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence layout and cut penalties. Penalties are measured in padding tokens."""

    window: int = 2048
    end_id: int = 1
    pad_id: int = 0
    sentence_penalty: int = 32
    """Penalty for cutting a document between sentences. Cuts between documents have none."""
    truncation_penalty: int = 256
    """Penalty for cutting mid-sentence, allowed only in sentences longer than 1/8 of the window."""
    run_bytes: int = 8 << 20
    """Bytes of text packed per task (one run). Each run may end in a partially filled sequence."""


def pack_documents(
    docs: DataFrame, tokenizer: str | Path, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize documents and pack them, in ``doc_id`` order, into sequences of at most one window.

    The corpus is split into runs by cumulative size, so the result does not depend on input
    partitioning. Within a run, dynamic programming finds the cuts that minimise padding plus
    penalties. Tokenization happens map-side, so only token ids are shuffled.

    Returns one row per document piece. ``ids`` (little-endian uint32) holds ``length`` of the
    document's ``doc_tokens`` tokens, beginning at ``start``. The piece is located at ``offset`` in
    the sequence identified by (``run``, ``sequence_in_run``).

    Null or empty text yields only the end token. Long texts span as many sequences as needed.
    Duplicate rows and rows that share an id are all packed, across multiple runs if necessary.
    Rows with a null id are ordered by a hash of their text. Ties go to the later cut. Empty input
    yields empty output; other columns are ignored.
    """
    docs, cells = _assign_cells(docs, packing.run_bytes)
    load_encoder = distribute_encoder(docs.sparkSession, tokenizer)

    def tokenize(batches: Iterator[pa.Array]) -> Iterator[dict]:
        encoder = load_encoder()
        for texts in iter_with_memory_release(
            rebatch_by_bytes(batches, _DISTINCT_WORDS_BYTES)
        ):
            yield from _tokenize(texts, encoder, packing.end_id)

    tokens = with_text_metrics(docs, tokenize, _TOKEN_SCHEMA).drop("text")
    cell_fraction = F.pmod("slot", F.lit(_CELL_SLOTS)) / _CELL_SLOTS
    run = F.floor((F.col("before") + cell_fraction * F.col("size")) / packing.run_bytes)
    with_cells = tokens.join(broadcast_if_small(cells.drop("rows")), _CELL_KEYS)
    with_runs = with_cells.withColumn("run", run).drop(
        *_CELL_KEYS, "slot", "before", "size"
    )
    schema = StructType.fromDDL(PIECE_SCHEMA)
    return apply_per_group(
        with_runs, ["run"], partial(_pack_run, packing=packing), schema
    )


def assign_sequence_ids(pieces: DataFrame) -> DataFrame:
    """Replace (``run``, ``sequence_in_run``) with a contiguous, 0-based ``sequence_id``."""
    pieces = checkpoint(pieces)
    run_sizes = pieces.groupBy("run").agg(
        (F.max("sequence_in_run") + 1).alias("sequences")
    )
    offsets = checkpoint(
        with_prefix_sum(run_sizes, ["run"], F.col("sequences"), "first_sequence")
    )
    return (
        pieces.join(broadcast_if_small(offsets), "run")
        .withColumn("sequence_id", F.col("first_sequence") + F.col("sequence_in_run"))
        .drop("run", "sequences", "first_sequence", "sequence_in_run")
    )


def build_padded_sequences(
    pieces: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Concatenate pieces into padded training sequences, one row per ``sequence_id``.

    ``ids`` holds ``n_tokens`` tokens, right-padded to a full window. ``offsets`` gives the start of
    each entry in ``doc_ids``, as needed to mask cross-document attention.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padding = F.lit(packing.pad_id.to_bytes(4, "little"))
    return sequences.select(
        "sequence_id",
        F.rpad(ids, 4 * packing.window, padding).alias("ids"),
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _assign_cells(docs: DataFrame, run_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Assign each document a cell and a ``slot`` in it; return the documents and the cell sizes.

    If duplicate ids make a cell larger than a run, it is split into parts by row number.
    """
    doc_id = F.col("doc_id").cast("bigint")
    sort_key = F.coalesce(doc_id, F.xxhash64("text"))
    cell = F.shiftright(sort_key, _CELL_BITS)
    docs = docs.select(doc_id.alias("doc_id"), "text").withColumns(
        {"place": sort_key, "cell": cell, "cell_part": F.lit(0), "slot": sort_key}
    )
    cells = _cell_sizes(docs)
    skewed_cells = cells.where(
        (F.col("rows") > _CELL_SLOTS) & (F.col("size") > run_bytes)
    )
    if skewed_cells.isEmpty():
        return docs, cells
    order_by = ["place", "doc_id", F.xxhash64("text")]
    numbered = number_hot_key_rows(
        docs, "cell", skewed_cells.select("cell"), order_by, "number"
    )
    cell_part = F.coalesce(F.shiftright("number", _CELL_BITS), "cell_part")
    docs = numbered.withColumns(
        {"cell_part": cell_part, "slot": F.coalesce("number", "slot")}
    )
    return docs.drop("number"), _cell_sizes(docs)


def _cell_sizes(docs: DataFrame) -> DataFrame:
    """Compute each cell's byte size and prefix sum (``before``). End tokens count as one byte."""
    size = F.sum(F.octet_length(text_or_empty()) + 1)
    cells = docs.groupBy(*_CELL_KEYS).agg(
        size.alias("size"), F.count("*").alias("rows")
    )
    return checkpoint(with_prefix_sum(cells, _CELL_KEYS, F.col("size"), "before"))


def _tokenize(texts: pa.Array, encoder: TextEncoder, end_id: int) -> Iterator[dict]:
    """Yield batches of token ids (in the smallest dtype that fits), counts and sentence starts."""
    id_dtype = np.min_scalar_type(max(encoder.size - 1, end_id))
    chunks = [encoder.split(chunk) for chunk in rebatch_by_bytes([texts], _SLICE_BYTES)]
    words, word_tokens, chunk_indices = encoder.glossary(
        [chunk.texts for chunk in chunks]
    )
    ends_sentence = pc.match_substring_regex(words, _SENTENCE_END).to_numpy(
        zero_copy_only=False
    )
    has_newline = pc.match_substring(words, "\n").to_numpy(zero_copy_only=False)

    for chunk, indices in zip(chunks, chunk_indices, strict=True):
        word_idx = indices.to_numpy()
        tokens = word_tokens.take(word_idx)
        word_starts = tokens.offsets.to_numpy()
        text_starts = word_starts[chunk.offsets]
        ids = np.insert(
            tokens.flatten().to_numpy().astype(id_dtype), text_starts[1:], end_id
        )
        doc_tokens = np.diff(text_starts).astype(np.int64) + 1

        starts_sentence = has_newline[word_idx] | np.roll(ends_sentence[word_idx], 1)
        starts_sentence[chunk.offsets[:-1]] = False
        first_words = np.flatnonzero(starts_sentence)
        list_offsets = np.searchsorted(first_words, chunk.offsets)
        starts = word_starts[first_words] - np.repeat(
            text_starts[:-1], np.diff(list_offsets)
        )
        yield {
            "ids": to_binary_array(ids, lengths_to_offsets(doc_tokens)),
            "doc_tokens": doc_tokens,
            "sentence_starts": to_list_array(starts, list_offsets),
        }


def find_optimal_cuts(
    positions: list[int], penalties: list[int], window: int
) -> list[int]:
    """Return the cut positions, including the first and last, that minimise padding plus penalties.

    A window from position i to j needs ``window - (j - i)`` padding tokens, so the best start for j
    is the one within a window that minimises cost plus position. A monotonic queue on that sum
    finds it in amortised constant time. Positions must be ascending and at most one window apart.
    """
    predecessors = {}
    queue = deque([(positions[0], positions[0])])
    for position, penalty in zip(positions[1:], penalties[1:]):
        while queue[0][1] < position - window:
            queue.popleft()
        window_min, predecessors[position] = queue[0]
        cost_plus_position = window_min + window + penalty
        while queue and queue[-1][0] >= cost_plus_position:
            queue.pop()
        queue.append((cost_plus_position, position))

    cuts = [positions[-1]]
    while cuts[-1] in predecessors:
        cuts.append(predecessors[cuts[-1]])
    return cuts[::-1]


def _candidate_cuts(
    doc_offsets: np.ndarray, sentence_offsets: np.ndarray, packing: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return all candidate cut positions and their penalties."""
    bounds, _ = distinct(np.concatenate([doc_offsets, sentence_offsets]))
    stride = max(packing.window // 64, 1)
    long_sentences = np.flatnonzero(np.diff(bounds) > packing.window // 8)
    fallback_cuts = [
        np.arange(bounds[i] + stride, bounds[i + 1], stride) for i in long_sentences
    ]
    positions = np.sort(np.concatenate([bounds, *fallback_cuts]))
    penalties = np.full(len(positions), packing.truncation_penalty)
    penalties[np.searchsorted(positions, sentence_offsets)] = packing.sentence_penalty
    penalties[np.searchsorted(positions, doc_offsets)] = 0
    return positions.tolist(), penalties.tolist()


def _pack_run(docs: pa.Table, packing: PackingConfig) -> pa.Table:
    docs = ascending(docs, "place", "doc_id", "ids")
    doc_offsets = lengths_to_offsets(docs["doc_tokens"].to_numpy())
    data, _ = flatten_bytes(docs["ids"].combine_chunks())
    ids = data.view(f"<u{len(data) // doc_offsets[-1]}").astype("<u4")
    starts = docs["sentence_starts"].combine_chunks()
    sentence_offsets = (
        doc_offsets[pc.list_parent_indices(starts).to_numpy()]
        + starts.flatten().to_numpy()
    )

    cuts = np.array(
        find_optimal_cuts(
            *_candidate_cuts(doc_offsets, sentence_offsets, packing), packing.window
        )
    )
    bounds = np.union1d(cuts, doc_offsets)
    doc_idx = np.searchsorted(doc_offsets, bounds[:-1], "right") - 1
    sequence_idx = np.searchsorted(cuts, bounds[:-1], "right") - 1
    return pa.table(
        {name: docs[name].take(doc_idx) for name in ("doc_id", "doc_tokens", "run")}
        | {
            "start": bounds[:-1] - doc_offsets[doc_idx],
            "length": np.diff(bounds),
            "ids": to_binary_array(ids, bounds),
            "sequence_in_run": sequence_idx,
            "offset": bounds[:-1] - cuts[sequence_idx],
        }
    )
