"""Byte-level BPE as recursive DuckDB queries, run inside each Spark partition."""

import base64
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siloscope.llm.arrays import (
    to_binary_array,
    rebatch_by_bytes,
    byte_lengths,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
)
from siloscope.llm.corpus import with_text_metrics
from siloscope.llm.long_words import encode_in_windows

# Pre-tokenization pattern for GPT-2-style vocabularies. Merges never cross word boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# One merge per step makes the query quadratic in word length, so longer words are windowed.
MAX_QUERY_WORD_BYTES = 128

_DISTINCT_WORDS_BYTES = 32 << 20
_SLICE_BYTES = 1 << 20
_QUERY_BYTES = 1 << 18
_UNASSIGNED_CHAR = "\uffff"

# Each row is a token at a byte position, with the position and id of the next token in its word.
# Each step merges every word's leftmost lowest-rank pair; a word with no such pair is finished.
BPE_MERGE_SQL = """
WITH RECURSIVE tokens(word, pos, id, next_pos, next_id, finished) AS (
    SELECT word, pos, id, pos + 1, next_id, false FROM bytes
    UNION ALL (
        WITH least_pair AS (
            SELECT word, min((rank::BIGINT << 32) + pos) AS rank_and_pos
            FROM tokens JOIN merges ON id = left_id AND next_id = right_id
            WHERE NOT finished
            GROUP BY word
        ), contraction AS (
            SELECT least_pair.word, (rank_and_pos >> 32)::INTEGER AS merged_id,
                   head.pos AS head_pos, tail.pos AS tail_pos,
                   tail.next_pos AS after_pos, tail.next_id AS after_id
            FROM least_pair
            JOIN tokens head ON head.pos = (rank_and_pos & 4294967295)::INTEGER
            JOIN tokens tail ON tail.pos = head.next_pos
        )
        SELECT word, pos,
               if(pos = head_pos, merged_id, id),
               if(pos = head_pos, after_pos, next_pos),
               CASE head_pos WHEN pos THEN after_id WHEN next_pos THEN merged_id ELSE next_id END,
               merged_id IS NULL
        FROM tokens LEFT JOIN contraction USING (word)
        WHERE NOT finished AND pos IS DISTINCT FROM tail_pos
    )
)
SELECT word, id FROM tokens WHERE finished ORDER BY pos
"""

DECODE_SQL = """
SELECT doc, unhex(string_agg(spelling, '' ORDER BY pos)) AS decoded, count(*) AS n_known
FROM ids JOIN vocabulary USING (id)
GROUP BY doc
"""


class MergeTables(NamedTuple):
    """A vocabulary in relational form. A token's id is its rank."""

    vocabulary: pa.Table
    """``id`` and ``spelling``, the token's bytes in hexadecimal."""
    merges: pa.Table
    """``left_id``, ``right_id`` and ``rank`` for every token pair that merges into a token."""
    byte_ids: np.ndarray


def load_ranks(path: str | Path) -> MergeTables:
    """Read a .tiktoken file: one line per token, with its bytes in base64 and its rank."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    merges = [
        (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
        for token, rank in ranks.items()
        for split_pos in range(1, len(token))
        if token[:split_pos] in ranks and token[split_pos:] in ranks
    ]
    ids = np.fromiter(ranks.values(), np.int32)
    left, right, rank = np.array(merges, np.int32).reshape(-1, 3).T
    return MergeTables(
        pa.table({"id": ids, "spelling": [token.hex() for token in ranks]}),
        pa.table({"left_id": left, "right_id": right, "rank": rank}),
        np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
    )


class WordSplitter:
    """Regex pre-tokenizer that matches tiktoken's splitting.

    The regex module adopts new Unicode versions long before tiktoken and Arrow do, so letters
    and digits that Arrow does not recognise yet are treated as unassigned characters.
    """

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        alnum_chars = pa.array(
            regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x40000))))
        )
        unsupported_chars = alnum_chars.filter(
            pc.invert(pc.utf8_is_printable(alnum_chars))
        ).to_pylist()
        self._stand_ins = dict.fromkeys(map(ord, unsupported_chars), _UNASSIGNED_CHAR)
        self._too_new = f"[{_UNASSIGNED_CHAR}{''.join(unsupported_chars)}]"

    def split(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Split each text into words, yielding one batch of texts at a time."""
        has_unsupported = iter(
            pc.match_substring_regex(texts, self._too_new).to_pylist()
        )
        for batch in rebatch_by_bytes([texts], _SLICE_BYTES):
            yield pa.array(
                map(self._words, batch.to_pylist(), has_unsupported),
                pa.list_(pa.string()),
            )

    def _words(self, text: str, has_unsupported: bool) -> list[str]:
        if not has_unsupported:
            return self._pattern.findall(text)
        matches = self._pattern.finditer(text.translate(self._stand_ins))
        return [text[match.start() : match.end()] for match in matches]


class BytePairCodec:
    """Encodes and decodes documents using the ranks in a .tiktoken file, without a shuffle."""

    def __init__(
        self, spark: SparkSession, ranks_path: str | Path, pattern: str = SPLIT_PATTERN
    ):
        self._tables = spark.sparkContext.broadcast(tuple(load_ranks(ranks_path)))
        self._splitter = WordSplitter(pattern)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens`` and ``ids`` (packed little-endian uint32). No special tokens are used.

        Null or empty text produces no ids. Texts and words are never truncated. Rank ties merge
        the leftmost pair first. Rows are encoded independently, including duplicates, and empty
        input gives empty output. Existing columns are preserved unless they share an output name.
        """
        tables, splitter = self._tables, self._splitter

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[dict]:
            with _Database(MergeTables(*tables.value)) as database:
                for texts in rebatch_by_bytes(batches, _DISTINCT_WORDS_BYTES):
                    yield from _encode_texts(texts, splitter, database)

        return with_text_metrics(docs, encode_batches, "ids binary, n_tokens bigint")

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``ids`` into a binary ``decoded`` column, replacing any column of that name.

        The result is null if ``ids`` is null, malformed or contains an out-of-vocabulary id.
        """
        tables = self._tables

        @F.arrow_udf("binary")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with _Database(MergeTables(*tables.value)) as database:
                yield from map(database.spell, rebatch_by_bytes(batches, _SLICE_BYTES))

        has_valid_length = F.length("ids") % 4 == 0
        decoded = decode_batches(
            F.when(has_valid_length, F.col("ids")).otherwise(F.lit(b""))
        )
        return encoded.withColumn("decoded", F.when(has_valid_length, decoded))


class _Database:
    """A task-local, single-threaded, in-memory DuckDB database that never spills to disk."""

    def __init__(self, tables: MergeTables):
        self._tables = tables
        self._connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._connection.from_arrow(tables.merges).create("merges")
        self._connection.from_arrow(tables.vocabulary).create("vocabulary")

    def __enter__(self) -> "_Database":
        return self

    def __exit__(self, *_) -> None:
        self._connection.close()

    def _query(self, sql: str, view_name: str, columns: dict) -> pa.Table:
        self._connection.register(view_name, pa.table(columns))
        return self._connection.sql(sql).to_arrow_table()

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. Batches by length, which drives the recursion depth."""
        lengths = byte_lengths(words)
        order = np.argsort(lengths, kind="stable")
        sorted_words = words.take(order)
        n_short = int((lengths <= MAX_QUERY_WORD_BYTES).sum())
        encoded = [
            self._merge(batch)
            for batch in rebatch_by_bytes([sorted_words[:n_short]], _QUERY_BYTES)
        ]
        long_words = sorted_words[n_short:].cast(pa.binary()).to_pylist()
        long_word_ids = (
            encode_in_windows(long_words, self._merge_windows, self._token_sizes)
            if long_words
            else []
        )
        encoded.append(pa.array(long_word_ids, pa.list_(pa.int32())))
        return pa.concat_arrays(encoded).take(np.argsort(order))

    def _merge(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        ids = self._tables.byte_ids[data]
        next_ids = np.roll(ids, -1)
        next_ids[offsets[1:] - 1] = -1
        word_indices = np.repeat(
            np.arange(len(words), dtype=np.int32), np.diff(offsets)
        )
        positions = np.arange(len(ids), dtype=np.int32)
        columns = {
            "word": word_indices,
            "pos": positions,
            "id": ids,
            "next_id": next_ids,
        }
        tokens = self._query(BPE_MERGE_SQL, "bytes", columns)
        return to_list_array(
            tokens["id"].to_numpy(),
            lengths_to_offsets(np.bincount(tokens["word"].to_numpy())),
        )

    def _merge_windows(self, windows: list[bytes]) -> Iterator[list[int]]:
        for batch in rebatch_by_bytes([pa.array(windows, pa.binary())], _QUERY_BYTES):
            yield from self._merge(batch).to_pylist()

    @cached_property
    def _token_sizes(self) -> dict[int, int]:
        ids, hex_tokens = self._tables.vocabulary.to_pydict().values()
        return {
            token_id: len(hex_token) // 2
            for token_id, hex_token in zip(ids, hex_tokens)
        }

    def spell(self, encoded: pa.Array) -> pa.Array:
        ids = flatten_bytes(encoded)[0].view("<i4")
        token_counts = byte_lengths(encoded) // 4
        doc_indices, positions = (
            np.arange(len(items), dtype=np.int32) for items in (encoded, ids)
        )
        columns = {
            "doc": np.repeat(doc_indices, token_counts),
            "pos": positions,
            "id": ids,
        }
        result = self._query(DECODE_SQL, "ids", columns)
        result = result.take(pc.index_in(doc_indices, result["doc"]))
        all_ids_known = pc.equal(result["n_known"].fill_null(0), token_counts)
        decoded = result["decoded"].cast(pa.binary()).fill_null(b"")
        return pc.if_else(all_ids_known, decoded, None).combine_chunks()


def _encode_texts(
    texts: pa.Array, splitter: WordSplitter, database: _Database
) -> Iterator[dict]:
    """Yield token ids and counts in batches, encoding each distinct word only once."""
    chunks, batch_offsets = [], []
    for words in splitter.split(texts):
        chunks.append(words.flatten())
        batch_offsets.append(words.offsets.to_numpy())
    dict_encoded = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
    chunks.clear()
    ids_by_word = database.encode_words(dict_encoded.dictionary)

    batch_start = 0
    for word_offsets in batch_offsets:
        tokens = ids_by_word.take(
            dict_encoded.indices.slice(batch_start, word_offsets[-1])
        )
        token_offsets = tokens.offsets.to_numpy()[word_offsets].astype(np.int64)
        yield {
            "ids": to_binary_array(tokens.flatten().to_numpy(), token_offsets),
            "n_tokens": np.diff(token_offsets),
        }
        batch_start += int(word_offsets[-1])
