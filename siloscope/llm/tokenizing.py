"""Run a pretrained tokenizer in Spark tasks and split texts without changing their tokens."""

import os
from collections.abc import Callable, Sequence
from itertools import product
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from siloscope.errors import MissingInputError
from siloscope.llm.arrays import (
    to_binary_array,
    rebatch_by_bytes,
    flatten_bytes,
    to_list_array,
    run_starts,
)

# Non-ASCII whitespace, plus SentencePiece's space marker (U+2581).
_WIDE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
]
_WIDE_SPACES += [0x2581, 0x3000]

# A text may be split before whitespace that follows a visible character, or before punctuation
# that follows an ASCII letter or digit. Each split type is a bit flag.
_AT_SPACE, _AT_PUNCTUATION = 1, 2
_SPLIT_TYPES = dict.fromkeys(" \n\r\t", _AT_SPACE) | dict.fromkeys(
    ".,;:!?", _AT_PUNCTUATION
)
_SPLIT_FLAGS_AFTER_BYTE = bytes(
    _AT_SPACE * (byte > 0x20) | _AT_PUNCTUATION * bytes([byte]).isalnum()
    for byte in range(256)
)

_PROBE_ENDS = ("word", "The end.", "it's 12", "it's", "é", "語。")
_PROBE_STARTS = (
    "word",
    "'s",
    "12",
    "(é",
    "..",
    " two",
    "\nLine",
    "\N{COMBINING ACUTE ACCENT}",
)

_SEPARATOR = " \x01 "
_JOINED_BYTES = 1 << 13
_REMEMBERED_BYTES = 8 << 20


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to TOKENIZER_DIR."""
    path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), name)
    if not path.is_file():
        raise MissingInputError(
            f"The tokenizer was not found at {path}; set TOKENIZER_DIR."
        )
    return path


class TextPieces(NamedTuple):
    """Text pieces whose concatenated tokens match those of the original texts."""

    texts: pa.Array
    offsets: np.ndarray
    """Offset of each original text's first piece."""


class WordLookup(NamedTuple):
    words: pa.Array
    ids: pa.ListArray
    entries: list[pa.Array]
    """Indices into ``words`` for each input chunk."""


class TextEncoder:
    """Wrapper for a ``tokenizers`` (.json) or SentencePiece (.model) model; adds no special tokens.

    Safe split characters depend on the model's normaliser and pre-tokenizer, so they are detected
    with probe strings. If there are none, texts are encoded without splitting.
    """

    def __init__(self, suffix: str, content: bytes):
        self._sentencepiece = suffix == ".model"
        if self._sentencepiece:
            self._model = SentencePieceProcessor(model_proto=content)
            self.size, added_token_chars = self._model.vocab_size(), ""
        else:
            # Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            self._model = Tokenizer.from_buffer(content)
            self._model.no_truncation()
            self._model.no_padding()
            self.size = self._model.get_vocab_size()
            added_token_chars = "".join(
                map(str, self._model.get_added_tokens_decoder().values())
            )
        # SentencePiece prepends a space to each text, which replaces the one at the split point.
        self._skipped = int(self._sentencepiece)
        safe_splits = {
            ch: _SPLIT_TYPES[ch]
            for ch in _SPLIT_TYPES
            if ch not in added_token_chars and self._is_safe(ch)
        }
        self._cuts_before = bytes(safe_splits.get(chr(byte), 0) for byte in range(256))
        self._divider_id = self._find_divider_id()
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def _encode(self, texts: list[str]) -> list:
        if self._sentencepiece:
            return self._model.encode(texts, num_threads=1)
        return self._model.encode_batch_fast(texts, add_special_tokens=False)

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(encoding) for encoding in self._encode(texts)]

    def ids(self, texts: list[str]) -> list[Sequence[int]]:
        encodings = self._encode(texts)
        return (
            encodings
            if self._sentencepiece
            else [encoding.ids for encoding in encodings]
        )

    def glossary(self, chunks: list[pa.Array]) -> WordLookup:
        """Encode each distinct word in ``chunks`` once.

        The earliest words seen, which include all frequent ones, are cached for later calls.
        """
        dict_encoded = pa.chunked_array(
            [self._known_words, *chunks]
        ).dictionary_encode()
        words = dict_encoded.chunks[-1].dictionary
        uncached_batches = rebatch_by_bytes(
            [words[len(self._known_words) :]], _JOINED_BYTES
        )
        ids = pa.concat_arrays([self._known_ids, *map(self.word_ids, uncached_batches)])
        n_cached = (
            np.searchsorted(flatten_bytes(words)[1], _REMEMBERED_BYTES, "right") - 1
        )
        self._known_words, self._known_ids = words[:n_cached], ids[:n_cached]
        return WordLookup(
            words, ids, [chunk.indices for chunk in dict_encoded.chunks[-len(chunks) :]]
        )

    def word_ids(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for a batch of a few hundred short texts.

        To avoid per-text overhead, the batch is encoded as one string when the tokenizer allows it.
        """
        if self._divider_id is not None:
            joined = pc.binary_join(
                to_list_array(words, np.array([0, len(words)])), _SEPARATOR
            )
            ids = np.array(
                self.ids(joined.to_pylist())[0] + [self._divider_id], np.int32
            )
            ends = np.flatnonzero(ids == self._divider_id)
            if len(ends) == len(words):
                return to_list_array(
                    np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
                )
        return pa.array(self.ids(words.to_pylist()), pa.list_(pa.int32()))

    def _find_divider_id(self) -> int | None:
        """Return the id of ``_SEPARATOR`` if it is one token and leaves adjacent tokens intact."""
        (separator_ids,), probes = self.ids([_SEPARATOR]), (
            "",
            "end \n",
            *_PROBE_ENDS,
            *_PROBE_STARTS,
        )
        encodings = (
            self.ids([a + _SEPARATOR + b, a, b]) for a, b in product(probes, repeat=2)
        )
        is_valid = len(separator_ids) == 1 and all(
            joined == a + separator_ids + b for joined, a, b in encodings
        )
        return separator_ids[0] if is_valid else None

    def _is_safe(self, char: str) -> bool:
        ends = [
            end
            for end in _PROBE_ENDS
            if _SPLIT_FLAGS_AFTER_BYTE[end.encode()[-1]] & _SPLIT_TYPES[char]
        ]
        encodings = (
            self.ids([left + char + right, left, (char + right)[self._skipped :]])
            for left, right in product(ends, _PROBE_STARTS)
        )
        return all(
            joined_ids == left_ids + right_ids
            for joined_ids, left_ids, right_ids in encodings
        )

    def split(self, texts: pa.Array, piece_bytes: int = 0) -> TextPieces:
        """Split long texts into pieces of about ``piece_bytes``; by default, at all safe points."""
        data, offsets = flatten_bytes(texts)
        flags_after, flags_before = (
            np.frombuffer(data.tobytes().translate(flag_table), np.uint8)
            for flag_table in (_SPLIT_FLAGS_AFTER_BYTE, self._cuts_before)
        )
        splits = np.flatnonzero(flags_after[:-1] & flags_before[1:] > 0) + 1
        splits = splits[~_follows_wide_space(data, splits)]
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(splits, offsets))
        )
        splits = splits[
            (splits > offsets[text_indices] + piece_bytes)
            & (splits + 1 < offsets[text_indices + 1])
        ]
        if piece_bytes:
            splits = splits[run_starts(splits // piece_bytes)]

        insert_indices = np.searchsorted(splits, offsets)
        bounds = np.insert(splits, insert_indices, offsets)
        if self._skipped:
            starts = np.insert(splits + self._skipped, insert_indices, offsets)
            pieces = to_binary_array(data, np.column_stack([bounds, starts]).ravel())[
                1::2
            ]
        else:
            pieces = to_binary_array(data, bounds)
        return TextPieces(
            pieces.view(pa.string()), insert_indices + np.arange(len(offsets))
        )


def _follows_wide_space(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(positions), bool)
    candidates = np.flatnonzero(
        (data[positions - 1] >= 0x80) & (data[positions - 2] <= 0xC2)
    )
    preceding_bytes = data[
        np.maximum(positions[candidates, None] - np.array([3, 2, 1]), 0)
    ]
    for code_point in _WIDE_SPACES:
        utf8_bytes = list(chr(code_point).encode())
        mask[
            candidates[
                (preceding_bytes[:, -len(utf8_bytes) :] == utf8_bytes).all(axis=1)
            ]
        ] = True
    return mask


def distribute_encoder(
    spark: SparkSession, path: str | Path
) -> Callable[[], TextEncoder]:
    """Broadcast the tokenizer and return a loader for tasks. Only the driver needs the file."""
    broadcast = spark.sparkContext.broadcast(
        {"file": (Path(path).suffix, Path(path).read_bytes())}
    )

    def load_encoder() -> TextEncoder:
        # Workers reuse the broadcast value across tasks, so cache the encoder in it.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TextEncoder(*broadcast.value["file"])
        return broadcast.value["encoder"]

    return load_encoder
