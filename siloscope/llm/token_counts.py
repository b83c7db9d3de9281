"""Per-document token counts, computed without storing the tokens."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from siloscope.llm.arrays import rebatch_by_bytes, byte_lengths, segment_sums
from siloscope.llm.corpus import with_text_metrics
from siloscope.llm.tokenizing import distribute_encoder

# Pieces are deduplicated across this many batches of text before encoding.
_BATCHES_COMPARED = 32


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    batch_bytes: int = 1 << 18,
    piece_bytes: int = 0,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each text, using a .json or .model tokenizer.

    Tokenizing takes about 100 times a text's size in memory, so texts longer than ``piece_bytes``
    are split at boundaries that do not affect tokenization, and the distinct pieces are encoded in
    batches of about ``batch_bytes``. By default every such boundary is used, since short pieces
    deduplicate best. Neither setting affects the counts, and no shuffle is required.

    Null or empty texts have 0 bytes and 0 tokens. A span with no safe boundary is encoded whole,
    regardless of length. Duplicate rows are counted separately, and empty input gives empty output.
    Existing columns are preserved unless they share a name with an added column.
    """
    load_encoder = distribute_encoder(docs.sparkSession, tokenizer_path)

    def compute_counts(batches: Iterator[pa.Array]) -> Iterator[dict]:
        encoder = load_encoder()
        for texts in rebatch_by_bytes(batches, _BATCHES_COMPARED * batch_bytes):
            pieces = encoder.split(texts, piece_bytes)
            dict_encoded = pieces.texts.dictionary_encode()
            piece_batches = rebatch_by_bytes([dict_encoded.dictionary], batch_bytes)
            lengths = np.concatenate(
                [encoder.lengths(batch.to_pylist()) for batch in piece_batches]
            )
            yield {
                "n_bytes": byte_lengths(texts),
                "n_tokens": segment_sums(
                    lengths[dict_encoded.indices.to_numpy()], pieces.offsets
                ),
            }

    return with_text_metrics(docs, compute_counts, "n_bytes bigint, n_tokens bigint")
