"""Document quality scoring with weighted k-nearest neighbours in a latent semantic space."""

import operator
import string
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siloscope.llm.corpus import temp_column_name, text_or_empty, with_text_metrics
from siloscope.llm.relational import bounded_sample
from siloscope.tasks import to_matrix, to_vectors, chunk_slices

# Character classes. Any other character, including non-ASCII letters, falls into class 0.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".,;:'\"()-",
    "!?",
)
_CHAR_CLASSES += ("#$%&*+/<=>@[\\]^_`{|}~",)
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)

# (Number of terms, weight) per feature family: character class trigrams, hashed words, word
# repetition (first occurrence, later repeat or consecutive repeat), and log2 of the word count.
_FEATURE_FAMILIES = {
    "shapes": (512, 1.0),
    "words": (1024, 0.5),
    "repeats": (3, 0.7),
    "length": (8, 0.2),
}
_NUM_TERMS = sum(size for size, _ in _FEATURE_FAMILIES.values())
_BLOCK_DOCUMENTS = 256


class QualityModel(NamedTuple):
    """Fitted k-NN model. Its size depends only on the fit parameters: 3 MB with the defaults."""

    projection: np.ndarray
    """Projection matrix from term frequencies to the latent space."""
    vectors: np.ndarray
    """L2-normalised latent vectors of the training examples."""
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 4096, dimensions: int = 64
) -> QualityModel:
    """Fit latent semantic analysis on a hash-based sample of up to ``max_examples`` labelled docs.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Null labels and labels for missing or blank
    documents are ignored. Multiple labels for the same document are averaged.
    """
    valid_labels = labels.where(F.col("quality").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    sampled_labels = F.broadcast(bounded_sample(mean_labels, "doc_id", max_examples))
    texts = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(text_or_empty()).alias("text"))
    )

    def extract_features(batches: Iterator[pa.Array]) -> Iterator[dict]:
        for terms in _term_blocks(batches):
            yield {"terms": to_vectors(terms.astype(np.float32))}

    examples = (
        with_text_metrics(texts, extract_features, "terms array<float>")
        .drop("text")
        .toArrow()
    )
    examples = examples.sort_by("doc_id")
    terms = to_matrix(examples["terms"], _NUM_TERMS)
    has_words = terms.any(axis=1)
    return _fit_lsa(
        terms[has_words], examples["label"].to_numpy()[has_words], dimensions
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    neighbours: int = 15,
    temperature: float = 0.05,
    column: str = "score",
) -> DataFrame:
    """Add ``column`` with the weighted mean label (0 to 1) of each text's nearest neighbours.

    Computes exact cosine similarity, in blocks, against every example in the broadcast model.
    Each neighbour is weighted by ``exp((similarity - max_similarity) / temperature)``. Only the
    text column is used, and no shuffle is required.

    Null or blank texts score 0. If the model has no examples, all other texts default to 1. Long
    texts are not truncated. All examples tied with the k-th neighbour are included. Duplicate rows
    get the same score, and empty input gives empty output. Existing columns are preserved, except
    that one with the output name is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[dict]:
        for terms in _term_blocks(batches):
            scores = _knn_scores(
                terms, QualityModel(*broadcast_model.value), neighbours, temperature
            )
            yield {column: np.where(terms.any(axis=1), scores, 0.0)}

    return with_text_metrics(docs, score_batches, f"{column} double")


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all columns unchanged."""
    score_col = temp_column_name()
    return (
        score_quality(docs, model, column=score_col)
        .where(F.col(score_col) >= threshold)
        .drop(score_col)
    )


def term_frequencies(text: bytes) -> np.ndarray:
    """Return the weighted square roots of the relative term frequencies in each feature family.

    A text with no words produces a zero vector.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(_NUM_TERMS)
    counts = Counter(words)
    adjacent_repeats = sum(map(operator.eq, words, words[1:]))
    hashes = np.fromiter(map(zlib.crc32, counts), np.int64, len(counts))
    class_ids = np.frombuffer(
        (b" %b " % text).translate(_BYTE_TO_CHAR_CLASS), np.uint8
    ).astype(np.int16)
    occurrences = {
        "shapes": (class_ids[:-2] * 64 + class_ids[1:-1] * 8 + class_ids[2:], None),
        "words": (hashes % _FEATURE_FAMILIES["words"][0], list(counts.values())),
        "repeats": (
            range(3),
            [
                len(counts),
                len(words) - len(counts) - adjacent_repeats,
                adjacent_repeats,
            ],
        ),
        "length": ([len(words).bit_length() - 1], None),
    }
    features = []
    for family, (size, weight) in _FEATURE_FAMILIES.items():
        term_ids, term_counts = occurrences[family]
        histogram = np.bincount(np.minimum(term_ids, size - 1), term_counts, size)
        features.append(weight * np.sqrt(histogram / histogram.sum()))
    return np.concatenate(features)


def _term_blocks(batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
    for texts in batches:
        for block in chunk_slices(len(texts), _BLOCK_DOCUMENTS):
            yield np.array(
                [term_frequencies(text.encode()) for text in texts[block].to_pylist()]
            )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)


def _fit_lsa(terms: np.ndarray, labels: np.ndarray, dimensions: int) -> QualityModel:
    """Fit a truncated SVD of the term matrix, weighted by the square root of the IDF."""
    sqrt_idf = np.sqrt(
        1 + np.log((len(terms) + 1) / (np.count_nonzero(terms, axis=0) + 1))
    )
    weighted = _l2_normalise(terms * sqrt_idf)
    eigenvalues, eigenvectors = np.linalg.eigh(weighted.T @ weighted)
    top_indices = np.flatnonzero(eigenvalues > 1e-9)[::-1][:dimensions]
    projection = sqrt_idf[:, None] * eigenvectors[:, top_indices]
    return QualityModel(
        projection, _l2_normalise(weighted @ eigenvectors[:, top_indices]), labels
    )


def _knn_scores(
    terms: np.ndarray, model: QualityModel, neighbours: int, temperature: float
) -> np.ndarray:
    if not len(model.labels):
        return np.ones(len(terms))
    similarity = _l2_normalise(terms @ model.projection) @ model.vectors.T
    kth_index = max(len(model.labels) - neighbours, 0)
    cutoff = np.partition(similarity, kth_index, axis=1)[:, kth_index, None]
    # The tolerance and rounding absorb floating-point error that varies with position in the block.
    doc, example = np.nonzero(similarity >= cutoff - 1e-12)
    weight = np.exp(
        (similarity[doc, example] - similarity.max(axis=1)[doc]) / temperature
    )
    return np.round(
        np.bincount(doc, weight * model.labels[example]) / np.bincount(doc, weight), 9
    )
