"""One shard of a trigram model, stored as an Elias-Fano trie file (Pibiri and Venturini, 2017).

A trigram is (``prev2``, ``prev1``, ``word``). The trie is rooted at the last context word::

    prev1 ─┬─ word              bigram probability
           └─ prev2 ── word     context back-off weight; trigram probability

Under a context, a word is stored as its rank among all words that follow ``prev1``, which is much
smaller than its id. Probabilities and weights are quantised to one byte each.
"""

import uuid
from typing import NamedTuple
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs

from siloscope.llm import elias_fano
from siloscope.llm.arrays import (
    distinct,
    lengths_to_offsets,
    run_starts,
    argsort_by_keys,
)
from siloscope.llm.elias_fano import EliasFano
from siloscope.llm.vocabulary import Unigrams

# Byte c encodes a log10 probability of c² times this constant, giving fine resolution near 1 and a
# range down to 1e-16. Costs (the squares) are integers, so sums do not depend on summation order.
LOG10_PER_COST = -16 / 255**2


class Discounts(NamedTuple):
    bigram: float
    trigram: float


def quantise(probabilities: np.ndarray) -> np.ndarray:
    codes = np.sqrt(np.maximum(np.log10(probabilities) / LOG10_PER_COST, 0))
    return np.minimum(np.rint(codes), 255).astype(np.uint8)


def _codes_to_costs(codes: np.ndarray) -> np.ndarray:
    return codes.astype(np.int64) ** 2


def _encode_level(
    name: str, parents: np.ndarray, ids: np.ndarray, n_parents: int
) -> dict:
    """Encode one trie level from children sorted by parent and id.

    Each sibling list is offset by the last value of the previous list, so the ids keep increasing.
    """
    sizes = np.bincount(parents, minlength=n_parents)
    pointers = lengths_to_offsets(sizes)
    spans = np.zeros(n_parents, np.int64)
    spans[sizes > 0] = ids[pointers[1:][sizes > 0] - 1] + 1
    monotonic_ids = np.concatenate([[0], lengths_to_offsets(spans)[parents] + ids + 1])
    return {
        f"{name}_pointers": elias_fano.encode(pointers),
        f"{name}_ids": elias_fano.encode(monotonic_ids),
    }


class _TrieLevel:
    def __init__(self, arrays: dict[str, np.ndarray], name: str):
        self.pointers = EliasFano(arrays[f"{name}_pointers"])
        self.ids = EliasFano(arrays[f"{name}_ids"])
        self.codes = arrays[f"{name}_codes"]

    def find(self, parents: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Look up children and return the input index, position and sibling rank of each match."""
        # Lookups repeat often, and searching distinct values in sorted order improves locality.
        starts = run_starts(parents)
        nodes, node_idx = distinct(parents[starts])
        node_idx = np.repeat(node_idx, np.diff(starts, append=len(parents)))
        begin = self.pointers[nodes]
        end = self.pointers[nodes + 1]
        targets, target_idx = distinct((self.ids[begin] + 1)[node_idx] + ids)
        position, is_match = self.ids.successor(targets)
        position = np.where(is_match, position - 1, self.ids.count)[target_idx]
        found = np.flatnonzero(position < end[node_idx])
        return found, position[found], position[found] - begin[node_idx[found]]


def build_trie(
    trigrams: np.ndarray, contexts: np.ndarray, unigrams: Unigrams, discounts: Discounts
) -> dict[str, np.ndarray]:
    """Apply interpolated Kneser-Ney smoothing to the counts and encode them as a trie.

    ``trigrams`` has the rows prev1, prev2, word and count. ``contexts`` has prev1, prev2, and the
    corpus-wide counts of tokens and distinct words that follow them. Both must be sorted.
    """
    (prev1, prev2, word, count), (context_prev1, context_prev2, total, n_distinct) = (
        trigrams,
        contexts,
    )
    roots = context_prev1[run_starts(context_prev1)]
    radix = unigrams.size + 1
    root = np.searchsorted(roots, prev1)
    context_root = np.searchsorted(roots, context_prev1)
    context = np.searchsorted(
        context_root * radix + context_prev2, root * radix + prev2
    )

    # Lower orders use continuation counts: the number of distinct words preceding an n-gram.
    order = argsort_by_keys(root, word)
    starts = run_starts(root[order], word[order])
    continuation_counts = np.diff(starts, append=len(order))
    bigram_root = root[order[starts]]
    bigram_word = word[order[starts]]
    bigram = np.empty_like(order)
    bigram[order] = np.repeat(np.arange(len(starts)), continuation_counts)

    # Per-root totals are stored in a sentinel context whose prev2 is one past the last word id.
    is_sentinel = context_prev2 == unigrams.size
    root_total = total[is_sentinel]
    root_backoff = discounts.bigram * n_distinct[is_sentinel] / root_total
    bigram_probability = (continuation_counts - discounts.bigram) / root_total[
        bigram_root
    ]
    bigram_probability += root_backoff[bigram_root] * unigrams.probabilities(
        bigram_word
    )
    context_backoff = np.where(is_sentinel, 1, discounts.trigram * n_distinct / total)
    trigram_probability = (count - discounts.trigram) / total[context]
    trigram_probability += context_backoff[context] * bigram_probability[bigram]

    rank = bigram - np.searchsorted(bigram_root, np.arange(len(roots)))[root]
    return {
        **_encode_level("root", np.zeros_like(roots), roots, 1),
        **_encode_level("bigram", bigram_root, bigram_word, len(roots)),
        **_encode_level("context", context_root, context_prev2, len(roots)),
        **_encode_level("trigram", context, rank, len(context_root)),
        "root_codes": quantise(root_backoff),
        "bigram_codes": quantise(bigram_probability),
        "context_codes": quantise(context_backoff),
        "trigram_codes": quantise(trigram_probability),
    }


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    uri = urlsplit(path)
    if uri.scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), uri.path
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def write_trie(arrays: dict[str, np.ndarray], path: str) -> int:
    """Write a trie and return its size in bytes. Idempotent, so task retries are safe."""
    filesystem, path = _resolve_filesystem(path)
    levels = pa.record_batch(
        {name: [array.tobytes()] for name, array in arrays.items()}
    )
    tmp_path = f"{path}.{uuid.uuid4().hex}"
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(tmp_path) as sink, pa.ipc.new_file(
        sink, levels.schema
    ) as writer:
        writer.write(levels)
    filesystem.move(tmp_path, path)
    return levels.nbytes


class Trie:
    """A stored trie, memory-mapped from a mounted file system or loaded from an object store."""

    def __init__(self, path: str, unigrams: Unigrams):
        filesystem, path = _resolve_filesystem(path)
        with filesystem.open_input_file(path) as source:
            levels = pa.ipc.open_file(source).get_batch(0)
        arrays = {
            name: np.frombuffer(levels[name][0].as_buffer(), np.uint8)
            for name in levels.schema.names
        }
        self._unigrams = unigrams
        self._step_costs = _codes_to_costs(
            quantise(unigrams.probabilities(unigrams.first_ids))
        )
        self._roots, self._bigrams, self._contexts, self._trigrams = (
            _TrieLevel(arrays, name)
            for name in ("root", "bigram", "context", "trigram")
        )

    def costs(
        self, prev1: np.ndarray, prev2: np.ndarray, word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each trigram's cost as a context back-off cost and a residual.

        For a stored trigram, the residual cancels the back-off cost. The two therefore sum to the
        correct cost even when the context and the word are stored in different shards.
        """
        backoff, residual = np.zeros((2, len(word)), np.int64)
        root_rows, root = self._find_roots(prev1)
        residual[root_rows] = _codes_to_costs(self._roots.codes[root])

        found, bigram, sibling_rank = self._bigrams.find(root, word[root_rows])
        rank = np.full(len(word), -1)
        rank[root_rows[found]] = sibling_rank
        residual[root_rows[found]] = _codes_to_costs(self._bigrams.codes[bigram])
        unseen = np.flatnonzero(rank < 0)
        residual[unseen] += self._step_costs[self._unigrams.steps(word[unseen])]

        found, context, _ = self._contexts.find(root, prev2[root_rows])
        rows = root_rows[found]
        backoff[rows] = _codes_to_costs(self._contexts.codes[context])
        candidates = np.flatnonzero(rank[rows] >= 0)
        rows = rows[candidates]
        context = context[candidates]
        found, trigram, _ = self._trigrams.find(context, rank[rows])
        residual[rows[found]] = (
            _codes_to_costs(self._trigrams.codes[trigram]) - backoff[rows[found]]
        )
        return backoff, residual

    def _find_roots(self, prev1: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input indices and root positions of the ``prev1`` words found in the trie.

        Consecutive duplicates are looked up only once.
        """
        starts = run_starts(prev1)
        found, positions, _ = self._roots.find(np.zeros_like(starts), prev1[starts])
        root_by_run = np.full(len(starts), -1)
        root_by_run[found] = positions
        root = np.repeat(root_by_run, np.diff(starts, append=len(prev1)))
        root_rows = np.flatnonzero(root >= 0)
        return root_rows, root[root_rows]
