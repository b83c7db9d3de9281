"""Shared NumPy and Arrow helpers that operators use inside Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Segments may be empty."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array without nulls."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the raw bytes of each segment of ``values`` as one binary value."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def balanced_slices(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Return contiguous slices of similar size, each at most one item over ``target_size``."""
    offsets = lengths_to_offsets(sizes)
    split_points = np.linspace(
        0, offsets[-1], offsets[-1] // target_size + 1, endpoint=False
    )
    bounds = np.unique(np.append(np.searchsorted(offsets, split_points), len(sizes)))
    return [slice(start, end) for start, end in pairwise(bounds.tolist())]


def rebatch_by_bytes(
    batches: Iterable[pa.Array], target_bytes: int
) -> Iterator[pa.Array]:
    """Split batches to roughly ``target_bytes`` or less, since Spark batches by row count."""
    for texts in batches:
        for batch_slice in balanced_slices(byte_lengths(texts), target_bytes):
            yield texts[batch_slice]


def iter_with_memory_release(batches: Iterable) -> Iterator:
    """Release unused memory to the OS before yielding each batch.

    Workers are reused, so Arrow and NumPy would otherwise each retain their peak allocation.
    """
    for batch in batches:
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        yield batch


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words with per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = byte_lengths(words) > 0
    return (
        words.filter(non_empty),
        lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def argsort_by_keys(*keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort by non-negative int64 keys, most significant key first.

    Packing as many keys as fit into one integer, with the row index in the low bits, makes the
    sort several times faster than ``lexsort``.
    """
    order, row_indices, keys = (
        None,
        np.arange(len(keys[0]), dtype=np.uint64),
        list(keys),
    )
    index_bits = (len(row_indices) - 1).bit_length()
    radices = [int(key.max(initial=0)) + 1 for key in keys]
    while keys:
        digits, radix = keys.pop(), radices.pop()
        while keys and radix * radices[-1] <= 1 << min(64 - index_bits, 62):
            digits = keys.pop() * radix + digits
            radix = radices.pop() * radix
        digits = digits if order is None else digits[order]
        if radix > 1 << 64 - index_bits:
            pass_order = np.argsort(digits, kind="stable")
        else:
            pass_order = (
                np.sort(digits.view(np.uint64) << index_bits | row_indices)
                & (1 << index_bits) - 1
            ).view(np.int64)
        order = pass_order if order is None else order[pass_order]
    return order


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and inverse indices of a non-negative array."""
    order = argsort_by_keys(values)
    sorted_values = values[order]
    inverse = np.empty_like(order)
    is_new = np.diff(sorted_values, prepend=-1) > 0
    inverse[order] = np.cumsum(is_new) - 1
    return sorted_values[np.flatnonzero(is_new)], inverse


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows with equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)
