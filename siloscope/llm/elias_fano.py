"""Elias-Fano encoding of sorted integers, with vectorised lookups on the encoded data.

Each value's low bits are bit-packed. Its high bits set one bit in a unary vector, at the
high bits plus the value's position. This takes about 2 + log2(range / count) bits per value.
"""

import numpy as np

from siloscope.llm.arrays import lengths_to_offsets, run_starts

_BYTE_LOW_BITS = np.uint64(0x0101010101010101)
_BYTE_HIGH_BITS = np.uint64(0x8080808080808080)
_HEADER_WORDS = 3
_HINT_BITS = 4

# Search batch size, chosen so that the working arrays fit in the CPU cache.
_CACHED_VALUES = 1 << 14

# Lookup table from (byte, rank) to the position of the set bit with that rank.
_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SELECT_IN_BYTE = np.argsort(1 - _BITS, axis=1, kind="stable").astype(np.uint8).ravel()


def encode(values: np.ndarray) -> np.ndarray:
    """Encode non-negative, non-decreasing integers as bytes readable by :class:`EliasFano`."""
    values = np.ascontiguousarray(values, "<i8")
    count = len(values)
    max_value = int(values.max(initial=0))
    width = max((max_value // max(count, 1)).bit_length() - 1, 0)
    unary = np.zeros(-(-(count + (max_value >> width) + 1) // 64) * 64, bool)
    unary[(values >> width) + np.arange(count)] = True
    value_bytes = values.view(np.uint8).reshape(-1, 8)
    low = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
    header = np.array([count, max_value, width], "<i8").view(np.uint8)
    packed = [np.packbits(bits, bitorder="little") for bits in (unary, low)]
    return np.concatenate([header, *packed, np.zeros(16, np.uint8)])


class _BitSelector:
    """Broadword select: finds the positions of set bits by rank in a bit vector (Vigna, 2008)."""

    def __init__(self, words: np.ndarray, inverted: bool):
        self._words = words
        self._flip = np.uint64(2**64 - 1 if inverted else 0)
        self._before = lengths_to_offsets(np.bitwise_count(words ^ self._flip))
        hints_per_word = np.diff(-(-self._before >> _HINT_BITS))
        self._hints = np.repeat(np.arange(len(words)), hints_per_word)

    def __call__(self, ranks: np.ndarray) -> np.ndarray:
        index = self._hints[ranks >> _HINT_BITS]
        index += self._before[1:][index] <= ranks
        hint_misses = np.flatnonzero(self._before[1:][index] <= ranks)
        index[hint_misses] = (
            np.searchsorted(self._before, ranks[hint_misses], "right") - 1
        )

        word = self._words[index] ^ self._flip
        rank = (ranks - self._before[index]).view(np.uint64)
        prefix_counts = (
            np.bitwise_count(word.view(np.uint8)).view(np.uint64) * _BYTE_LOW_BITS
        )
        skipped_mask = (
            (rank * _BYTE_LOW_BITS | _BYTE_HIGH_BITS) - prefix_counts
        ) & _BYTE_HIGH_BITS
        shift = (skipped_mask >> 7) * _BYTE_LOW_BITS >> 56 << 3
        rank -= (prefix_counts << 8 >> shift) & 0xFF
        lookup_index = ((word >> shift & 0xFF) << 3 | rank).view(np.int64)
        return (index << 6) + shift.view(np.int64) + _SELECT_IN_BYTE[lookup_index]


class EliasFano:
    """A zero-copy view of encoded ``data``, plus a small select index over the unary bits."""

    def __init__(self, data: np.ndarray):
        words = np.frombuffer(data, "<u8", len(data) // 8)
        self.count, self.top, self.width = words[:_HEADER_WORDS].tolist()
        n_unary_words = -(-(self.count + (self.top >> self.width) + 1) // 64)
        unary, self._low_words = np.split(words[_HEADER_WORDS:], [n_unary_words])
        self._one = _BitSelector(unary, inverted=False)
        self._zero = _BitSelector(unary, inverted=True)

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (self._one(positions) - positions) << self.width | self._low(positions)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first stored value >= each input, and whether it is equal."""
        chunks = np.array_split(values, len(values) // _CACHED_VALUES + 1)
        return tuple(map(np.concatenate, zip(*map(self._successor, chunks))))

    def _successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        high = np.minimum(values, self.top) >> self.width
        low = values - (high << self.width)
        # Values with the same high bits lie between consecutive zeros in the unary vector.
        starts = run_starts(high)
        high = high[starts]
        run_lengths = np.diff(starts, append=len(values))
        position = np.repeat(
            (self._zero(np.maximum(high - 1, 0)) - high + 1) * (high > 0), run_lengths
        )
        end = np.repeat(self._zero(high) - high, run_lengths)

        active = np.flatnonzero(position < end)
        size = (end - position)[active]
        while len(active):
            first, half = position[active], size >> 1
            is_less = self._low(first + half) < low[active]
            position[active] = first + (half + 1) * is_less
            size = size - is_less >> 1
            remaining = np.flatnonzero(size > 0)
            active, size = active[remaining], size[remaining]
        return position, (position < end) & (self._low(position) == low)

    def _low(self, positions: np.ndarray) -> np.ndarray | int:
        if not self.width:
            return 0
        bit_offsets = positions * self.width
        index = bit_offsets >> 6
        shift = (bit_offsets & 63).view(np.uint64)
        combined = (
            self._low_words[index] >> shift | self._low_words[1:][index] << 64 - shift
        )
        return combined.view(np.int64) & (1 << self.width) - 1
