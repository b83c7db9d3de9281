"""Compare windowed encoding with a reference BPE merge loop on synthetic vocabularies."""

import random
from itertools import pairwise, product

import pytest

from siloscope.llm.long_words import encode_in_windows


class ReferenceEncoder:
    """Naive BPE encoder with randomly ordered ranks, so a merge can affect much earlier tokens."""

    def __init__(self, rng):
        candidates = [
            bytes(token)
            for size in range(2, 6)
            for token in product(b"ab", repeat=size)
        ]
        tokens = [b"a", b"b", *rng.sample(candidates, 40)]
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.sizes = dict(enumerate(map(len, tokens)))
        self.calls = []

    def encode(self, word):
        parts = [bytes([byte]) for byte in word]
        while pairs := [
            (self.ranks[left + right], pos)
            for pos, (left, right) in enumerate(pairwise(parts))
            if left + right in self.ranks
        ]:
            _, pos = min(pairs)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return [self.ranks[part] for part in parts]

    def merge(self, windows):
        self.calls.append(windows)
        return map(self.encode, windows)


@pytest.mark.parametrize("stride", [1, 5, 16])
def test_windowed_encoding_matches_whole_word_encoding(stride):
    for rng in map(random.Random, range(30)):
        reference = ReferenceEncoder(rng)
        words = [bytes(rng.choices(b"ab", k=size)) for size in (0, 1, 16, 17, 150)]
        words += [b"b" + b"a" * 99, b"ab" * 50, b"aab" * 33 + b"b", b"ab" * 50]
        actual = encode_in_windows(words, reference.merge, reference.sizes, stride)
        assert actual == list(map(reference.encode, words))


def test_merge_calls_and_window_size_are_bounded_for_long_word():
    rng = random.Random(0)
    reference = ReferenceEncoder(rng)
    word = bytes(rng.choices(b"ab", k=20_000)) + b"a" * 20_001 + b"ab" * 10_000
    encode_in_windows([word], reference.merge, reference.sizes, stride=16)
    assert len(reference.calls) < 20
    assert max(len(window) for windows in reference.calls for window in windows) < 128
