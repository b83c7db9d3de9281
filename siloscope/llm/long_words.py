"""Exact BPE encoding of very long words by stitching together short overlapping windows.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent
pair. Two encodings that overlap by one whole token can therefore be joined. Each word is encoded
one stride at a time: its last few tokens are re-encoded with the next stride, and if the first of
them is unchanged, all earlier tokens remain valid. Otherwise the overlap is increased.
"""

from collections.abc import Callable, Iterable, Mapping

STRIDE_BYTES = 48

_INITIAL_OVERLAP_TOKENS = 3

MergeFn = Callable[[list[bytes]], Iterable[list[int]]]


def encode_in_windows(
    words: list[bytes],
    merge_fn: MergeFn,
    token_sizes: Mapping[int, int],
    stride: int = STRIDE_BYTES,
) -> list[list[int]]:
    """Return the ids ``merge_fn`` would produce for each word, calling it only on short windows.

    A window's start depends on the preceding tokens. Unknown tokens are guessed so that windows
    from all words can be batched into one ``merge_fn`` call; a few more calls correct the guesses.
    """
    cache: dict[bytes, list[int]] = {}
    encoded: dict[bytes, list[int]] = {}
    while pending := [word for word in words if word not in encoded]:
        all_missing: set[bytes] = set()
        for word in pending:
            ids, missing = _stitch_windows(word, cache, token_sizes, stride)
            all_missing |= missing
            if not missing:
                encoded[word] = ids
        windows = sorted(all_missing, key=len)
        cache.update(zip(windows, merge_fn(windows), strict=True))
    return [encoded[word] for word in words]


def _stitch_windows(
    word: bytes,
    cache: Mapping[bytes, list[int]],
    token_sizes: Mapping[int, int],
    stride: int,
) -> tuple[list[int], set[bytes]]:
    """Return the word's ids and uncached windows. The ids are valid only with no cache misses."""
    ids, missing = [], set()
    for start in range(0, len(word), stride):
        overlap = _INITIAL_OVERLAP_TOKENS
        while True:
            overlap_bytes = sum(token_sizes[token] for token in ids[-overlap:])
            window = word[start - overlap_bytes : start + stride]
            if window not in cache:
                missing.add(window)
                ids = list(cache.get(word[start : start + stride], ()))
                break
            if overlap >= len(ids) or cache[window][0] == ids[-overlap]:
                ids[-overlap:] = cache[window]
                break
            overlap *= 2
    return ids, missing
