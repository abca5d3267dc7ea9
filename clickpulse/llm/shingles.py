"""Hashed word shingles of whole Arrow batches."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
# Texts are hashed in blocks of at most this many bytes, or one text.
BLOCK_BYTES = 1_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# Capital letters have the values of small ones.
_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))[_LOWER]
_ORDER_VALUES = mixed(np.arange(1000, 1000 + 64, dtype=np.uint64)) | np.uint64(1)


class Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def until(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            def grow(base: int) -> np.ndarray:
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                return np.cumprod(steps)

            self.up, self.down = grow(_BASE), grow(_INVERSE)
        return self.up, self.down


_POWERS = Powers()


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of the texts in ``data``, and where each text's words begin.

    ``bounds`` are the texts' byte offsets from 0. Words are what lies between ASCII white space.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 0x20) & (data - np.uint8(0x09) > 4)
    # A text's first byte begins a word even where the text before ends in one.
    at = np.flatnonzero(inside[1:] != inside[:-1])
    inner = bounds[1:-1]
    cut = np.unique(inner[inside[inner] & inside[inner + 1]])
    begin, end = (np.sort(np.append(edges, cut), kind="stable") for edges in (at[::2], at[1::2]))
    up, down = _POWERS.until(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=total[1:])
    return mixed((total[end] - total[begin]) * down[begin]), np.searchsorted(begin, bounds)


def flat_shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts in one array, sorted within each text, and where each text's begin.

    A text of fewer than ``size`` words has one shingle of all of them; a text
    without words has none.
    """
    words, first = word_hashes(data, bounds)
    start, n = first[:-1], np.diff(first)
    whole = max(len(words) - size + 1, 0)
    rolled = np.zeros(len(words), np.uint64)
    for i in range(size):
        rolled[:whole] += words[i : i + whole] * _ORDER_VALUES[i]
    rolled = mixed(rolled)
    for length in range(1, size):
        at = start[n == length]
        rolled[at] = mixed(sum((words[at + i] * _ORDER_VALUES[i] for i in range(length)), np.uint64(length)))
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    several = count > 1
    for a, b in zip(start[several].tolist(), (start + count)[several].tolist(), strict=True):
        rolled[a:b].sort()
    new = np.ones(len(words), bool)
    new[1:] = rolled[1:] != rolled[:-1]
    new[start[n > 0]] = True
    # The last words of a text begin no shingle of their own.
    for i in range(size - 1):
        new[first[1:][n - count > i] - 1 - i] = False
    return rolled[new], np.concatenate(([0], np.cumsum(new)))[first]


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sets of `flat_shingle_sets`, one array for each text."""
    flat, edges = flat_shingle_sets(data, bounds, size)
    return [flat[a:b] for a, b in zip(edges.tolist(), edges[1:].tolist(), strict=False)]
