"""Hashes of words and word shingles, computed on the bytes of whole texts."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
_WORDS_AT_ONCE = 1 << 17

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (the SplitMix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(utf8: bytes | memoryview) -> np.ndarray:
    """64-bit hashes of a text's words, in order; A-Z count as a-z.

    A word's bytes are summed, each times a power of an odd number for its
    place. Blocks of words are hashed at a time to bound the memory taken.
    """
    data = _LOWER[np.frombuffer(utf8, np.uint8)]
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_BLANK[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
    hashes = []
    for first in range(0, len(starts), _WORDS_AT_ONCE):
        part = slice(first, first + _WORDS_AT_ONCE)
        size = lengths[part]
        begin = np.cumsum(size) - size
        place = np.arange(int(size.sum())) - np.repeat(begin, size)
        letters = data[np.repeat(starts[part], size) + place].astype(np.uint64) + np.uint64(1)
        hashes.append(np.add.reduceat(letters * powers[place], begin))
    return mix(np.concatenate(hashes) ^ lengths.astype(np.uint64))


def shingle_set(utf8: bytes | memoryview) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; of all words if there are fewer."""
    words = word_hashes(utf8)
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        runs = runs * _BASE + words[k : len(words) - width + 1 + k]
    return np.unique(mix(runs))
