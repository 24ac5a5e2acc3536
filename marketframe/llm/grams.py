"""Hashes of word sequences, and the few that are kept so that shared passages still meet."""

from __future__ import annotations

import numpy as np

FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
"""Odd multipliers; the second gives a hash independent of the first."""


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    import xxhash

    return np.array(list(map(xxhash.xxh3_64_intdigest, words)), np.uint64)


def gram_hashes(words: np.ndarray, length: int, factor: int = FACTORS[0]) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive words, given the words' hashes."""
    n = max(len(words) - length + 1, 0)
    out, times = np.zeros(n, np.uint64), np.uint64(factor)
    for i in range(length):
        out = out * times + words[i:i + n]
    return (out ^ (out >> np.uint64(29))) * times


def winnow(grams: np.ndarray, span: int) -> np.ndarray:
    """Position of the smallest (first of equal ones) hash in each window of ``span`` hashes.

    Equal windows keep the same hash at the same place, so whatever shares ``span`` consecutive
    hashes shares a kept one.
    """
    if len(grams) < span:
        return np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(grams, span)
    return windows.argmin(axis=1) + np.arange(len(windows))
