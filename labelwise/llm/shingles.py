"""Hashed words and word shingles of whole texts, computed with NumPy inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

#: Odd multipliers of the rolling hash and of the final mixing step.
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the words ``[^\\x20\\x09-\\x0D]+`` of a text, A-Z lower-cased."""
    words = (text or "").encode().lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can order or sample rows."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    return x ^ (x >> np.uint64(29))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words, by position; empty if there are fewer words."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        out *= np.uint64(_BASE)
        out += words[i:i + len(out)]
    return mixed(out)


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """Sorted distinct shingles; a shorter text is one shingle, one without words has none."""
    words = word_hashes(text)
    return np.unique(window_hashes(words, min(length, len(words)))) if len(words) else words
