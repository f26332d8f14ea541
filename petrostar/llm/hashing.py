"""Stable 64-bit hashes of words and word windows, computed in numpy."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash

# Odd multipliers of the window polynomial and of the final mixing steps.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    out = (values ^ (values >> np.uint64(30))) * _MIX_1
    out = (out ^ (out >> np.uint64(27))) * _MIX_2
    return out ^ (out >> np.uint64(31))


class WordHasher:
    """Hashes words, remembering up to ``capacity`` of them between calls.

    ``part`` picks what of a word is hashed, the whole word by default.
    """

    def __init__(self, capacity: int = 500_000, part: Callable[[str], str] | None = None):
        self.capacity = capacity
        self.part = part or (lambda word: word)
        self._known: dict = {}

    def __call__(self, words: list) -> np.ndarray:
        known = self._known
        if len(known) > self.capacity:
            known.clear()
        for word in set(words).difference(known):
            known[word] = xxhash.xxh3_64_intdigest(self.part(word))
        return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash per window of ``width`` consecutive words, in text order."""
    count = len(word_hashes) - width + 1
    if count < 1:
        return np.empty(0, np.uint64)
    out = word_hashes[:count].copy()
    for i in range(1, width):
        out = out * _STEP + word_hashes[i:count + i]
    return mix(out)
