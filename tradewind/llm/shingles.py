"""Hashes of word shingles, computed for whole texts with numpy."""

from __future__ import annotations

import numpy as np
import xxhash

from tradewind.llm.common import WORD, BoundedCache

SHINGLE_WORDS = 5
SIMILARITY = 0.8


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a finaliser of shifts and multiplications)."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


class ShingleHasher:
    """Hashes words once and combines them into shingles."""

    def __init__(self) -> None:
        self._words = BoundedCache(xxhash.xxh64_intdigest)

    def words(self, text: str | None) -> np.ndarray:
        """Hashes of the words of ``text`` in lower case; marks and spaces don't count."""
        found = WORD.findall((text or "").lower())
        return np.fromiter(map(self._words.__getitem__, found), dtype=np.uint64, count=len(found))

    @staticmethod
    def shingles(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
        """The distinct shingles of ``width`` words, sorted; a shorter text is one shingle."""
        width = min(width, len(words))
        if not width:
            return words
        total = np.full(len(words) - width + 1, np.uint64(width))
        for i in range(width):
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - width + 1 + i]
        return np.unique(mixed(total))
