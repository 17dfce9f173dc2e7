"""Hashing the words of texts inside Python workers.

A word is a run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Texts come as UTF-8 bytes, whose own
split() and lower() mean exactly that."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
REMEMBERED_WORDS = 500_000


class WordHashes(dict):
    """Word to 64-bit hash; forgets all once it holds too many words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def scrambled(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every bit over all others."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of `size` hashes, in order; of all of them if there are fewer."""
    n = min(size, len(hashes))
    if n == 0:
        return hashes
    count = len(hashes) - n + 1
    total = np.full(count, n, np.uint64)
    for i in range(n):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + count]
    return scrambled(total)


def shingles(text: bytes | None, known: WordHashes) -> np.ndarray:
    """The distinct shingles of a text, ascending; none without words."""
    return np.unique(windows(known.of((text or b"").lower().split()), SHINGLE_WORDS))
