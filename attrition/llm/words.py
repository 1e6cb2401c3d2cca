"""Words of a text and their stable 64-bit hashes, shared by the operators that look at words."""

from __future__ import annotations

import numpy as np
import xxhash

#: Entries a worker remembers before it starts afresh; bounds memory, not results.
REMEMBERED = 500_000


def words_of(text: str | None) -> list[bytes]:
    """UTF-8 words between runs of ASCII white space (space, tab, line feed to carriage return)."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


class WordHashes(dict):
    """word -> 64-bit hash, remembered per worker."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one run of all its words."""
    n = len(word_hashes)
    if n == 0:
        return word_hashes
    width = min(width, n)
    mixed = np.zeros(n - width + 1, np.uint64)
    for k in range(width):
        mixed = (mixed ^ word_hashes[k : n - width + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)
