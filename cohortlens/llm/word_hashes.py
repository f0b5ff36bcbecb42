"""Hashed words of whole texts, for linear text models."""

from __future__ import annotations

import re

import numpy as np
import xxhash

_WORD = re.compile(r"\w+")


class HashCache(dict):
    """64-bit hash of each string asked for.  A full cache starts anew."""

    def __init__(self, limit: int = 400_000, of=lambda word: word):
        super().__init__()
        self.limit, self.of = limit, of

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(self.of(word))
        return value

    def array(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


WORDS = HashCache()


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def mix(h: np.ndarray, salt: int) -> np.ndarray:
    """A second hash of each hash, so that sums of mixed hashes depend on the order."""
    h = (h ^ np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))
