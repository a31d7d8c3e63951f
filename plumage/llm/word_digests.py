"""Digests of words and of word sequences, for whole arrays at once."""

from __future__ import annotations

import numpy as np
import xxhash

# Odd multipliers for digests of word sequences.
STEP, OTHER_STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def split_words(text: str | None) -> list[bytes]:
    return text.encode().split() if text else []


def digests(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * STEP
    return x ^ x >> np.uint64(29)


def sequence_digests(words: np.ndarray, length: int, step: np.uint64 = STEP) -> np.ndarray:
    """A digest of each run of ``length`` words, from the words' digests."""
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * step + words[i : i + count]
    return mix(total)
