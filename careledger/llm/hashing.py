"""Word and shingle hashing for use on executors."""

from collections.abc import Sequence

import numpy as np
import xxhash

# The standard Fibonacci hashing multiplier: the odd integer closest to 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive 64-bit hash for each shingle of ``width`` consecutive word hashes."""
    n_shingles = max(len(word_hashes) - width + 1, 0)
    hashes = np.full(n_shingles, width, np.uint64)
    for offset in range(width):
        hashes ^= word_hashes[offset : offset + n_shingles]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes
