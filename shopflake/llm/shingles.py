"""Sets of word shingles as sorted 64-bit hashes, and their MinHash signatures."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

#: Hash functions of a signature.
HASHES = 128
_RNG = np.random.default_rng(20_240_607)
_FACTORS = _RNG.integers(0, 1 << 32, HASHES, np.uint32) | np.uint32(1)
_SHIFTS = _RNG.integers(0, 1 << 32, HASHES, np.uint32)
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_CHUNK = 1 << 14


def shingles(text: str | None, size: int) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words in ``text``, ascending.

    Words lie between ASCII white space; A-Z count as a-z. A text of fewer words is one
    shingle, and a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    count = len(words) - size + 1
    runs = np.full(count, size, np.uint64)
    for k in range(size):
        runs = (runs ^ hashed[k:k + count]) * _PRIME
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set that isn't empty."""
    low = hashes.astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), _CHUNK):
        values = low[at:at + _CHUNK, None] * _FACTORS + _SHIFTS
        np.minimum(least, values.min(0), out=least)
    return least


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two ascending arrays without repeats share."""
    if len(a) > len(b):
        a, b = b, a
    at = b.searchsorted(a)
    at[at == len(b)] = 0
    return int(np.count_nonzero(b[at] == a))
