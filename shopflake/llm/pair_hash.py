"""A minimal perfect hash function: distinct keys to the numbers 0, 1, 2, ... without gaps.

Keys are dealt to shards, which are built independently. A shard has levels, each a row of bits
twice as long as the keys that are left. A key that has a place in the level to itself sets the
bit there; the others go on to the next level. The number of a key is the number of bits set
before its own, over all shards in order. That takes about three bits a key.

A key that wasn't there when the function was built gets any number, so the keys are kept in
order of their numbers, to compare with.
"""

from __future__ import annotations

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64(0)


def _places(keys: np.ndarray, level: int, sizes: np.ndarray | np.uint64) -> np.ndarray:
    mixed = (keys + np.uint64(level + 1)) * _MIX
    mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX
    return (mixed >> np.uint64(20)) % sizes


def build_shard(keys: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """``(sizes, words, ordered)`` for distinct ``keys``: bits per level, all bits, keys by number."""
    sizes, words, ordered = [], [], []
    while len(keys):
        size = 64 * -(-2 * len(keys) // 64)
        at = _places(keys, len(sizes), np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        placed = alone[at]
        ordered.append(keys[placed][np.argsort(at[placed])])
        words.append(np.packbits(alone, bitorder="little").view(np.uint64))
        sizes.append(size)
        keys = keys[~placed]
    return sizes, np.concatenate(words or [np.empty(0, np.uint64)]), np.concatenate(
        ordered or [np.empty(0, np.uint64)])


class PerfectHash:
    """The function over all shards; ``shards`` has one result of :func:`build_shard` for each."""

    def __init__(self, shards: list[tuple[list[int], np.ndarray, np.ndarray]]) -> None:
        levels = max((len(s[0]) for s in shards), default=0)
        self._sizes = np.zeros((levels, len(shards)), np.uint64)
        self._starts = np.zeros((levels, len(shards)), np.int64)
        start = 0
        for shard, (sizes, _, _) in enumerate(shards):
            for level, size in enumerate(sizes):
                self._sizes[level, shard], self._starts[level, shard] = size, start
                start += size
        self._words = np.concatenate([s[1] for s in shards] + [np.zeros(1, np.uint64)])
        self._before = np.cumsum(np.bitwise_count(self._words), dtype=np.int64) - np.bitwise_count(self._words)
        self.keys = np.concatenate([s[2] for s in shards] + [np.empty(0, np.uint64)])

    def numbers(self, keys: np.ndarray, shards: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for a key that the function wasn't built for."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level in range(len(self._sizes)):
            sizes = self._sizes[level][shards[left]]
            left, sizes = left[sizes > _NONE], sizes[sizes > _NONE]
            if not len(left):
                break
            at = _places(keys[left], level, sizes).astype(np.int64) + self._starts[level][shards[left]]
            word, bit = self._words[at >> 6], (at & 63).astype(np.uint64)
            there = (word >> bit & np.uint64(1)).astype(bool)
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[there]] = (self._before[at >> 6] + lower)[there]
            left = left[~there]
        known = found >= 0
        known[known] = self.keys[found[known]] == keys[known]
        return np.where(known, found, -1)
