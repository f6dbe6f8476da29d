"""Numbering strings, and looking up many integer keys at once."""

from __future__ import annotations

import numpy as np


class PairTable:
    """Constant-time lookup of many pair keys at once: a hashed array, and a second one for keys whose slots clash."""

    BITS = 20

    def __init__(self, keys: np.ndarray):
        self.keys, self.levels = np.append(keys, -1), []
        rest, factor = np.arange(len(keys)), 0x9E3779B97F4A7C15
        while len(rest):
            slot = self.slots(keys[rest], factor)
            alone = np.bincount(slot, minlength=1 << self.BITS)[slot] == 1
            table = np.full(1 << self.BITS, len(keys), np.int32)
            table[slot[alone]] = rest[alone]
            self.levels.append((factor, table))
            rest, factor = rest[~alone], (factor * 0xD1342543DE82EF95 + 2) % 2**64 | 1

    def slots(self, keys: np.ndarray, factor: int) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(factor) >> np.uint64(64 - self.BITS)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key, or the number of keys where it is unknown."""
        found = np.full(len(keys), len(self.keys) - 1, np.int32)
        for factor, table in self.levels:
            at = table[self.slots(keys, factor)]
            found = np.where(self.keys[at] == keys, at, found)
        return found


class Numbered(dict):
    """Gives every new key the next number."""

    def __missing__(self, key: str) -> int:
        self[key] = n = len(self)
        return n
