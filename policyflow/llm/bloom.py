"""Bloom filters over 64-bit keys."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from policyflow.llm.words import mix

HASHES = 5
BITS_PER_KEY = 8


@dataclass
class BloomFilter:
    """Holds every key it was built from, and about one in fifty others."""

    bits: int
    salt: int
    data: np.ndarray

    @staticmethod
    def places(keys: np.ndarray, bits: int, salt: int) -> np.ndarray:
        """Bit positions of each key, one row per hash function."""
        salts = np.arange(salt * HASHES, (salt + 1) * HASHES, dtype=np.uint64)[:, None]
        return mix(keys.view(np.uint64) + mix(salts + np.uint64(1))) % np.uint64(bits)

    @staticmethod
    def build(keys: np.ndarray, salt: int = 0) -> BloomFilter:
        bits = max(64, BITS_PER_KEY * len(keys))
        marked = np.zeros(bits, bool)
        marked[BloomFilter.places(keys, bits, salt)] = True
        return BloomFilter(bits, salt, np.packbits(marked, bitorder="little"))

    def passes(self, keys: np.ndarray) -> np.ndarray:
        places = self.places(keys, self.bits, self.salt)
        return ((self.data[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)
