"""Minimal perfect hashing of digests using about 3.3 bits per key (Limasset et al., 2017).

Each level is a bit array. A key that hashes to a position without collision sets that bit, and
colliding keys move to the next level. A key's slot is its bit's rank: the count of earlier set bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from leadloom.llm.arrays import mix64

NO_SLOT = -1


@dataclass(frozen=True)
class PerfectHash:
    """Maps each of the n keys it was built from to a unique slot from 0 to n - 1.

    Keys are rows of unsigned 64-bit words. An unknown key maps to an arbitrary slot or to none, so
    callers must compare it with the key stored in the slot.
    """

    level_sizes: list[int]
    bits: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function from ``keys``, which must be distinct."""
        levels = []
        while len(keys):
            if len(levels) > 256:
                raise ValueError("the keys of a perfect hash must be distinct")
            size = 8 * (len(keys) // 4 + 1)
            positions = _hash_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(
            list(map(len, levels)), b"".join(np.packbits(level) for level in levels)
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or :data:`NO_SLOT`."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).view(bool)
        ranks = np.cumsum(bits) - 1
        slots = np.full(len(keys), NO_SLOT)
        pending = np.arange(len(keys))
        offset = 0
        for level, size in enumerate(self.level_sizes):
            positions = offset + _hash_positions(keys[pending], level, size)
            found = bits[positions]
            slots[pending[found]] = ranks[positions[found]]
            pending, offset = pending[~found], offset + size
        return slots


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(keys[:, level % keys.shape[1]] + level) % size).astype(np.int64)
