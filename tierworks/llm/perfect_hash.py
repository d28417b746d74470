"""A minimal perfect hash function that maps ``n`` 64-bit keys to indices 0 to ``n - 1`` without storing the keys.

Keys are hashed into a bit array. Collision-free keys set their bit, and colliding keys are rehashed into a smaller
array at the next level. A key's index is the rank of its bit: the number of set bits before it. A lookup probes 1.6
levels on average, regardless of the key count (Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive
Key Sets").
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tierworks.llm.words import counts_to_offsets, mix64

# A 64-bit block and the number of set bits in all preceding blocks.
BLOCK_DTYPE = np.dtype([("bits", "<u8"), ("rank", "<i8")])

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """A hash function stored as blocks and per-level offsets. ``blocks`` can be any object indexable by an array."""

    level_bounds: np.ndarray
    blocks: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function from unsigned 64-bit keys, ignoring duplicates."""
        keys = np.unique(keys)
        levels = [np.empty(0, "<u8")]
        while len(keys):
            num_bits = 64 * -(-_BITS_PER_KEY * len(keys) // 64)
            positions = _bit_positions(keys, len(levels) - 1, num_bits)
            is_singleton = np.bincount(positions, minlength=num_bits) == 1
            levels.append(np.packbits(is_singleton, bitorder="little").view("<u8"))
            keys = keys[~is_singleton[positions]]
        blocks = np.empty(sum(map(len, levels)), BLOCK_DTYPE)
        blocks["bits"] = np.concatenate(levels)
        blocks["rank"] = counts_to_offsets(np.bitwise_count(blocks["bits"]))[:-1]
        return cls(np.cumsum([len(level) for level in levels]), blocks)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Look up the index of each key. Unknown keys return either -1 or another key's index."""
        indices = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        for level, (start, stop) in enumerate(
            zip(self.level_bounds, self.level_bounds[1:])
        ):
            if not len(unresolved):
                break
            positions = _bit_positions(keys[unresolved], level, 64 * (stop - start))
            blocks = self.blocks[start + positions // 64]
            mask = np.uint64(1) << (positions % 64).astype(np.uint64)
            found = blocks["bits"] & mask != 0
            indices[unresolved[found]] = (
                blocks["rank"] + np.bitwise_count(blocks["bits"] & (mask - 1))
            )[found]
            unresolved = unresolved[~found]
        return indices


def _bit_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (mix64(mix64(keys) + np.uint64(level + 1)) % np.uint64(num_bits)).astype(
        np.int64
    )
