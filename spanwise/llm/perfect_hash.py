"""Minimal perfect hashing of 32-byte digests using cascading bit arrays (Limasset et al., 2017).

Each level hashes the remaining keys into twice as many bits and passes colliding keys to the next.
A key's slot is the number of set bits preceding its bit, so n keys map to slots 0 to n - 1.
"""

from typing import NamedTuple

import numpy as np

from spanwise.llm.arrays import mix64, sizes_to_offsets


class PerfectHash(NamedTuple):
    """A minimal perfect hash, stored as per-level bit counts and bits packed into 64-bit words."""

    levels: list[int]
    words: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash from distinct keys, each a row of four 64-bit words."""
        level_sizes, bit_arrays = [], [np.empty(0, bool)]
        while len(keys):
            n_bits = 64 * -(-len(keys) // 32)
            positions = _hash_to_slots(keys, len(level_sizes), n_bits)
            has_single_key = np.bincount(positions, minlength=n_bits) == 1
            level_sizes.append(n_bits)
            bit_arrays.append(has_single_key)
            keys = keys[~has_single_key[positions]]
        return cls(
            level_sizes,
            np.packbits(np.concatenate(bit_arrays), bitorder="little").view("<u8"),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys map to -1 or to another key's slot."""
        word_ranks = sizes_to_offsets(np.bitwise_count(self.words))
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, n_bits in enumerate(self.levels):
            word, bit = np.divmod(
                level_offset + _hash_to_slots(keys[pending], level, n_bits), 64
            )
            prefix_bits = self.words[word] << (63 - bit).astype(np.uint64)
            found = (prefix_bits >> np.uint64(63)).astype(bool)
            slots[pending[found]] = (
                word_ranks[word] + np.bitwise_count(prefix_bits) - 1
            )[found]
            pending = pending[~found]
            level_offset = level_offset + n_bits
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    state = mix64(np.full(len(keys), level + 1, np.uint64))
    for words in keys.T:
        state = mix64(state ^ words)
    return (state % np.uint64(n_bits)).astype(np.int64)
