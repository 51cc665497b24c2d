"""A minimal perfect hash over 128-bit keys, implemented as a cascade of bit arrays.

Each level hashes the remaining keys into an array with one bit per key and sets the bits that have
exactly one key. Colliding keys move on to the next level. A key's slot is the rank of its bit: the
number of set bits before it. This uses about three bits per key (Limasset et al., "Fast and
scalable minimal perfect hashing for massive key sets", 2017).
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from staylens.llm.arrays import sizes_to_offsets, mix64


@dataclass(frozen=True)
class PerfectHash:
    """The bit arrays of all levels as 64-bit `words`, with the word count of each level."""

    words: np.ndarray
    level_words: list[int]

    @classmethod
    def of(cls, keys: np.ndarray) -> Self:
        """Build a perfect hash over the distinct rows of a two-column uint64 matrix."""
        keys, levels = np.unique(keys, axis=0), []
        while len(keys):
            n_bits = 64 * (len(keys) // 64 + 1)
            bit_indices = _hash_to_bit_index(keys, len(levels), n_bits)
            is_unique = np.bincount(bit_indices, minlength=n_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[bit_indices]]
        return cls(
            np.concatenate([np.empty(0, "<u8"), *levels]), list(map(len, levels))
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's zero-based slot. Unknown keys map to an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, n_words in enumerate(self.level_words):
            word, bit = np.divmod(
                _hash_to_bit_index(keys[pending], level, 64 * n_words)
                + 64 * word_offset,
                64,
            )
            bit_mask = np.uint64(1) << bit.astype(np.uint64)
            found = self.words[word] & bit_mask != 0
            ranks = self._set_before[word] + np.bitwise_count(
                self.words[word] & (bit_mask - 1)
            )
            slots[pending[found]] = ranks[found]
            pending = pending[~found]
            word_offset = word_offset + n_words
        return slots

    @cached_property
    def _set_before(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self.words))


def _hash_to_bit_index(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (
        mix64(mix64(keys[:, 0] + np.uint64(level)) + keys[:, 1]) % np.uint64(n_bits)
    ).astype(np.int64)
