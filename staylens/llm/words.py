"""Tokenisation of text batches, with word and shingle hashing."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staylens.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    to_byte_buffer,
    segment_sums,
)

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class Words:
    """Words as byte `starts` and `lengths` in `data`, with per-text word offsets in `bounds`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, separators: bytes = WHITE_SPACE) -> Self:
        """Split texts into non-empty words on `separators`, which must include the space."""
        data, text_offsets = to_byte_buffer(pc.binary_join_element_wise(texts, "", " "))
        word_mask = data.tobytes().translate(
            bytes(byte not in separators for byte in range(256))
        )
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(word_mask, bool), prepend=False)
        )
        starts = boundaries[::2].copy()
        ends = boundaries[1::2]
        return cls(data, starts, ends - starts, np.searchsorted(starts, text_offsets))

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `prefix_bytes` bytes if given."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            unused_bits = (64 - 8 * np.minimum(remaining, 8)).astype(np.uint64)
            return mix64(
                (uint64_view[starts] << unused_bits)
                + remaining.astype(np.uint64) * GOLDEN_GAMMA
            )

        hashes = hash_blocks(self.starts, lengths)
        long_word_ids = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, extra_blocks)
        byte_offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
        extra_hashes = hash_blocks(
            self.starts[word_ids] + byte_offsets, lengths[word_ids] - byte_offsets
        )
        hashes[long_word_ids] += segment_sums(
            extra_hashes, sizes_to_offsets(extra_blocks)
        )
        return hashes

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `size`-word shingles, in order, and their per-text offsets.

        A text with fewer words yields one shingle of all its words, or none if it has no words.
        """
        word_counts = np.diff(self.bounds)
        text_starts = self.bounds[:-1] + (size - 1) * np.arange(len(word_counts))
        padded_hashes = np.zeros(
            self.bounds[-1] + (size - 1) * len(word_counts), np.uint64
        )
        padded_hashes[concat_ranges(text_starts, word_counts)] = self.hashes()
        rolling_hashes = np.zeros(max(len(padded_hashes) - size + 1, 0), np.uint64)
        for offset in range(size):
            rolling_hashes = (
                rolling_hashes * GOLDEN_GAMMA
                + padded_hashes[offset : offset + len(rolling_hashes)]
            )
        shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
        return mix64(
            rolling_hashes[concat_ranges(text_starts, shingle_counts)]
        ), sizes_to_offsets(shingle_counts)
