"""Vectorized tokenization and hashing of text batches, without allocating a string per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhall.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    concat_aranges,
    flatten_bytes,
    mix64,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedBatch:
    """A batch of texts split on ASCII whitespace, stored as offsets into one byte buffer.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` starts at byte offset `byte_borders[t]` and
    word offset `borders[t]`, and ends at the next offset in each array.
    """

    data: np.ndarray
    byte_borders: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    borders: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedBatch:
        """Tokenize `texts`, which must not contain nulls."""
        data, byte_offsets = flatten_bytes(texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[byte_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.borders)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, stable across batches."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunks = (
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(mix64(chunks) + remaining_bytes.astype(np.uint64))

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunks)
        offsets = 8 * (concat_aranges(extra_chunks) + 1)
        chunk_hashes = hash_chunks(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, counts_to_offsets(extra_chunks)[:-1]
        )
        return hashes


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window over `hashes`, indexed by start position."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)
