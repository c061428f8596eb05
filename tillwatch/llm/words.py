"""Vectorized 64-bit hashing of the words and word shingles in a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillwatch.llm.batches import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    get_segment_ids,
    get_segment_positions,
    sum_segments,
)

# Byte lookup table that lowercases ASCII A-Z and leaves all other bytes unchanged.
LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix integers bijectively using the SplitMix64 output function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def position_multipliers(count: int) -> np.ndarray:
    """Return a fixed odd multiplier per position, used to make sums of hashes order-sensitive."""
    return splitmix64(np.arange(256, 256 + count)) | np.uint64(1)


def hash_byte_ranges(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each byte range delimited by ``offsets``."""
    multipliers = position_multipliers(np.diff(offsets).max(initial=0))
    terms = splitmix64(np.arange(256)).take(data) * multipliers.take(
        get_segment_positions(offsets)
    )
    return splitmix64(sum_segments(terms, offsets))


def distinct(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and their new offsets."""
    sorted_hashes = hashes.copy()
    for start, end in pairwise(offsets.tolist()):
        sorted_hashes[start:end].sort()
    is_first = np.ones(len(sorted_hashes) + 1, bool)
    is_first[1:-1] = sorted_hashes[1:] != sorted_hashes[:-1]
    is_first[offsets] = True
    return sorted_hashes[is_first[:-1]], lengths_to_offsets(
        sum_segments(is_first[:-1], offsets)
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts as flat arrays, split on spaces and ASCII codes 9 to 13.

    ``offsets`` holds the index of each text's first word. ``starts`` and ``ends`` are UTF-8 byte
    positions relative to the text containing the word. ``hashes`` are ASCII case-insensitive.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        data, text_offsets = get_bytes_and_offsets(texts)
        in_word = (data != 32) & ((data < 9) | (data > 13))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

        hashes = hash_byte_ranges(
            LOWERCASE_TABLE.take(data[in_word]), lengths_to_offsets(ends - starts)
        )
        offsets = np.searchsorted(starts, text_offsets)
        text_starts = np.repeat(text_offsets[:-1], np.diff(offsets))
        return cls(hashes, starts - text_starts, ends - text_starts, offsets)

    def shingles(self, size: int) -> np.ndarray:
        """Hash the ``size``-word shingle starting at each word, truncated at the end of its text."""
        padded_indices = np.arange(len(self.hashes)) + get_segment_ids(self.offsets) * (
            size - 1
        )
        length = len(self.hashes) + len(self.offsets) * (size - 1)
        padded = np.zeros(length + size, np.uint64)
        padded[padded_indices] = self.hashes
        weighted_sums = np.zeros(length, np.uint64)
        for position, multiplier in enumerate(position_multipliers(size)):
            weighted_sums += padded[position : position + length] * multiplier
        return splitmix64(weighted_sums[padded_indices])

    def shingle_sets(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingle hashes of each text, and their offsets.

        A non-empty text with fewer than ``size`` words yields one shingle. The top byte of each
        hash is replaced with the shingle's inverted byte length, so the longest sort first. In any
        language, those are the least likely to occur elsewhere by chance.
        """
        n_words = np.diff(self.offsets)
        n_shingles = np.maximum(n_words - size + 1, np.minimum(n_words, 1))
        offsets = lengths_to_offsets(n_shingles)
        start_indices = np.repeat(
            self.offsets[:-1], n_shingles
        ) + get_segment_positions(offsets)
        byte_offsets = lengths_to_offsets(self.ends - self.starts)
        end_indices = start_indices + np.repeat(np.minimum(n_words, size), n_shingles)
        length_prefix = np.maximum(
            255 - byte_offsets[end_indices] + byte_offsets[start_indices], 0
        ).astype(np.uint64)
        return distinct(
            length_prefix << 56 | self.shingles(size)[start_indices] >> 8, offsets
        )
