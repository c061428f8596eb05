"""Minimal perfect hashing of a fixed set of byte strings, using hash-and-displace."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.batches import get_bytes_and_offsets
from tillwatch.llm.words import hash_byte_ranges, splitmix64


class PerfectHash:
    """Maps each of n keys to a unique slot from 0 to n - 1, with vectorized lookups.

    Keys are hashed into n buckets. A multi-key bucket stores the first seed that maps all its keys
    to free slots. A single-key bucket stores its slot directly, encoded as a negative number.
    """

    def __init__(self, keys: Sequence[bytes]):
        self.keys = pa.array(keys, pa.binary())
        hashes = hash_byte_ranges(*get_bytes_and_offsets(self.keys))
        if not 0 < len(keys) == len(np.unique(hashes)):
            raise ValueError("A perfect hash needs keys, and they must all differ.")
        self.seeds = self._displace(hashes)
        self.key_in_slot = np.argsort(self.slots(hashes))

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return the index of each string in ``keys``, or -1 if it is not a key."""
        strings = strings.cast(pa.binary())
        key_indices = self.key_in_slot[
            self.slots(hash_byte_ranges(*get_bytes_and_offsets(strings)))
        ]
        is_key = pc.equal(self.keys.take(key_indices), strings).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_key, key_indices, -1)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        seeds = self.seeds[self._spread(hashes, 0)]
        return np.where(seeds < 0, ~seeds, self._spread(hashes, np.abs(seeds)))

    def _spread(self, hashes: np.ndarray, seeds: np.ndarray | int) -> np.ndarray:
        return (
            splitmix64(hashes + np.uint64(seeds)) % np.uint64(len(self.keys))
        ).astype(np.int64)

    def _displace(self, hashes: np.ndarray) -> np.ndarray:
        """Find a seed for each bucket, largest first. Buckets of equal size are tried as a batch."""
        buckets = self._spread(hashes, 0)
        bucket_order = np.argsort(buckets)
        sizes = np.bincount(buckets)[buckets[bucket_order]]
        seeds = np.zeros(len(hashes), np.int64)
        is_free = np.ones(len(hashes), bool)
        for size in range(sizes.max(), 1, -1):
            pending = bucket_order[sizes == size].reshape(-1, size)
            for seed in itertools.count(1):
                if not len(pending):
                    break
                slots = self._spread(hashes[pending], seed)
                is_collision_free = is_free[slots] & (
                    np.bincount(slots.ravel())[slots] == 1
                )
                is_placed = is_collision_free.all(axis=1)
                seeds[buckets[pending[is_placed, 0]]] = seed
                is_free[slots[is_placed]] = False
                pending = pending[~is_placed]
        seeds[buckets[bucket_order[sizes == 1]]] = ~np.flatnonzero(is_free)
        return seeds
