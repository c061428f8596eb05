"""MinHash signatures for every passage of a text, using far fewer rows than one per passage.

In the Cartesian tree of a text's shingle hashes, the root is the minimum and the subtrees are built
from the hashes to its left and right. A node at c whose subtree spans l to r is a compact window:
every passage that starts in l..c and ends in c..r has the node's hash as its MinHash (Peng, Wang
and Deng, 2023). Only about 2n / w nodes span w or more shingles.
"""

from __future__ import annotations

import numpy as np

from tillwatch.llm.words import splitmix64

# An odd multiplier and its inverse modulo 2 ** 32, used to permute positions and recover them.
HASH_MULTIPLIER = 0x9E3779B1
HASH_MULTIPLIER_INVERSE = pow(HASH_MULTIPLIER, -1, 2**32)
LOW_32_MASK = np.uint64(2**32 - 1)


def find_compact_windows(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return the left, centre and right (exclusive) of all nodes that span at least ``width``.

    The result is sorted by centre. One tree is built for each of the ascending ranges given by
    ``starts`` and ``ends``, all at once and level by level. Hashes are compared by their upper 32
    bits. Ties are broken by permuted position, which keeps the tree shallow when a text repeats a
    single word.
    """
    permuted_positions = (
        np.arange(len(hashes), dtype=np.uint64) * np.uint64(HASH_MULTIPLIER)
        & LOW_32_MASK
    )
    keys = np.append(hashes & ~LOW_32_MASK | permuted_positions, np.uint64(0))
    spans = np.column_stack([starts, ends])
    levels = [np.empty((3, 0), np.int64)]
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= width]):
        min_keys = np.minimum.reduceat(keys[: spans[-1, 1] + 1], spans.ravel())[::2]
        centres = (min_keys * np.uint64(HASH_MULTIPLIER_INVERSE) & LOW_32_MASK).astype(
            np.int64
        )
        levels.append(np.stack([spans[:, 0], centres, spans[:, 1]]))
        spans = np.column_stack(
            [spans[:, 0], centres, centres + 1, spans[:, 1]]
        ).reshape(-1, 2)
    nodes = np.concatenate(levels, axis=1)
    return nodes[:, np.argsort(nodes[1])]


def compute_band_signatures(
    shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int, seeds: range
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group consecutive ``width``-shingle passages into runs with equal MinHashes for all ``seeds``.

    Return each run's signature and the start positions of its first and last passages. For each
    hash function, the compact windows partition the start positions into intervals. Intersecting
    the intervals of all functions gives the runs in which no MinHash changes.
    """
    intervals = []
    for seed in splitmix64(np.array(seeds)):
        hashes = splitmix64(shingles ^ seed)
        left, centre, right = find_compact_windows(hashes, starts, ends, width)
        first, last = np.maximum(left, centre - width + 1), np.minimum(
            centre, right - width
        )
        intervals.append((first, last, hashes[centre]))

    first_starts = np.unique(np.concatenate([first for first, _, _ in intervals]))
    last_starts = np.full(len(first_starts), len(shingles))
    signatures = np.zeros(len(first_starts), np.uint64)
    for first, last, min_hash in intervals:
        interval_ids = np.searchsorted(first, first_starts, side="right") - 1
        last_starts = np.minimum(last_starts, last[interval_ids])
        signatures = splitmix64(signatures ^ min_hash[interval_ids])

    is_boundary = np.ones(len(first_starts) + 1, bool)
    is_boundary[1:-1] = (signatures[1:] != signatures[:-1]) | (
        first_starts[1:] != last_starts[:-1] + 1
    )
    return (
        signatures[is_boundary[:-1]],
        first_starts[is_boundary[:-1]],
        last_starts[is_boundary[1:]],
    )
