"""Align a target text with a source text and find near-duplicate spans.

A span extends from the start of one run of shared shingles to the end of the same or a later run.
Shared shingles never lower the similarity, so this also covers every window inside the runs.
An edit near either end leaves no complete shingle beyond it, so the ends are aligned word by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.batches import (
    lengths_to_offsets,
    get_segment_ids,
    get_segment_positions,
)

# Prevents floating-point error from rejecting a span that is exactly at a threshold.
TOLERANCE = 1e-6

# Number of (start, end) pairs evaluated per chunk.
CHUNK_PAIRS = 1 << 14


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for duplicate passages and LSH parameters for finding near-duplicates.

    A passage of ``min_words`` at similarity s shares a signature with its source with probability
    1 - (1 - s ** hashes_per_band) ** bands: 0.95 at the default threshold, 1 for exact duplicates.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 3
    hashes_per_band: int = 2

    def __post_init__(self):
        if not 0 < self.shingle_words <= self.min_words or not 0 < self.similarity <= 1:
            raise ValueError(
                "A passage must hold a shingle, and the similarity lie in (0, 1]."
            )

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def min_shared(self) -> int:
        """The minimum number of shingles that two similar passages share."""
        return math.ceil(
            2 * self.width * self.similarity / (1 + self.similarity) - TOLERANCE
        )

    @property
    def fringe(self) -> np.ndarray:
        """The offsets from a shared run at which individual words are compared."""
        return (
            np.arange(max(self.width - self.min_shared, 1) + self.shingle_words + 1) + 1
        )


@dataclass(frozen=True)
class HashedText:
    """The hashes of a text's words and of its complete shingles."""

    words: np.ndarray
    shingles: np.ndarray

    @cached_property
    def previous(self) -> np.ndarray:
        """The index of each shingle's previous occurrence, or -1 if there is none."""
        order = np.argsort(self.shingles, kind="stable")
        previous = np.full(len(self.shingles), -1)
        is_duplicate = np.diff(self.shingles[order]) == 0
        previous[order[1:][is_duplicate]] = order[:-1][is_duplicate]
        return previous


def find(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the first index of each value in ``value_set``, or -1 if it is missing."""
    return pc.index_in(values, pa.array(value_set)).fill_null(-1).to_numpy()


def build_coverage_mask(
    starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions covered by any of the ``[start, end)`` ranges."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def build_candidate_mask(
    shared_positions: np.ndarray,
    offsets: np.ndarray,
    settings: MatchSettings,
    n_source_only: np.ndarray | int = 0,
) -> np.ndarray:
    """Return a mask of the words in a batch of texts that lie in dense regions of shared shingles.

    ``shared_positions`` holds the word index at which each shared shingle starts. A source that
    shares only those shingles cannot match words outside the mask, except for the fringe words at
    the ends of a span. ``n_source_only`` is a cumulative count of the intervening shingles known
    to occur only in the source.
    """
    text_ids = np.searchsorted(offsets, shared_positions, side="right") - 1
    ranks = np.arange(len(shared_positions))
    boundary_penalty = 2.0 * (offsets[text_ids] + offsets[text_ids + 1])
    scores = (
        ranks
        - settings.similarity * (shared_positions + n_source_only)
        - boundary_penalty
    )
    running_min = np.minimum.accumulate(scores)
    start_indices = np.searchsorted(
        -running_min, settings.similarity - 1 - scores - TOLERANCE
    )
    has_min_shared = ranks - start_indices + 1 >= settings.min_shared
    return build_coverage_mask(
        shared_positions[start_indices[has_min_shared]],
        shared_positions[has_min_shared] + settings.shingle_words,
        offsets[-1],
    )


def match_fringe_words(
    target_words: np.ndarray, source_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the equal word pairs and of the strong matches next to each shared run.

    Each row lists words by distance from its run. A match is strong if at least half of the words
    up to it occur in both texts.
    """
    is_equal = target_words[:, :, None] == source_words[:, None, :]
    distances = np.arange(target_words.shape[1])
    n_equal = is_equal.any(axis=2, keepdims=True).cumsum(axis=1)
    return is_equal, is_equal & (2 * n_equal > np.maximum.outer(distances, distances))


def find_similar_spans(
    target: HashedText,
    source: HashedText,
    is_removed: np.ndarray,
    settings: MatchSettings,
) -> Iterator[tuple[int, int]]:
    """Yield word ranges of ``target`` that duplicate ``source`` and extend the ``is_removed`` mask.

    The mask is updated in place. Two spans must meet the similarity threshold both as shingle sets
    (Jaccard) and by length. A span never crosses ``min_words`` consecutive unshared words of
    ``target``, because those form a separate passage.
    """
    unique_shingles, codes = np.unique(
        np.append(target.shingles, source.shingles), return_inverse=True
    )
    codes = np.split(codes, [len(target.shingles)])
    is_shared = np.logical_and(
        *(
            np.bincount(text_codes, minlength=len(unique_shingles))
            for text_codes in codes
        )
    )
    codes = [np.where(is_shared[text_codes], text_codes, -1) for text_codes in codes]
    target_cumsum, source_cumsum = (
        lengths_to_offsets(text_codes >= 0) for text_codes in codes
    )
    if min(target_cumsum[-1], source_cumsum[-1]) < settings.min_shared:
        return
    shingle_size = settings.shingle_words
    shared_positions = np.flatnonzero(codes[0] >= 0)
    boundaries = (
        shared_positions[1:][
            np.diff(shared_positions) - shingle_size >= settings.min_words
        ]
        - settings.min_words // 2
    )
    boundaries = np.append(boundaries, len(target.words))

    def meets_threshold(n_shared: np.ndarray, n_total: np.ndarray) -> np.ndarray:
        return n_shared + TOLERANCE >= settings.similarity * (n_total - n_shared)

    def is_similar(starts: np.ndarray, stops: np.ndarray) -> bool:
        a = set(target.shingles[starts[0] : stops[0]].tolist())
        b = set(source.shingles[starts[1] : stops[1]].tolist())
        return len(a & b) / len(a | b) >= settings.similarity

    def find_furthest_stop(starts: np.ndarray, stops: np.ndarray) -> int | None:
        if is_similar(starts, stops[:, 0]):
            return stops[0, 0]
        n_distinct, n_shared = 0, []
        for text, text_codes, start, stop in zip(
            (target, source), codes, starts, stops, strict=True
        ):
            is_first_occurrence = text.previous[start:] < start
            n_distinct += np.cumsum(is_first_occurrence)[stop - start - 1]
            n_shared.append(
                np.cumsum(is_first_occurrence & (text_codes[start:] >= 0))[
                    stop - start - 1
                ]
            )
        candidate_stops = stops.T[meets_threshold(np.minimum(*n_shared), n_distinct)]
        return next(
            (stop[0] for stop in candidate_stops if is_similar(starts, stop)), None
        )

    shingle_counts = np.array([len(target.shingles), len(source.shingles)])
    is_aligned = (
        len(boundaries) == 1
        and (target.shingles[[0, -1]] == source.shingles[[0, -1]]).all()
    )
    if is_aligned and meets_threshold(
        min(target_cumsum[-1], source_cumsum[-1]), shingle_counts.sum()
    ):
        if shingle_counts.min() >= settings.width and is_similar(
            np.zeros_like(shingle_counts), shingle_counts
        ):
            is_removed[:] = True
            yield 0, len(is_removed)
            return

    span_starts = _find_span_starts(target, source, codes, is_removed, settings)
    reversed_texts = (
        HashedText(text.words[::-1], text.shingles[::-1]) for text in (target, source)
    )
    span_stops = _find_span_starts(
        *reversed_texts,
        [text_codes[::-1] for text_codes in codes],
        is_removed[::-1],
        settings,
    )
    span_stops[:2] = shingle_counts[:, None] - span_stops[:2]
    while span_starts.size and span_stops.size:
        n_retained = lengths_to_offsets(~is_removed)
        span_stops = span_stops[
            :,
            n_retained[span_stops[0] + shingle_size - 1]
            > n_retained[span_starts[0, 0]],
        ]
        chunk, span_starts = np.hsplit(
            span_starts, [CHUNK_PAIRS // (span_stops.shape[1] + 1) + 1]
        )
        (start, source_start, n_weak_start), (stop, source_stop, n_weak_stop) = (
            chunk[:, :, None],
            span_stops,
        )
        lengths = stop - start, source_stop - source_start
        min_length = np.minimum(*lengths)
        n_weak = n_weak_start + n_weak_stop
        max_shared = np.minimum(
            target_cumsum[stop] - target_cumsum[start],
            source_cumsum[source_stop] - source_cumsum[source_start],
        )
        is_candidate = (
            (min_length >= settings.width)
            & ((n_weak == 0) | (min_length - n_weak < settings.width))
            & meets_threshold(max_shared, sum(lengths))
            & (
                stop + shingle_size - 1
                <= boundaries[np.searchsorted(boundaries, start, side="right")]
            )
        )
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            match_start, stops = chunk[0, row], span_stops[:2, is_candidate[row]]
            if is_removed[match_start : stops[0, 0] + shingle_size - 1].all():
                continue
            if match_stop := find_furthest_stop(chunk[:2, row], stops):
                is_removed[match_start : match_stop + shingle_size - 1] = True
                yield match_start, match_stop + shingle_size - 1


def _find_span_starts(
    target: HashedText,
    source: HashedText,
    codes: list[np.ndarray],
    is_removed: np.ndarray,
    settings: MatchSettings,
) -> np.ndarray:
    """Return candidate span starts as target position, source position and weak word count.

    A span can start at the first word of a shared run or at a matching word shortly before it. The
    words before the run are weak if most of them differ. Such a match may be coincidental, so weak
    words are only used to reach ``min_words``.
    """
    i, j = _find_run_starts(target, source, codes, is_removed, settings)
    target_positions, source_positions = (
        start[:, None] - settings.fringe for start in (i, j)
    )
    target_words = np.where(
        target_positions < 0,
        np.uint64(0),
        target.words.take(target_positions, mode="clip"),
    )
    source_words = np.where(
        source_positions < 0,
        np.uint64(1),
        source.words.take(source_positions, mode="clip"),
    )
    is_equal, is_strong = match_fringe_words(target_words, source_words)
    run_ids, x, y = np.nonzero(is_equal[:, :-1, :-1] & ~is_equal[:, 1:, 1:])
    fringe_starts = (
        target_positions[run_ids, x],
        source_positions[run_ids, y],
        np.where(is_strong[run_ids, x, y], 0, np.minimum(x, y) + 1),
    )
    span_starts = np.concatenate([(i, j, np.zeros_like(i)), fringe_starts], axis=1)
    return span_starts[:, np.lexsort(span_starts[::-1])]


def _find_run_starts(
    target: HashedText,
    source: HashedText,
    codes: list[np.ndarray],
    is_removed: np.ndarray,
    settings: MatchSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position pairs where both texts have the same shingle after different words.

    ``codes`` holds the integer ids of each text's shared shingles. If a whole passage repeats within
    a text, only its first occurrence is used, unless the later ones still have words to remove.
    """
    keys = []
    positions = []
    stride = len(target.shingles) + len(source.shingles) + 2
    for text_index, (text, text_codes) in enumerate(
        zip((target, source), codes, strict=True)
    ):
        is_start = text_codes >= 0
        if (
            np.count_nonzero(is_start) - np.count_nonzero(np.bincount(text_codes + 1))
            > settings.width
        ):
            prefix_sums = np.cumsum(text.shingles)
            passage_hashes = (
                prefix_sums[settings.width :] - prefix_sums[: -settings.width]
            )
            duplicate_starts = (
                np.flatnonzero(
                    find(passage_hashes, passage_hashes)
                    < np.arange(len(passage_hashes))
                )[:-1]
                + 2
            )
            if text is target:
                n_retained = lengths_to_offsets(~is_removed)
                duplicate_starts = duplicate_starts[
                    n_retained[duplicate_starts + settings.min_words]
                    == n_retained[duplicate_starts]
                ]
            is_start[duplicate_starts] = False
        starts = np.flatnonzero(is_start)
        previous_codes = np.append(-1, text_codes)[starts]
        key = text_codes[starts] * stride + np.where(
            previous_codes < 0, text_index, previous_codes + 2
        )
        order = np.argsort(key)
        keys.append(key[order])
        positions.append(starts[order])

    base_keys = keys[0] // stride * stride
    bounds = [[base_keys, keys[0] + 1], [keys[0], base_keys + stride]]
    lows, highs = np.searchsorted(keys[1], bounds)
    non_empty = np.nonzero(highs > lows)
    offsets = lengths_to_offsets(highs[non_empty] - lows[non_empty])
    segment_ids = get_segment_ids(offsets)
    return (
        positions[0][non_empty[1][segment_ids]],
        positions[1][lows[non_empty][segment_ids] + get_segment_positions(offsets)],
    )
