"""Finds the repeats among excerpts of documents, inside a task.

Rows have a ``doc_id``, a ``text_hash``, an ``excerpt`` and its ``start`` in the document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.alignment import (
    MatchSettings,
    HashedText,
    build_coverage_mask,
    match_fringe_words,
    find,
    find_similar_spans,
    build_candidate_mask,
)
from tillwatch.llm.batches import (
    lengths_to_offsets,
    get_segment_ids,
    get_segment_positions,
    sum_segments,
)
from tillwatch.llm.words import TokenizedTexts, splitmix64

# Earlier rows are searched in steps that grow from this size, since the first few often suffice.
INITIAL_STEP_SIZE = 64


def find_repeats_in_pairs(
    pairs: pa.RecordBatch, matching: MatchSettings
) -> pa.RecordBatch:
    """Where each row's excerpt repeats its ``source_excerpt``, which is from ``source_doc_id``."""
    tags = np.arange(len(pairs))
    source_ids = pairs["source_doc_id"].to_numpy()
    own, source = (
        _ExcerptBatch(pairs[name], tags, matching)
        for name in ("excerpt", "source_excerpt")
    )
    matches = find(own.passages, source.passages)
    exact = own.firsts[matches >= 0]
    origins = source.firsts[matches[matches >= 0]]
    is_cut = build_coverage_mask(exact, exact + matching.min_words, len(own.rows))
    found = _merge_passage_runs(exact, source_ids[own.rows[exact]], matching)

    shared = own.whole[
        find(own.shingles[own.whole], source.shingles[source.whole]) >= 0
    ]
    may_grow = (
        sum_segments(
            build_candidate_mask(shared, own.offsets, matching) & ~is_cut, own.offsets
        )
        > 0
    )
    for fringe in (-matching.fringe, matching.min_words - 1 + matching.fringe):
        at_edge = ~is_cut.take(exact + fringe[0], mode="clip")
        ours = own.words.hashes.take(exact[at_edge, None] + fringe, mode="clip")
        theirs = source.words.hashes.take(origins[at_edge, None] + fringe, mode="clip")
        _, is_firm = match_fringe_words(ours, theirs)
        may_grow[own.rows[exact[at_edge][is_firm.any(axis=(1, 2))]]] = True
    for row in np.flatnonzero(may_grow):
        span = own.span(row)
        near = find_similar_spans(
            own.text(row), source.text(row), is_cut[span], matching
        )
        found += [
            (span.start + start, span.start + end, source_ids[row])
            for start, end in near
        ]
    return _to_byte_ranges(found, pairs, own)


def find_repeats_in_groups(
    rows: pa.RecordBatch, matching: MatchSettings
) -> pa.RecordBatch:
    """Where excerpts repeat any with a smaller id in their ``group``, besides their known ``cuts``.

    The rows are sorted by group and id. Only those that could add to a row's cuts are aligned.
    """
    ids = rows["doc_id"].to_numpy()
    own = _ExcerptBatch(rows["excerpt"], rows["group"], matching)
    is_cut = _build_cut_mask(rows, own)
    first_ids = ids[own.rows[own.firsts[find(own.passages, own.passages)]]]
    n_uncut = lengths_to_offsets(~is_cut)
    is_new = n_uncut[own.firsts + matching.min_words] > n_uncut[own.firsts]
    is_exact = is_new & (first_ids < ids[own.rows[own.firsts]])
    exact = own.firsts[is_exact]
    is_cut |= build_coverage_mask(exact, exact + matching.min_words, len(is_cut))
    found = _merge_passage_runs(exact, first_ids[is_exact], matching)

    index = _ShingleIndex(own, ids, matching)
    is_open = (
        build_candidate_mask(np.flatnonzero(index.is_seen), own.offsets, matching)
        & ~is_cut
    )
    for row in np.flatnonzero(sum_segments(is_open, own.offsets)):
        span, text = own.span(row), own.text(row)
        for source in index.sources(row, is_open[span], is_cut[span]):
            near = find_similar_spans(text, own.text(source), is_cut[span], matching)
            found += [
                (span.start + start, span.start + end, ids[source])
                for start, end in near
            ]
    return _to_byte_ranges(found, rows, own)


class _ExcerptBatch:
    """The words of some excerpts, with their ``rows`` and ``shingles``.

    ``whole`` lists the words that begin a whole shingle, and ``firsts`` those that begin one of the
    ``passages``. Hashes have their row's tag mixed in, so that one search serves all tags.
    """

    def __init__(
        self, excerpts: pa.Array, tags: np.ndarray | pa.Array, matching: MatchSettings
    ):
        self.words = words = TokenizedTexts.of(excerpts)
        self.offsets = words.offsets
        self.rows = get_segment_ids(words.offsets)
        self.shingles = (
            words.shingles(matching.shingle_words)
            ^ splitmix64(np.asarray(tags))[self.rows]
        )
        self._stops = self.offsets[1:] - matching.shingle_words + 1

        n_left = self.offsets[1:][self.rows] - np.arange(len(self.rows))
        self.whole = np.flatnonzero(n_left >= matching.shingle_words)
        self.firsts = np.flatnonzero(n_left >= matching.min_words)
        totals = np.append(np.uint64(0), np.cumsum(self.shingles))
        self.passages = totals[self.firsts + matching.width] - totals[self.firsts]

    def span(self, row: int) -> slice:
        return slice(self.offsets[row], self.offsets[row + 1])

    def text(self, row: int) -> HashedText:
        shingles = self.shingles[self.offsets[row] : self._stops[row]]
        return HashedText(self.words.hashes[self.span(row)], shingles)


class _ShingleIndex:
    """The rows that hold each shingle. Of equal excerpts only the first is listed.

    ``is_seen`` says for each word whether a smaller id has the shingle that it begins.
    """

    def __init__(self, own: _ExcerptBatch, ids: np.ndarray, matching: MatchSettings):
        self._own = own
        self._ids = ids
        self._matching = matching
        shingles = own.shingles[own.whole]
        rows = own.rows[own.whole]
        firsts = find(shingles, shingles)
        self.is_seen = np.zeros(len(own.rows), bool)
        self._keys = np.zeros(len(own.rows), np.int64)
        self.is_seen[own.whole] = ids[rows[firsts]] < ids[rows]
        self._keys[own.whole] = firsts.astype(np.int64) * len(ids)

        digests = sum_segments(
            own.shingles * (2 * get_segment_positions(own.offsets) + 1).view(np.uint64),
            own.offsets,
        )
        is_listed = find(digests, digests) == np.arange(len(ids))
        words = own.whole[is_listed[rows]]
        entries = self._keys[words] + own.rows[words]
        self._entries, at, counts = np.unique(
            entries, return_index=True, return_counts=True
        )
        self._only_positions = np.where(counts == 1, words[at], -1)

    def sources(
        self, row: int, is_open: np.ndarray, is_cut: np.ndarray
    ) -> Iterator[int]:
        """Earlier rows, for as long as one could add an open word of ``row`` to ``is_cut``."""
        span, entries = self._own.span(row), self._entries
        seen = np.flatnonzero(self.is_seen[span])
        keys = self._keys[span][seen]
        firsts = np.searchsorted(entries, keys)
        counts = np.searchsorted(entries, keys + row) - firsts
        low = (entries[firsts] - keys).min()
        step = INITIAL_STEP_SIZE
        while low < row and len(open_words := np.flatnonzero(is_open & ~is_cut)):
            high = min(low + step, row)
            probes = keys[self._probes(seen, counts, open_words)]
            starts, ends = np.searchsorted(entries, [probes + low, probes + high])
            offsets = lengths_to_offsets(ends - starts)
            rows = np.unique(
                entries[
                    starts[get_segment_ids(offsets)] + get_segment_positions(offsets)
                ]
                % len(self._ids)
            )
            if len(rows := rows[self._ids[rows] < self._ids[row]]):
                in_reach = self._reach(rows, seen, keys, len(is_cut))[:, open_words]
                while (gains := in_reach[:, ~is_cut[open_words]].sum(axis=1)).any():
                    in_reach[gains.argmax()] = False
                    yield rows[gains.argmax()]
            low, step = high, 4 * step

    def _reach(
        self, rows: np.ndarray, seen: np.ndarray, keys: np.ndarray, size: int
    ) -> np.ndarray:
        """For each of ``rows``, the words it could cut of a text with ``keys`` at ``seen``."""
        wanted = keys[:, None] + rows
        at = np.searchsorted(self._entries, wanted)
        holders, held = np.nonzero((self._entries.take(at, mode="clip") == wanted).T)
        positions = self._only_positions[at[held, holders]]
        gaps = np.where(
            np.diff(holders, prepend=-1), 0, np.diff(positions, prepend=0) - 1
        )
        is_in_order = np.ones(len(rows), bool)
        is_in_order[holders[(positions < 0) | (gaps < 0)]] = False
        offsets = np.arange(len(rows) + 1) * size
        n_foreign = np.cumsum(gaps * is_in_order[holders])
        in_reach = build_candidate_mask(
            offsets[holders] + seen[held], offsets, self._matching, n_foreign
        )
        return in_reach.reshape(len(rows), size)

    def _probes(
        self, seen: np.ndarray, counts: np.ndarray, open_words: np.ndarray
    ) -> np.ndarray:
        """Shingles with few holders, of which every source that cuts an open word must have one.

        It has one of any set that leaves too few others, and one on either side of that word.
        """
        rarest = np.argsort(counts)[: len(seen) - self._matching.min_shared + 1]
        totals = lengths_to_offsets(counts)
        left = np.searchsorted(seen, open_words, side="right")
        right = np.searchsorted(
            seen, open_words - self._matching.shingle_words, side="right"
        )
        by_left = totals[left] <= totals[-1] - totals[right]
        head = left[by_left].max(initial=0)
        tail = right[~by_left].min(initial=len(seen))
        sides = np.r_[:head, tail : len(seen)]
        return min(rarest, sides, key=lambda probes: counts[probes].sum())


def _build_cut_mask(rows: pa.RecordBatch, own: _ExcerptBatch) -> np.ndarray:
    """Whether each word lies in one of its row's ``cuts``."""
    cuts = rows["cuts"].flatten()
    cut_rows = get_segment_ids(
        lengths_to_offsets(pc.list_value_length(rows["cuts"]).to_numpy())
    )
    positions = (own.rows << 32) + rows["start"].to_numpy()[own.rows] + own.words.starts
    bounds = (
        (cut_rows << 32) + cuts.field(name).to_numpy() for name in ("start", "end")
    )
    return build_coverage_mask(
        *(np.searchsorted(positions, bound) for bound in bounds), len(positions)
    )


def _merge_passage_runs(
    firsts: np.ndarray, source_ids: np.ndarray, matching: MatchSettings
) -> list[tuple]:
    """The first word, end and source of each run of consecutive passages from one source."""
    is_parted = np.ones(len(firsts) + 1, bool)
    is_parted[1:-1] = (np.diff(firsts) > 1) | (source_ids[1:] != source_ids[:-1])
    opens, closes = is_parted[:-1], is_parted[1:]
    ends = firsts[closes] + matching.min_words
    return list(zip(firsts[opens], ends, source_ids[opens], strict=True))


def _to_byte_ranges(
    found: list[tuple], rows: pa.RecordBatch, own: _ExcerptBatch
) -> pa.RecordBatch:
    """Ranges of words as ranges of their documents' bytes."""
    first, end, source_ids = np.array(found, np.int64).reshape(-1, 3).T
    holders = rows.select(["doc_id", "text_hash", "start"]).take(own.rows[first])
    origins = holders["start"].to_numpy()
    return pa.record_batch(
        {
            "doc_id": holders["doc_id"],
            "text_hash": holders["text_hash"],
            "start": (origins + own.words.starts[first]).astype(np.int32),
            "end": (origins + own.words.ends[end - 1]).astype(np.int32),
            "source_id": source_ids,
        }
    )
