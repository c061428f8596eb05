"""Cache token ids by word, since a few frequent words make up most of a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterable

# Estimated Python memory overhead per entry, excluding the word and its token ids.
ENTRY_OVERHEAD_BYTES = 120


class GenerationalCache:
    """Two-generation cache. When the young generation fills, entries in the old one are evicted."""

    def __init__(self, generation_bytes: int = 40 << 20):
        self._generation_bytes = generation_bytes
        self._young, self._old, self._used = {}, {}, 0

    def get_all(
        self, words: list, compute: Callable[[list], Iterable[bytes]]
    ) -> list[bytes]:
        """Return the value for each word, computing all cache misses in one ``compute`` call."""
        if self._used > self._generation_bytes:
            self._young, self._old, self._used = {}, self._young, 0
        young, old = self._young, self._old
        young_misses = [word for word in words if word not in young]
        new_entries = {word: old.pop(word) for word in young_misses if word in old}
        cache_misses = [word for word in young_misses if word not in new_entries]
        new_entries.update(zip(cache_misses, compute(cache_misses), strict=True))
        young.update(new_entries)
        self._used += ENTRY_OVERHEAD_BYTES * len(new_entries) + sum(
            map(len, [*new_entries, *new_entries.values()])
        )
        return list(map(young.__getitem__, words))
