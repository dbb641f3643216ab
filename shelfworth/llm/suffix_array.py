"""Blockwise suffix sorting with a difference cover, for one shard of text.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). Only the
difference cover sample, about a fifth of all suffixes, is ranked up front. Any two positions can be
shifted into the sample by a common offset below ``PERIOD``, so a comparison needs at most that many
bytes and two rank lookups, however long the common prefix is. The suffix array is built one bucket
at a time and is never fully materialized.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from shelfworth.llm.arrays import uint64_windows, find_run_bounds

# Every remainder modulo the period is the difference of two members of the cover.
PERIOD = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)

_SPLITTER_SAMPLES = 16


def _build_cover_shifts() -> np.ndarray:
    """Return the smallest shift that moves both remainders into the cover, for every pair."""
    in_cover = np.isin(
        np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
    )
    return np.argmax(in_cover[:, None, :] & in_cover[None, :, :], axis=2)


_COVER_SHIFTS = _build_cover_shifts()
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


class _SortState:
    """Items sorted by the keys seen so far. ``tied`` holds the indices with unresolved ties."""

    def __init__(self, items: np.ndarray, keys: np.ndarray):
        order = np.argsort(keys)
        self.items = items[order]
        self.ranks = np.zeros(len(items), np.int64)
        self.tied = np.arange(len(items))
        self._split(keys[order])

    def refine(self, keys: np.ndarray) -> None:
        """Break ties using an additional 32-bit key for each tied item."""
        keys = self.ranks[self.tied] << 32 | keys.astype(np.int64)
        order = np.argsort(keys, kind="stable")
        self.items[self.tied] = self.items[self.tied[order]]
        self._split(keys[order])

    def _split(self, keys: np.ndarray) -> None:
        is_boundary = np.ones(len(keys) + 1, dtype=bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        self.ranks[self.tied] = np.maximum.accumulate(self.tied * is_boundary[:-1])
        self.tied = self.tied[~(is_boundary[:-1] & is_boundary[1:])]


class SuffixSorter:
    """Sorts any subset of the suffixes of a byte array."""

    def __init__(self, text: np.ndarray):
        self._octets = uint64_windows(text, beyond=4 * PERIOD)
        self._random = np.random.default_rng(0)
        self._sample_ranks = self._rank_sample(periods=len(text) // PERIOD + 2)

    def buckets(self, starts: np.ndarray, size: int = 1 << 16) -> Iterator[np.ndarray]:
        """Yield the given suffixes in ascending order, in consecutive buckets of about ``size``."""
        n_samples = min(len(starts) // size * _SPLITTER_SAMPLES, len(starts))
        sorted_samples = self._sort(
            self._random.choice(starts, n_samples, replace=False)
        )
        splitters = sorted_samples[_SPLITTER_SAMPLES // 2 :: _SPLITTER_SAMPLES]
        bucket_ids = self._count_smaller(starts, splitters)
        for bucket_id in range(len(splitters) + 1):
            yield self._sort(starts[bucket_ids == bucket_id])

    def share_prefix(
        self, left: np.ndarray, right: np.ndarray, length: int
    ) -> np.ndarray:
        """Return indices of suffix pairs whose first ``length`` bytes match (``length >= 8``)."""
        matches = np.arange(len(left))
        for offset in [length - 8, *range(0, length - 8, 8)]:
            is_equal = (
                self._octets[left[matches] + offset]
                == self._octets[right[matches] + offset]
            )
            matches = matches[is_equal]
        return matches

    def _by_first_period(self, starts: np.ndarray) -> _SortState:
        state = _SortState(starts, self._octets[starts].astype(np.uint64))
        for offset in range(8, PERIOD, 4):
            state.refine(self._octets[state.items[state.tied] + offset] >> 32)
        return state

    def _rank_sample(self, periods: int) -> np.ndarray:
        """Rank the cover sample by prefix doubling. Whole-period shifts stay within the sample."""
        state = self._by_first_period(
            np.add.outer(np.arange(periods) * PERIOD, DIFFERENCE_COVER).ravel()
        )
        state.items = _sample_index(state.items)
        size = len(state.items)
        ranks = np.empty(size, np.int32)
        ranks[state.items] = state.ranks
        step = len(DIFFERENCE_COVER)
        while len(tied := state.tied):
            items = state.items[tied]
            next_ranks = (
                ranks[np.minimum(items + step, size - 1)].astype(np.int64) + size
            )
            state.refine(np.where(items + step < size, next_ranks, size - 1 - items))
            ranks[state.items[tied]] = state.ranks[tied]
            step *= 2
        return ranks

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffix pairs whose first ``PERIOD`` bytes match, returning -1, 0 or 1."""
        shifts = _COVER_SHIFTS[left % PERIOD, right % PERIOD]
        ranks = self._sample_ranks
        return np.sign(
            ranks[_sample_index(left + shifts)] - ranks[_sample_index(right + shifts)]
        )

    def _sort(self, starts: np.ndarray) -> np.ndarray:
        """Sort by the first period, then quicksort all groups of ties at once."""
        state = self._by_first_period(starts)
        while len(state.tied):
            items = state.items[state.tied]
            bounds = find_run_bounds(state.ranks[state.tied])
            pivots = items[self._random.integers(bounds[:-1], bounds[1:])]
            state.refine(
                self._compare_tied(items, np.repeat(pivots, np.diff(bounds))) + 1
            )
        return state.items

    def _count_smaller(self, starts: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        """Count the sorted splitters that precede each suffix, using binary search."""
        splitter_keys, keys = (
            self._octets[pos].astype(np.uint64) for pos in (splitters, starts)
        )
        low = np.searchsorted(splitter_keys, keys, "left")
        high = np.searchsorted(splitter_keys, keys, "right")
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            suffix, splitter = starts[active], splitters[mid]
            is_greater = self._compare_tied(suffix, splitter) > 0
            for offset in reversed(range(8, PERIOD, 8)):
                suffix_bytes = self._octets[suffix + offset]
                splitter_bytes = self._octets[splitter + offset]
                is_greater = np.where(
                    suffix_bytes == splitter_bytes,
                    is_greater,
                    suffix_bytes > splitter_bytes,
                )
            low[active[is_greater]], high[active[~is_greater]] = (
                mid[is_greater] + 1,
                mid[~is_greater],
            )
        return low.astype(np.min_scalar_type(len(splitters)))


def _sample_index(positions: np.ndarray) -> np.ndarray:
    periods, remainders = np.divmod(positions, PERIOD)
    return periods * len(DIFFERENCE_COVER) + _COVER_INDEX[remainders]


def mark_repeated_starts(
    text: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask over ``text`` of the ``starts`` whose next ``length`` bytes match another's.

    Such suffixes are adjacent in the suffix array, so only neighbours need to be compared.
    """
    sorter = SuffixSorter(text)
    is_repeated = np.zeros(len(text), dtype=bool)
    suffixes = starts[:0]
    for bucket in sorter.buckets(starts):
        suffixes = np.concatenate([suffixes[-1:], bucket])
        matches = sorter.share_prefix(suffixes[:-1], suffixes[1:], length)
        is_repeated[suffixes[matches]] = is_repeated[suffixes[matches + 1]] = True
    return is_repeated
