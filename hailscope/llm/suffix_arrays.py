"""Non-recursive suffix array construction by Lyndon grouping (Baier, 2016).

The first phase groups suffixes by their longest Lyndon prefix. Suffixes are initially grouped by
first byte, and the groups are processed in descending order. The current group is final, and its
prefix is appended to that of each member's previous smaller suffix, which moves up into a new group.
The second phase processes the groups in ascending order. Members of a group differ only after their
common prefix, which is followed by a smaller suffix whose rank is already known.

Groups within a text depend on each other, so the sort is vectorized across texts: each array
operation processes the next group of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from hailscope.llm.batches import ranges, find_runs


def build_suffix_arrays(data: bytes, bounds: np.ndarray) -> np.ndarray:
    """Return the suffix array of each ``data[bounds[i]:bounds[i + 1]]`` as offsets in ``data``."""
    # Insert a sentinel that sorts below every byte before each text and after the last one.
    symbols = np.insert(np.frombuffer(data, np.uint8).astype(np.int16) + 1, bounds, 0)
    sentinels = bounds + np.arange(len(bounds))
    steps = list(_Grouping(symbols, sentinels).descend())

    rank = np.zeros(len(symbols), np.int64)
    rank[sentinels[1:]] = sentinels[:-1]
    while steps:
        members, slots, tiers, followers = steps.pop()
        rank[members[(tiers << 32 | rank[followers]).argsort()]] = slots

    positions = np.empty(len(symbols), np.int64)
    positions[np.delete(rank, sentinels)] = np.arange(len(data))
    return np.delete(positions, sentinels)


class _FinalGroups(NamedTuple):
    """One finalized group per text. ``members`` are sorted into ``slots`` by tier, then follower.

    A member's prefix may repeat consecutively. Each repetition increments its tier, and its
    follower is the suffix that starts after the last repetition.
    """

    members: np.ndarray
    slots: np.ndarray
    tiers: np.ndarray
    followers: np.ndarray


class _Grouping:
    """Assignment of suffixes to slots. A group is a slot range identified by its lowest slot."""

    def __init__(self, symbols: np.ndarray, sentinels: np.ndarray) -> None:
        positions = np.arange(len(symbols))
        keys = np.sort(((symbols == 0).cumsum() * 257 + symbols) << 32 | positions)
        starts, sizes = find_runs(keys >> 32)
        self._sentinels = sentinels
        self._suffix_in = keys & 0xFFFFFFFF
        self._slot_of, self._group_of, self._size_of = np.zeros(
            (3, len(symbols)), np.int64
        )
        self._slot_of[self._suffix_in] = positions
        self._group_of[self._suffix_in] = starts.repeat(sizes)
        self._size_of[starts] = sizes
        self._previous = positions - 1
        self._prefix_end = positions + 1

    def descend(self) -> Iterator[_FinalGroups]:
        """Finalize and yield the groups in descending order."""
        lower_bounds = self._sentinels[:-1] + 1
        upper_bounds = self._sentinels[1:]
        while (is_active := upper_bounds > lower_bounds).any():
            lower_bounds = lower_bounds[is_active]
            upper_bounds = upper_bounds[is_active]
            groups = self._group_of[self._suffix_in[upper_bounds - 1]]
            sizes = upper_bounds - groups
            upper_bounds = groups
            slots = ranges(groups, sizes)
            members = self._suffix_in[slots]
            members.sort()

            # Members with adjacent prefixes form a run and share their previous smaller suffix.
            ends = self._prefix_end[members]
            run_starts, lengths = find_runs(ends - (ends - members).cumsum())
            run_ends = run_starts + lengths - 1
            prev_smaller = self._previous[members[run_starts]]
            followers = ends[run_ends]
            repeats = run_ends.repeat(lengths) - np.arange(len(members))
            yield _FinalGroups(
                members,
                slots,
                groups.repeat(sizes) + repeats,
                followers.repeat(lengths),
            )

            self._prefix_end[prev_smaller], self._previous[followers] = (
                followers,
                prev_smaller,
            )
            self._promote(prev_smaller, lengths)

    def _promote(self, suffixes: np.ndarray, append_counts: np.ndarray) -> None:
        """Move suffixes to the top of their groups and regroup them by appended prefix count."""
        groups = self._group_of[suffixes]
        non_singletons = (self._size_of[groups] > 1).nonzero()[0]
        if not non_singletons.size:
            return
        keys = (groups << 32 | append_counts)[non_singletons]
        order = keys.argsort()
        suffixes = suffixes[non_singletons[order]]
        keys = keys[order]

        run_starts, counts = find_runs(keys >> 32)
        groups = keys[run_starts] >> 32
        remaining_sizes = self._size_of[groups] - counts
        self._size_of[groups] = remaining_sizes
        targets = ranges(groups + remaining_sizes, counts)

        sources = self._slot_of[suffixes]
        self._slot_of[suffixes] = -1
        target_suffixes = self._suffix_in[targets]
        displaced = target_suffixes[self._slot_of[target_suffixes] >= 0]
        free_slots = sources[sources < (groups + remaining_sizes).repeat(counts)]
        self._suffix_in[free_slots], self._slot_of[displaced] = displaced, free_slots
        self._suffix_in[targets], self._slot_of[suffixes] = suffixes, targets

        run_starts, counts = find_runs(keys)
        self._size_of[targets[run_starts]] = counts
        self._group_of[suffixes] = targets[run_starts].repeat(counts)
