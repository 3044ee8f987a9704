"""Wu-Manber multi-pattern phrase search, using words as symbols."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np

from hailscope.llm.batches import ranges, mix64
from hailscope.llm.words import Words

# The scan is vectorized across many cursors, each covering a segment of this many words.
_SEGMENT_LENGTH = 128


class WuManber:
    """Matcher for distinct ``phrases`` of ``length`` normalized words joined by single spaces.

    The shift table gives how far a cursor can skip, based on the block of words ending at the
    cursor. When the shift is zero, the block's hash selects a bucket of phrases, sorted by the hash
    of the remaining words, and the candidates found there are verified against the text.
    """

    def __init__(self, phrases: Sequence[bytes], length: int) -> None:
        self._length = length
        self._block = 2 if length > 3 else 1
        self._table_bits = min(max((64 * len(phrases)).bit_length(), 16), 24)
        symbols = Words(phrases).hashes().reshape(len(phrases), length).T

        max_shift = min(length - self._block + 1, 255)
        self._shifts = np.full(1 << self._table_bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            end = length - shift
            self._shifts[self._slots(symbols[end - self._block : end])] = shift

        keys = self._keys(symbols)
        order = np.argsort(keys)
        self._buckets = keys[order]
        self._phrases = [phrases[i] for i in order]

    def occurrences(self, words: Words) -> Iterator[tuple[int, range, bytes]]:
        """Yield the text index, word positions within that text, and phrase of every match."""
        starts = self._stops(words) - (self._length - 1)
        starts = starts[
            words.text_of(starts) == words.text_of(starts + self._length - 1)
        ]
        keys = self._keys([words.hashes(starts + i) for i in range(self._length)])
        lower_bounds = np.searchsorted(self._buckets, keys)
        counts = np.searchsorted(self._buckets, keys, side="right") - lower_bounds
        starts = starts.repeat(counts)
        text_ids = words.text_of(starts)
        candidates = np.column_stack(
            [
                starts,
                text_ids,
                starts - words.first[text_ids],
                ranges(lower_bounds, counts),
            ]
        )
        for start, text_id, position, phrase_id in candidates.tolist():
            if words.phrase(start, self._length) == self._phrases[phrase_id]:
                yield text_id, range(position, position + self._length), self._phrases[
                    phrase_id
                ]

    def _stops(self, words: Words) -> np.ndarray:
        """Return the word indices where a phrase may end. Skipped words are never hashed."""
        cursors = np.arange(self._length - 1, len(words), _SEGMENT_LENGTH)
        limits = np.minimum(cursors + _SEGMENT_LENGTH, len(words))
        candidate_ends = [cursors[:0]]
        while cursors.size:
            block = (words.hashes(cursors + i) for i in range(1 - self._block, 1))
            shifts = self._shifts[self._slots(block)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors, limits = cursors[is_active], limits[is_active]
        return np.concatenate(candidate_ends)

    def _slots(self, block: Iterable[np.ndarray]) -> np.ndarray:
        return _combine_hashes(block) >> (64 - self._table_bits)

    def _keys(self, symbols: Sequence[np.ndarray]) -> np.ndarray:
        bucket = self._slots(symbols[-self._block :]) << (64 - self._table_bits)
        return bucket | (_combine_hashes(symbols) >> self._table_bits)


def _combine_hashes(symbols: Iterable[np.ndarray]) -> np.ndarray:
    return reduce(lambda acc, symbol: mix64(acc) + symbol, symbols)
