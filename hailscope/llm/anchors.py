"""Split texts into passages such that equal byte strings always get the same key."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from hailscope.llm.batches import ranges, find_runs

# Maximum windows per passage. Only periodic text keeps the same anchor for longer.
MAX_WINDOWS = 256

_POSITION_BITS = 24
_BLOCK_SIZE = 2**15


class Passages(NamedTuple):
    """Runs of ``windows`` consecutive windows from ``start`` in ``text`` with the same ``anchor``.

    Only a ``periodic`` passage can repeat its anchor and therefore contain duplicate windows.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def split_into_passages(
    data: bytes, offsets: np.ndarray, length: int, anchor_bytes: int
) -> Passages:
    """Group all ``length``-byte windows of the texts delimited by ``offsets`` into passages.

    A window's anchor is its minimizer: the smallest hash of any ``anchor_bytes`` consecutive bytes.
    It depends only on the window's content, but is shared by many adjacent windows.
    """
    candidates, hashes = _find_anchor_changes(
        np.frombuffer(data, np.uint8), length, anchor_bytes
    )
    run_starts, run_lengths = find_runs(hashes)
    change_points = candidates[run_starts]
    anchors = hashes[run_starts].view(np.int64)
    limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([change_points, offsets, limits]))
    starts = boundaries[:-1]
    counts = np.diff(boundaries)
    starts = starts[counts > 0]
    counts = counts[counts > 0]
    text_idx = np.searchsorted(offsets, starts, side="right") - 1

    num_splits = np.where(starts < limits[text_idx], -(-counts // MAX_WINDOWS), 0)
    split_offsets = ranges(np.zeros_like(num_splits), num_splits) * MAX_WINDOWS
    starts = starts.repeat(num_splits) + split_offsets
    text_idx = text_idx.repeat(num_splits)
    run_idx = np.searchsorted(change_points, starts, side="right") - 1
    return Passages(
        text=text_idx,
        start=starts - offsets[text_idx],
        windows=np.minimum(counts.repeat(num_splits) - split_offsets, MAX_WINDOWS),
        anchor=anchors[run_idx],
        periodic=run_lengths[run_idx] > 1,
    )


def _find_anchor_changes(
    data: np.ndarray, length: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and anchors of the windows where the anchor position may change."""
    positions = np.arange(_BLOCK_SIZE + length, dtype=np.uint64)
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    results = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
    for start in range(0, len(data) - length + 1, _BLOCK_SIZE):
        block = data[start : start + _BLOCK_SIZE + length - 1].astype(np.uint64)
        hashes = _sliding_reduce(block, anchor_bytes, _combine_hashes) * np.uint64(
            0xD6E8FEB86659FD93
        )
        packed = hashes & ~position_mask | positions[: len(hashes)]
        minimizers = _sliding_reduce(
            packed, length - anchor_bytes + 1, lambda a, b, _: np.minimum(a, b)
        )
        run_starts, _ = find_runs(minimizers)
        results.append(
            (start + run_starts, hashes[minimizers[run_starts] & position_mask])
        )
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the combined span at each step."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:], span)
        span = span + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, span: int) -> np.ndarray:
    return left * np.uint64(pow(0x9E3779B97F4A7C15, span, 2**64)) + right
