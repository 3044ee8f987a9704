"""Bit-sliced Hamming comparison of 64-bit fingerprints.

Fingerprints are transposed into bit planes in blocks of 64: word ``b`` of a block holds bit ``b``
of each fingerprint. One XOR then compares a query bit with the whole block, and the 64 distances
are accumulated in vertical counters that bitwise adders update in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from hailscope.llm.batches import slice_by_size, ranges

_LANES = 64
_LOW_LANE_MASKS = np.array([(1 << n) - 1 for n in range(_LANES + 1)], np.uint64)

# Interval, in bit planes, for pruning blocks whose distances all exceed the radius.
_PLANES_PER_CHECK = 8

# Approximate number of (query, block) pairs held in memory at once.
_COMPARISONS_PER_BATCH = 2**14


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs ``i < j < ends[i]`` within Hamming distance ``radius``, in batches."""
    planes = _to_bit_planes(fingerprints)
    queries = np.flatnonzero(np.arange(1, len(ends) + 1) < ends)
    first_blocks = (queries + 1) // _LANES
    block_counts = (ends[queries] - 1) // _LANES + 1 - first_blocks
    for batch in slice_by_size(block_counts, _COMPARISONS_PER_BATCH):
        query = queries[batch].repeat(block_counts[batch])
        block = ranges(first_blocks[batch], block_counts[batch])
        low, high = (
            np.clip(idx - block * _LANES, 0, _LANES) for idx in (query + 1, ends[query])
        )
        lane_masks = _LOW_LANE_MASKS[high] & ~_LOW_LANE_MASKS[low]
        indices, match_masks = _filter_within_radius(
            fingerprints[query], planes, block, lane_masks, radius
        )
        row, lane = _bits(match_masks).nonzero()
        yield query[indices][row], block[indices][row] * _LANES + lane


def _filter_within_radius(
    queries: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of unpruned comparisons and masks of their lanes within ``radius``."""
    counter_bits = max(radius.bit_length(), 1)
    # Bias the counters so that they overflow when the distance exceeds the radius.
    bias = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(len(lane_masks), _LOW_LANE_MASKS[_LANES * (bias >> i & 1)])
        for i in range(counter_bits)
    ]
    indices = np.arange(len(lane_masks))
    for bit in range(0, 64, 2):
        a, b = (planes[idx][blocks] ^ -((queries >> idx) & 1) for idx in (bit, bit + 1))
        half_sum = a ^ b
        carry, counters[0] = (a & b) | (half_sum & counters[0]), half_sum ^ counters[0]
        for i in range(1, counter_bits):
            carry, counters[i] = carry & counters[i], carry ^ counters[i]
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PLANES_PER_CHECK == 0:
            active = lane_masks.nonzero()[0]
            indices, queries, blocks, lane_masks, *counters = (
                values[active]
                for values in (indices, queries, blocks, lane_masks, *counters)
            )
    return indices, lane_masks


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose so bit ``lane`` of ``planes[b][k]`` is bit ``b`` of fingerprint ``64 * k + lane``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    return np.packbits(_bits(padded).T.copy(), axis=1, bitorder="little").view("<u8")


def _bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )
