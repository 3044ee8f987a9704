"""Best-fit-decreasing bin packing of a size histogram."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

# (size, item count) pairs, sorted by size in descending order.
Histogram = Sequence[tuple[int, int]]

# (remaining capacity, bin id)
_Key = tuple[int, int]


class Run(NamedTuple):
    """Assignment of items ``first`` through ``last``, indexed by decreasing size, to ``bin``."""

    first: int
    last: int
    bin: int


def best_fit_decreasing(histogram: Histogram, capacity: int) -> list[Run]:
    """Assign each item, largest first, to the bin with the least free space that still fits it.

    Ties go to the lowest bin id, and an oversized item gets its own bin. The chosen bin remains the
    best fit for further items of the same size, so equal-sized items are placed in one step.
    """
    runs: list[Run] = []
    open_bins, num_bins, num_placed = None, 0, 0
    for size, count in histogram:
        while count:
            best_fit, open_bins = _pop_at_least(open_bins, (size, 0))
            free_space, bin_id = best_fit or (max(capacity, size), num_bins)
            num_bins += best_fit is None
            num_to_place = min(count, free_space // size) if size else count
            open_bins = _insert(open_bins, (free_space - num_to_place * size, bin_id))
            first = runs.pop().first if runs and runs[-1].bin == bin_id else num_placed
            num_placed = num_placed + num_to_place
            count = count - num_to_place
            runs.append(Run(first, num_placed - 1, bin_id))
    return runs


def find_tight_capacity(histogram: Histogram, num_bins: int) -> int:
    """Find a capacity at which the items just fit in ``num_bins`` bins, balancing their load."""

    def fits(capacity: int) -> bool:
        return all(
            run.bin < num_bins for run in best_fit_decreasing(histogram, capacity)
        )

    low = _mean_bin_load(histogram, num_bins) - 1
    step = 1
    while not fits(low + step):
        low, step = low + step, 4 * step
    high = low + step
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (low, mid) if fits(mid) else (mid, high)
    return high


def _mean_bin_load(histogram: Histogram, num_bins: int) -> int:
    """Return the mean load of the bins left after each item above that mean gets its own bin."""
    total = sum(size * count for size, count in histogram)
    for size, count in histogram:
        if size * num_bins <= total:
            break
        total = total - size * count
        num_bins = num_bins - count
    return max(1, -(-total // num_bins))


class _Node(NamedTuple):
    """A node of the AVL tree that orders the open bins by their remaining capacity."""

    key: _Key
    left: _Node | None
    right: _Node | None
    height: int


def _insert(tree: _Node | None, key: _Key) -> _Node:
    if tree is None:
        return _make_node(key, None, None)
    if key < tree.key:
        return _rebalance(tree.key, _insert(tree.left, key), tree.right)
    return _rebalance(tree.key, tree.left, _insert(tree.right, key))


def _pop_at_least(
    tree: _Node | None, min_key: _Key
) -> tuple[_Key | None, _Node | None]:
    """Return the smallest key >= ``min_key``, or None, and the tree with that key removed."""
    if tree is None:
        return None, None
    if tree.key < min_key:
        found, right = _pop_at_least(tree.right, min_key)
        return found, _rebalance(tree.key, tree.left, right) if found else tree
    found, left = _pop_at_least(tree.left, min_key)
    if found:
        return found, _rebalance(tree.key, left, tree.right)
    successor, right = _pop_at_least(tree.right, min_key)
    return tree.key, _rebalance(successor, left, right) if successor else left


def _rebalance(key: _Key, left: _Node | None, right: _Node | None) -> _Node:
    if _height(left) > _height(right) + 1:
        if _height(left.left) < _height(left.right):
            pivot = left.right
            left = _make_node(
                pivot.key, _make_node(left.key, left.left, pivot.left), pivot.right
            )
        return _make_node(left.key, left.left, _make_node(key, left.right, right))
    if _height(right) > _height(left) + 1:
        if _height(right.right) < _height(right.left):
            pivot = right.left
            right = _make_node(
                pivot.key, pivot.left, _make_node(right.key, pivot.right, right.right)
            )
        return _make_node(right.key, _make_node(key, left, right.left), right.right)
    return _make_node(key, left, right)


def _make_node(key: _Key, left: _Node | None, right: _Node | None) -> _Node:
    return _Node(key, left, right, 1 + max(_height(left), _height(right)))


def _height(tree: _Node | None) -> int:
    return tree.height if tree else 0
