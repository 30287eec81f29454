"""Best-fit-decreasing bin packing over a histogram of sizes."""

from collections.abc import Sequence
from typing import NamedTuple

# Relative tolerance of the binary search for the minimum capacity.
_CAPACITY_PRECISION = 1e-4


class Placement(NamedTuple):
    """An assignment of the items of one ``size``, indexed ``first`` through ``last``, to ``bin``."""

    size: int
    first: int
    last: int
    bin: int


class _Tree(NamedTuple):
    """An AVL tree of open bins, keyed by ``(free_space, bin)``."""

    low: "_Tree | None"
    key: tuple[int, int]
    high: "_Tree | None"
    height: int


def best_fit_decreasing(
    histogram: Sequence[tuple[int, int]], capacity: int
) -> list[Placement]:
    """Assign items, given as ``(size, count)`` with positive sizes, to their best-fitting bins, largest first.

    Ties go to the lowest bin index. An item that fits no bin opens a new one and may exceed its capacity. A bin
    remains the best fit for items of the same size until it is full, so those are assigned in one step.
    """
    tree, num_bins, placements = None, 0, []
    for size, count in sorted(histogram, reverse=True):
        num_placed = 0
        while num_placed < count:
            tree, best_fit = _pop_ceiling(tree, size)
            free_space, bin_id = best_fit or (capacity, num_bins)
            num_items = min(count - num_placed, max(free_space // size, 1))
            placements.append(
                Placement(size, num_placed, num_placed + num_items - 1, bin_id)
            )
            if free_space > num_items * size:
                tree = _insert(tree, (free_space - num_items * size, bin_id))
            num_placed = num_placed + num_items
            num_bins = max(num_bins, bin_id + 1)
    return placements


def find_min_capacity(histogram: Sequence[tuple[int, int]], max_bins: int) -> int:
    """Binary search for the approximate minimum capacity at which ``best_fit_decreasing`` uses at most ``max_bins``.

    This balances the load across bins (Coffman, Garey and Johnson, 1978). An item larger than the average
    load gets its own bin, and the other items share the remaining bins.
    """

    def is_feasible(capacity: int) -> bool:
        return all(
            placement.bin < max_bins
            for placement in best_fit_decreasing(histogram, capacity)
        )

    load = sum(size * count for size, count in histogram)
    shared_bins = max_bins
    for size, count in sorted(histogram, reverse=True):
        if size * shared_bins <= load:
            break
        load = load - size * count
        shared_bins = shared_bins - count

    upper = max(-(-load // max(shared_bins, 1)), 1)
    lower = upper - 1
    tolerance = max(int(upper * _CAPACITY_PRECISION), 1)
    step = tolerance
    while not is_feasible(upper):
        lower, upper, step = upper, upper + step, 2 * step
    while upper - lower > tolerance:
        mid = (lower + upper) // 2
        lower, upper = (lower, mid) if is_feasible(mid) else (mid, upper)
    return upper


def _insert(tree: _Tree | None, key: tuple[int, int]) -> _Tree:
    if tree is None:
        return _make_node(None, key, None)
    if key < tree.key:
        return _rebalance(_insert(tree.low, key), tree.key, tree.high)
    return _rebalance(tree.low, tree.key, _insert(tree.high, key))


def _pop_ceiling(
    tree: _Tree | None, min_space: int
) -> tuple[_Tree | None, tuple[int, int] | None]:
    """Remove the smallest key with at least ``min_space`` free. Return the new tree and that key (None if absent)."""
    if tree is None:
        return None, None
    if tree.key[0] < min_space:
        high, found = _pop_ceiling(tree.high, min_space)
        return _rebalance(tree.low, tree.key, high), found
    low, found = _pop_ceiling(tree.low, min_space)
    if found:
        return _rebalance(low, tree.key, tree.high), found
    high, successor = _pop_ceiling(tree.high, min_space)
    return _rebalance(low, successor, high) if successor else low, tree.key


def _rebalance(low: _Tree | None, key: tuple[int, int], high: _Tree | None) -> _Tree:
    if _height(low) > _height(high) + 1:
        if _height(low.low) >= _height(low.high):
            return _make_node(low.low, low.key, _make_node(low.high, key, high))
        return _make_node(
            _make_node(low.low, low.key, low.high.low),
            low.high.key,
            _make_node(low.high.high, key, high),
        )
    if _height(high) > _height(low) + 1:
        if _height(high.high) >= _height(high.low):
            return _make_node(_make_node(low, key, high.low), high.key, high.high)
        return _make_node(
            _make_node(low, key, high.low.low),
            high.low.key,
            _make_node(high.low.high, high.key, high.high),
        )
    return _make_node(low, key, high)


def _make_node(low: _Tree | None, key: tuple[int, int], high: _Tree | None) -> _Tree:
    return _Tree(low, key, high, max(_height(low), _height(high)) + 1)


def _height(tree: _Tree | None) -> int:
    return tree.height if tree else 0
