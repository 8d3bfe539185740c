"""Best-fit-decreasing bin packing over a histogram of ``(size, item count)`` pairs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment of a number of equal-sized items to one bin."""

    size: int
    items: int
    bin: int


def best_fit_decreasing(
    histogram: Iterable[Sequence[int]], capacity: int
) -> Iterator[Placement]:
    """Assign each item to the bin with the least free space that fits it, opening a new bin if none does.

    The histogram must be sorted by size, descending. The best-fit bin stays the best fit until the size no longer
    fits, so equal-sized items are placed in bulk. An item larger than ``capacity`` gets its own bin. Ties are broken
    by the lowest bin ID.
    """
    open_bins: _AvlNode | None = None
    num_bins = 0
    for entry in histogram:
        size, remaining = map(int, entry)
        while remaining:
            best_bin, open_bins = _pop_ceiling(open_bins, (size, 0))
            free_space, bin_id = best_bin or (max(capacity, size), num_bins)
            num_bins = max(num_bins, bin_id + 1)
            num_items = min(remaining, free_space // size)
            yield Placement(size, num_items, bin_id)
            remaining -= num_items
            if free_space > num_items * size:
                open_bins = _insert(open_bins, (free_space - num_items * size, bin_id))


def find_min_capacity(
    histogram: Sequence[Sequence[int]], num_bins: int, tolerance: float = 1e-5
) -> int:
    """Binary search for the minimum capacity that fits all items in ``num_bins`` bins, within relative ``tolerance``.

    Items larger than the average bin load are excluded from the lower bound, since each fills a bin regardless of
    the capacity.
    """
    total_size = sum(int(size) * int(count) for size, count in histogram)
    shared_bins = num_bins
    for size, count in histogram:
        if size * shared_bins <= total_size:
            break
        total_size = total_size - int(size * count)
        shared_bins = shared_bins - int(count)

    def is_feasible(capacity: int) -> bool:
        return all(
            placement.bin < num_bins
            for placement in best_fit_decreasing(histogram, capacity)
        )

    lower_bound = max(-(-total_size // shared_bins) - 1, 0)
    step = precision = max(int(lower_bound * tolerance), 1)
    while not is_feasible(lower_bound + step):
        lower_bound, step = lower_bound + step, 2 * step
    while step > precision:
        step //= 2
        if not is_feasible(lower_bound + step):
            lower_bound += step
    return lower_bound + step


class _AvlNode(NamedTuple):
    """A node in the AVL tree of open bins, keyed by ``(free space, bin ID)``."""

    lower: _AvlNode | None
    key: tuple[int, int]
    higher: _AvlNode | None
    height: int


def _insert(tree: _AvlNode | None, key: tuple[int, int]) -> _AvlNode:
    if tree is None:
        return _AvlNode(None, key, None, 1)
    if key < tree.key:
        return _rebalance(_insert(tree.lower, key), tree.key, tree.higher)
    return _rebalance(tree.lower, tree.key, _insert(tree.higher, key))


def _pop_ceiling(
    tree: _AvlNode | None, min_key: tuple[int, int]
) -> tuple[tuple[int, int] | None, _AvlNode | None]:
    """Return the smallest key ``>= min_key`` (or ``None``) and the tree with that key removed."""
    if tree is None:
        return None, None
    if tree.key < min_key:
        found, higher = _pop_ceiling(tree.higher, min_key)
        return found, _rebalance(tree.lower, tree.key, higher) if found else tree
    found, lower = _pop_ceiling(tree.lower, min_key)
    if found:
        return found, _rebalance(lower, tree.key, tree.higher)
    successor, higher = _pop_ceiling(tree.higher, min_key)
    return tree.key, _rebalance(lower, successor, higher) if successor else lower


def _rebalance(
    lower: _AvlNode | None, key: tuple[int, int], higher: _AvlNode | None
) -> _AvlNode:
    """Join two subtrees whose heights differ by at most two, rotating if needed to restore the AVL invariant."""
    if _height(lower) > _height(higher) + 1:
        outer, pivot, inner, _ = lower
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot, _make_node(inner, key, higher))
        return _make_node(
            _make_node(outer, pivot, inner.lower),
            inner.key,
            _make_node(inner.higher, key, higher),
        )
    if _height(higher) > _height(lower) + 1:
        inner, pivot, outer, _ = higher
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(lower, key, inner), pivot, outer)
        return _make_node(
            _make_node(lower, key, inner.lower),
            inner.key,
            _make_node(inner.higher, pivot, outer),
        )
    return _make_node(lower, key, higher)


def _make_node(
    lower: _AvlNode | None, key: tuple[int, int], higher: _AvlNode | None
) -> _AvlNode:
    return _AvlNode(lower, key, higher, max(_height(lower), _height(higher)) + 1)


def _height(tree: _AvlNode | None) -> int:
    return tree.height if tree else 0
