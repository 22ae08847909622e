"""Karmarkar-Karp differencing: sizes into windows with near-equal sums."""

from __future__ import annotations

import heapq


def spread(sizes: list[int], windows: int) -> list[list[int]]:
    """Indices of ``sizes`` in ``windows`` lists with near-equal sums.

    Every size starts as a partial partition of its own.  The two partial
    partitions with the largest imbalance are merged, the fullest window of
    one with the emptiest of the other, until one partition is left.  Only
    windows that hold something are stored.
    """
    def entry(bins: list) -> tuple:
        low = bins[-1][0] if len(bins) == windows else 0
        return low - bins[0][0], next(number), bins

    number = iter(range(2 * len(sizes) + 1))
    heap = [entry([(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        one, two = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        alone = max(0, windows - len(two))
        merged = one[:alone] + two[:max(0, windows - len(one))]
        merged += [(a[0] + b[0], a[1] + b[1]) for a, b in
                   zip(one[alone:], reversed(two[max(0, windows - len(one)):]))]
        merged.sort(key=lambda b: -b[0])
        heapq.heappush(heap, entry(merged))
    return [items for _, items in heap[0][2]] if heap else []


def pack(sizes: list[int], capacity: int) -> list[list[int]]:
    """As few near-equal windows as differencing finds within ``capacity``:
    the count starts at the least possible and rises while a window is over."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        found = spread(sizes, windows)
        if all(sum(sizes[i] for i in items) <= capacity for items in found):
            return found
        windows += 1
