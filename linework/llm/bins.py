"""Open bins, searched for the one with the least sufficient free space."""

from __future__ import annotations

from collections import Counter, defaultdict


class OpenBins:
    """A binary tree over the bits of the free space.

    All leaves have the same depth, so the tree is always balanced.  Node 1 is the
    root, nodes 2n and 2n+1 are the children of node n, and each node counts the
    bins below it.
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._bins_below: Counter[int] = Counter()
        self._bins = defaultdict(list)

    def _count(self, free: int, change: int) -> None:
        node = self._first_leaf + free
        while node:
            self._bins_below[node] += change
            node >>= 1

    def add(self, name: int, free: int) -> None:
        self._bins[free].append(name)
        self._count(free, 1)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least free space that holds ``size``, and that space."""
        node = self._first_leaf + size
        if node >= 2 * self._first_leaf:
            return None
        if not self._bins_below[node]:
            while node > 1 and (node & 1 or not self._bins_below[node + 1]):
                node >>= 1
            if node == 1:
                return None
            node += 1  # the nearest subtree with more space
        while node < self._first_leaf:
            node = 2 * node if self._bins_below[2 * node] else 2 * node + 1
        free = node - self._first_leaf
        self._count(free, -1)
        return self._bins[free].pop(), free
