"""Set-similarity join over a prefix tree of ordered sets.

Sets are sequences of numbers in one global order. In the tree, sets with equal
beginnings share a path. A probe goes down level by level, counts its overlap
with each path once for all sets below, and leaves a subtree as soon as the
elements it lacks there are too many for any set of the lengths below.
"""

from __future__ import annotations

import numpy as np


def common_starts(sets: list[np.ndarray]) -> list[int]:
    """For each set, how many first elements it shares with the one before."""
    shared = [0]
    for a, b in zip(sets[:-1], sets[1:], strict=True):
        n = min(len(a), len(b))
        differ = a[:n] != b[:n]
        first = int(differ.argmax()) if n else 0
        shared.append(first if n and differ[first] else n)
    return shared


class PrefixTree:
    """Tree over sets of element numbers below ``universe``; each set is a leaf."""

    def __init__(self, sets: list[np.ndarray], universe: int) -> None:
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">i8").tobytes())
        ordered = [sets[i] for i in order]
        self.universe = universe
        # An edge: (depth where it begins, depth where it ends, a set below it, its parent edge).
        edges: list[list[int]] = []
        path: list[int] = []
        self.leaf_of = np.full(len(sets), -1)
        for place, shared in enumerate(common_starts(ordered)):
            while path and edges[path[-1]][0] >= shared:
                path.pop()
            if path and edges[path[-1]][1] > shared:  # the path splits within this edge
                low = path.pop()
                begin, _, below, above = edges[low]
                edges.append([begin, shared, below, above])
                edges[low][0], edges[low][3] = shared, len(edges) - 1
                path.append(len(edges) - 1)
            edges.append([shared, len(ordered[place]), place, path[-1] if path else -1])
            path.append(len(edges) - 1)
            self.leaf_of[order[place]] = len(edges) - 1
        table = np.array(edges, dtype=np.int64).reshape(-1, 4)
        self.parents, self.ends = table[:, 3], table[:, 1]
        sizes = table[:, 1] - table[:, 0]
        self.elements = np.concatenate([ordered[s][a:b] for a, b, s, _ in edges]) if edges else np.zeros(0, np.int64)
        self.firsts = np.cumsum(sizes) - sizes
        self.sizes = sizes
        self.set_at = np.full(len(edges), -1)
        self.set_at[self.leaf_of] = np.arange(len(sets))
        lengths = np.array([len(x) for x in sets])
        self.shortest = np.full(len(edges), np.iinfo(np.int64).max)
        self.longest = np.zeros(len(edges), dtype=np.int64)
        self.shortest[self.leaf_of] = self.longest[self.leaf_of] = lengths
        pending = self.parents.copy()
        while (pending >= 0).any():
            at = np.flatnonzero(pending >= 0)
            np.minimum.at(self.shortest, pending[at], self.shortest[at])
            np.maximum.at(self.longest, pending[at], self.longest[at])
            pending[at] = self.parents[pending[at]]
        self.waiting = np.zeros(len(edges), dtype=np.int64)  # sets below that no search has taken yet
        self.above = self.parents.tolist()
        for edge in self.leaf_of.tolist():
            self._count(edge, 1)
        self.children = np.argsort(self.parents, kind="stable")
        self.child_bounds = np.searchsorted(self.parents[self.children], np.arange(-1, len(edges) + 1))

    def _count(self, edge: int, step: int) -> None:
        while edge >= 0:
            self.waiting[edge] += step
            edge = self.above[edge]

    def take(self, number: int) -> None:
        """Leave this set out of later searches."""
        self._count(int(self.leaf_of[number]), -1)

    def matches(self, probe: np.ndarray, part: int, whole: int) -> np.ndarray:
        """Sets not taken yet whose intersection with the probe is at least ``part``/``whole`` of the union."""
        marked = np.zeros(self.universe, dtype=bool)
        marked[probe] = True
        size = len(probe)
        edges = self.children[: self.child_bounds[1]]
        overlaps = np.zeros(len(edges), dtype=np.int64)
        found = []
        while len(edges):
            possible = (whole * self.longest[edges] >= part * size) & (part * self.shortest[edges] <= whole * size)
            possible &= self.waiting[edges] > 0
            edges, overlaps = edges[possible], overlaps[possible]
            sizes = self.sizes[edges]
            ends = np.cumsum(sizes)
            at = np.repeat(self.firsts[edges] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
            total = np.concatenate([[0], np.cumsum(marked[self.elements[at]])])
            overlaps = overlaps + total[ends] - total[ends - sizes]
            lacking = self.ends[edges] - overlaps
            possible = lacking * (part + whole) <= whole * self.longest[edges] - part * size
            edges, overlaps = edges[possible], overlaps[possible]
            own = self.set_at[edges]
            leaf = own >= 0
            union = size + self.ends[edges] - overlaps
            found.append(own[leaf & (whole * overlaps >= part * union)])
            counts = self.child_bounds[edges + 2] - self.child_bounds[edges + 1]
            firsts = self.child_bounds[edges + 1]
            steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            edges, overlaps = self.children[np.repeat(firsts, counts) + steps], np.repeat(overlaps, counts)
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def spanning_links(sets: list[np.ndarray], part: int, whole: int) -> list[tuple[int, int]]:
    """Enough of the similar pairs (as places in ``sets``) to connect all that are connected."""
    bounds = np.cumsum([0, *map(len, sets)])
    numbers, flat = np.unique(np.concatenate(sets), return_inverse=True)
    local = [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    tree = PrefixTree(local, len(numbers))
    left, links = set(range(len(sets))), []
    while left:
        reached = [left.pop()]
        tree.take(reached[0])
        while reached and left:  # what is linked leaves the tree, so connected sets aren't compared again
            own = reached.pop()
            for other in tree.matches(local[own], part, whole).tolist():
                links.append((own, other))
                tree.take(other)
                left.discard(other)
                reached.append(other)
    return links
