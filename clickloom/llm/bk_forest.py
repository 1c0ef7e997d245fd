"""BK-trees over 64-bit fingerprints, built and searched as arrays.

A node's children are keyed by their Hamming distance to it.  By the
triangle inequality a search within radius r follows only the edges from
d - r to d + r, where d is the query's distance to the node.  A forest holds
one tree per group; all trees grow and are searched level by level together,
so thousands of small trees cost no more than one large one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Query-node pairs looked at together, which bounds the memory of a search.
FRONTIER = 1_000_000


class Forest:
    """BK-trees of distinct fingerprints; ``groups`` is sorted and tells which
    tree each fingerprint belongs to."""

    def __init__(self, groups: np.ndarray, prints: np.ndarray):
        self.prints = prints
        _, first, self.tree, self.sizes = np.unique(
            groups, return_index=True, return_inverse=True, return_counts=True)
        self.roots = first
        edges, children = [], []
        parents = first[self.tree]
        rest = np.flatnonzero(parents != np.arange(len(prints)))
        parents = parents[rest]
        while len(rest):
            # Of the fingerprints at the same distance of the same node, the
            # first becomes its child and the others go below that child.
            edge = parents * 65 + np.bitwise_count(prints[rest] ^ prints[parents])
            keys, at, inverse = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(keys)
            children.append(rest[at])
            parents = rest[at][inverse]
            below = parents != rest
            rest, parents = rest[below], parents[below]
        self.edges = np.concatenate(edges) if edges else np.zeros(0, np.int64)
        order = np.argsort(self.edges)
        self.edges = self.edges[order]
        self.children = (np.concatenate(children) if children else np.zeros(0, np.int64))[order]

    def neighbours(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of fingerprints (by position) of one tree within the radius."""
        work = np.cumsum(self.sizes[self.tree]) // FRONTIER
        cuts = [0, *(np.flatnonzero(np.diff(work)) + 1).tolist(), len(self.prints)]
        for start, end in zip(cuts, cuts[1:]):
            query = np.arange(start, end)
            node = self.roots[self.tree[query]]
            while len(query):
                distance = np.bitwise_count(self.prints[query] ^ self.prints[node]).astype(np.int64)
                near = (distance <= radius) & (query != node)
                yield query[near], node[near]
                low = np.searchsorted(self.edges, node * 65 + np.maximum(distance - radius, 0))
                high = np.searchsorted(self.edges, node * 65 + np.minimum(distance + radius, 64),
                                       side="right")
                count = high - low
                query = np.repeat(query, count)
                within = np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count)
                node = self.children[np.repeat(low, count) + within]


def merge_links(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels after joining the sets of both ends of each link; a set's label
    is its smallest member."""
    while True:
        one, two = labels[left], labels[right]
        differ = one != two
        if not differ.any():
            return labels
        np.minimum.at(labels, np.maximum(one, two)[differ], np.minimum(one, two)[differ])
        while not np.array_equal(labels, further := labels[labels]):
            labels = further
