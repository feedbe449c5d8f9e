"""A multiway hyperplane tree over vectors, for searches by inner product between limits.

Every inner node has a few split points, and a vector belongs to the child
whose split point is nearest.  For each pair of a split point and a child the
node keeps the range of distances between them.  By the triangle inequality,
a query's distances to the split points then limit its distance to everything
in a child, and children beyond the wanted limits are left out whole.

Inner products become distances by one more component, which brings all
vectors to the same length (the radius); queries have a zero there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Split points of a node.
FANOUT = 8
#: Rows of the sample from which a node is split no further.
LEAF_ROWS = 64
#: Share of the radius by which computed distances may be off.
ROUNDING = 1e-6


def lift(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Vectors with the component that brings them to length ``radius``."""
    rest = np.maximum(0, radius ** 2 - (vectors ** 2).sum(axis=1))
    return np.column_stack([vectors, np.sqrt(rest)])


def distances(points: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    squares = (points ** 2).sum(axis=1)[:, None] + (vectors ** 2).sum(axis=1) - 2 * points @ vectors.T
    return np.sqrt(np.maximum(0, squares))


def spread_out(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` different vectors, each as far as possible from those before it."""
    chosen, apart = [0], distances(vectors[:1], vectors)[0]
    while len(chosen) < count and (far := int(apart.argmax())) not in chosen:
        chosen.append(far)
        apart = np.minimum(apart, distances(vectors[far:far + 1], vectors)[0])
    return vectors[chosen]


@dataclass
class HyperplaneTree:
    """Nodes with parents before their children.  A child below zero is the leaf of that number, counted from -1.

    ``near[n, i, c]`` and ``far[n, i, c]`` are the smallest and largest distance between split point i of node n
    and the vectors of its child c.
    """

    radius: float
    points: list[np.ndarray]
    children: list[list[int]]
    leaves: int
    near: np.ndarray
    far: np.ndarray

    @classmethod
    def plan(cls, sample: np.ndarray, radius: float, fanout: int = FANOUT, leaf_rows: int = LEAF_ROWS) -> HyperplaneTree:
        """Split points from a sample; the ranges are still empty."""
        points, children, leaves = [], [], 0
        waiting = [lift(sample, radius)]
        for rows in waiting:  # grows on the way
            if len(rows) <= leaf_rows or not np.ptp(rows, axis=0).any():
                continue
            points.append(spread_out(rows, fanout))
            nearest = distances(points[-1], rows).argmin(axis=0)
            children.append([])
            for child in range(len(points[-1])):
                below = rows[nearest == child]
                if len(below) > leaf_rows and np.ptp(below, axis=0).any():
                    children[-1].append(len(waiting))
                    waiting.append(below)
                else:
                    leaves += 1
                    children[-1].append(-leaves)
        shape = (len(points), fanout, fanout)
        return cls(radius, points, children, max(leaves, 1), np.full(shape, np.inf), np.full(shape, -np.inf))

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector, from 0."""
        leaf = np.zeros(len(vectors), np.int32)
        lifted, below = lift(vectors, self.radius), {0: np.arange(len(vectors))}
        for node, (points, children) in enumerate(zip(self.points, self.children)):
            rows = below.pop(node)
            nearest = distances(points, lifted[rows]).argmin(axis=0)
            for c, child in enumerate(children):
                if child < 0:
                    leaf[rows[nearest == c]] = -child - 1
                else:
                    below[child] = rows[nearest == c]
        return leaf

    def child_towards(self) -> np.ndarray:
        """For each node and leaf, the node's child that holds the leaf, or -1."""
        towards = np.full((len(self.points), self.leaves), -1)
        for node in reversed(range(len(self.points))):
            for c, child in enumerate(self.children[node]):
                towards[node, -child - 1 if child < 0 else towards[child] >= 0] = c
        return towards

    def measure(self, leaf: np.ndarray, vectors: np.ndarray) -> None:
        """Widens the ranges of distances to include vectors that stand in these leaves."""
        lifted = lift(vectors, self.radius)
        for node, (points, towards) in enumerate(zip(self.points, self.child_towards())):
            for c in np.unique(towards[leaf][towards[leaf] >= 0]):
                apart = distances(points, lifted[towards[leaf] == c])
                self.near[node, :len(points), c] = np.minimum(self.near[node, :len(points), c], apart.min(axis=1))
                self.far[node, :len(points), c] = np.maximum(self.far[node, :len(points), c], apart.max(axis=1))

    def score_limits(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each leaf and query, limits between which all inner products lie."""
        lifted = np.column_stack([queries, np.zeros(len(queries))])
        least, most = np.zeros((self.leaves, len(queries))), np.full((self.leaves, len(queries)), np.inf)
        above = {0: (np.zeros(len(queries)), np.full(len(queries), np.inf))}
        for node, (points, children) in enumerate(zip(self.points, self.children)):
            over, under = above.pop(node)
            apart = distances(points, lifted)
            for c, child in enumerate(children):
                near, far = (x[node, :len(points), c, None] for x in (self.near, self.far))
                limits = (np.maximum(over, np.maximum(apart - far, near - apart).max(axis=0)),
                          np.minimum(under, (apart + far).min(axis=0)))
                if child < 0:
                    least[-child - 1], most[-child - 1] = limits
                else:
                    above[child] = limits
        squares, slack = (queries ** 2).sum(axis=1) + self.radius ** 2, ROUNDING * self.radius
        return (squares - (most + slack) ** 2) / 2 - slack, (squares - np.maximum(0, least - slack) ** 2) / 2 + slack
