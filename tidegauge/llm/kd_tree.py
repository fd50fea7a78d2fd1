"""A kd-tree for incremental nearest-neighbour search over low-dimensional points."""

from collections.abc import Callable, Iterator

import numpy as np

from tidegauge.llm.arrays import sizes_to_offsets, concat_ranges

# Initial batch sizes of a search, in leaves and in points, and the factor by which they grow at each step.
FIRST_LEAVES, FIRST_SHELL, GROWTH = 16, 256, 8


class KdTree:
    """A complete binary tree that splits at the median of the highest-variance axis until leaves are small enough.

    Node 1 is the root, and the children of node n are 2n and 2n + 1. The leaf bounding boxes cover the whole space,
    so a tree built on a sample can also assign any other point to a leaf.
    """

    def __init__(self, points: np.ndarray, leaf_size: float):
        self.depth = int(np.ceil(np.log2(max(len(points) / leaf_size, 1))))
        self.leaves = 2**self.depth
        self._axis, self._cut = np.zeros(self.leaves, np.int64), np.zeros(self.leaves)
        high = np.full((2 * self.leaves, points.shape[1]), np.inf)
        low = -high
        node_indices = {1: np.arange(len(points))}
        for node in range(1, self.leaves):
            indices, left, right = node_indices.pop(node), 2 * node, 2 * node + 1
            if len(indices):
                self._axis[node] = points[indices].var(axis=0).argmax()
                self._cut[node] = np.median(points[indices, self._axis[node]])
            axis = self._axis[node]
            split_value = self._cut[node]
            is_right = points[indices, axis] > split_value
            node_indices[left], node_indices[right] = (
                indices[~is_right],
                indices[is_right],
            )
            low[[left, right]], high[[left, right]] = low[node], high[node]
            high[left, axis] = low[right, axis] = split_value
        self._low, self._high = low[self.leaves :], high[self.leaves :]
        self._sizes = np.array([len(indices) for indices in node_indices.values()])
        self._starts = sizes_to_offsets(self._sizes)
        self._order = np.concatenate(list(node_indices.values()))
        self._points = points[self._order]
        self._squares = _squared_norms(self._points)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf containing each point."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self._axis[nodes]] > self._cut[nodes]
            )
        return nodes - self.leaves

    def leaf_distances(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from a point to each leaf's bounding box."""
        return _squared_norms(np.clip(point, self._low, self._high) - point)

    def nearest_first(
        self, point: np.ndarray, max_sq_distance: Callable[[], float]
    ) -> Iterator[np.ndarray]:
        """Yield batches of point indices, nearest batch first, until the squared distance exceeds `max_sq_distance()`.

        The limit may shrink between batches. Leaves are visited in order of distance, and a candidate point is
        yielded only once no unvisited leaf can contain a closer one.
        """
        bounds = self.leaf_distances(point)
        unvisited = np.argsort(bounds)
        candidates = np.empty(0, np.int64)
        distances = np.empty(0)
        n_leaves, batch_size = FIRST_LEAVES, FIRST_SHELL
        while len(unvisited := unvisited[bounds[unvisited] <= max_sq_distance()]):
            leaves = unvisited[:n_leaves]
            unvisited = unvisited[n_leaves:]
            n_leaves = n_leaves * GROWTH
            new_indices = concat_ranges(self._starts[leaves], self._sizes[leaves])
            new_distances = (
                self._squares[new_indices]
                - self._points.take(new_indices, axis=0) @ (2 * point)
                + point @ point
            )
            candidates = np.concatenate([candidates, new_indices])
            distances = np.concatenate([distances, new_distances])
            next_bound = bounds[unvisited[0]] if len(unvisited) else np.inf
            while len(
                ready := np.flatnonzero(distances <= min(next_bound, max_sq_distance()))
            ):
                if len(ready) > batch_size:
                    ready = ready[
                        np.argpartition(distances[ready], batch_size)[:batch_size]
                    ]
                    batch_size = batch_size * GROWTH
                yield self._order[candidates[ready]]
                distances[ready] = np.nan


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
