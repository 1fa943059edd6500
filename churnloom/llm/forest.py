"""Random-projection forest for maximum inner product search (MIPS).

Vectors are mapped onto a sphere by adding one coordinate, which reduces MIPS to nearest-neighbour search
(Bachrach et al., 2014). All nodes at one depth of a tree split along the same random direction, each at its own
median (Hyvönen et al., 2016). The forest stays small at any depth and stores only the splits, not the vectors.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_MIN_SAMPLES_PER_NODE = 16


@dataclass(frozen=True)
class Forest:
    """Nodes are numbered from 1 with children 2n and 2n + 1. A leaf ID is the tree index followed by the path bits.

    ``cuts`` holds the split thresholds (medians) of the nodes fitted from the sample. Deeper nodes split at
    ``level_cuts``, the median of the full sample along their direction.
    """

    radius: float
    directions: np.ndarray
    cuts: np.ndarray
    level_cuts: np.ndarray

    @property
    def trees(self) -> int:
        return self.directions.shape[0]

    @property
    def depth(self) -> int:
        return self.directions.shape[1]

    @classmethod
    def fit(
        cls, sample: np.ndarray, radius: float, trees: int, depth: int, seed: int
    ) -> "Forest":
        """Fit a forest to a sample. ``radius`` is the largest norm among all vectors, not only the sampled ones."""
        points = _augment_vectors(sample, radius)
        dim = points.shape[1]
        num_directions = trees * depth
        rng = np.random.default_rng(seed)
        bases = [
            np.linalg.qr(rng.normal(size=(dim, min(dim, num_directions)))).Q
            for _ in range(0, num_directions, dim)
        ]
        directions = np.hstack(bases).T[:num_directions].reshape(trees, depth, dim)
        fitted_depth = min(depth, (len(points) // _MIN_SAMPLES_PER_NODE).bit_length())
        thresholds = np.zeros((trees, 2**fitted_depth))
        level_thresholds = np.zeros((trees, depth))
        for tree in range(trees):
            projections = directions[tree] @ points.T
            level_thresholds[tree] = np.median(projections, axis=1)
            indices_by_node = {1: np.arange(len(points))}
            for node in range(1, 2**fitted_depth):
                level = node.bit_length() - 1
                indices = indices_by_node.pop(node)
                thresholds[tree, node] = (
                    np.median(projections[level, indices])
                    if len(indices)
                    else level_thresholds[tree, level]
                )
                is_above = projections[level, indices] > thresholds[tree, node]
                indices_by_node[2 * node], indices_by_node[2 * node + 1] = (
                    indices[~is_above],
                    indices[is_above],
                )
        return cls(radius, directions, thresholds, level_thresholds)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf ID in every tree."""
        points = _augment_vectors(vectors, self.radius)
        tree_ids = np.arange(self.trees)
        nodes = np.ones((len(points), self.trees), np.int64)
        for level in range(self.depth):
            thresholds = (
                self.cuts[tree_ids, nodes]
                if 2**level < self.cuts.shape[1]
                else self.level_cuts[:, level]
            )
            nodes = 2 * nodes + (points @ self.directions[:, level].T > thresholds)
        return nodes + ((tree_ids - 1) << self.depth)

    def search_order(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-first order, using one priority queue shared by all trees.

        A branch's cost is the sum of squared distances from the query to the split planes crossed to reach it.
        """
        projections = (
            self.directions[:, :, :-1] @ (query / np.linalg.norm(query))
        ).tolist()
        depth = self.depth
        fitted_nodes = self.cuts.shape[1]
        get_threshold = self.cuts.item
        get_level_threshold = self.level_cuts.item
        queue = [(0.0, tree, 1) for tree in range(self.trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            for level in range(node.bit_length() - 1, depth):
                threshold = (
                    get_threshold(tree, node)
                    if node < fitted_nodes
                    else get_level_threshold(tree, level)
                )
                margin = projections[tree][level] - threshold
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + ((tree - 1) << depth)


def _augment_vectors(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1)))]
    )
