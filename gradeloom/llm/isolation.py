"""Anomaly detection with isolation forests (Liu, Ting and Zhou, 2008)."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np


def average_path_length(n_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_points`` points."""
    return 2 * sum(1 / i for i in range(2, n_points + 1))


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees, one per row of each array. Node i has children 2i and 2i + 1."""

    features: np.ndarray
    splits: np.ndarray
    path_lengths: np.ndarray
    points_per_tree: int

    @classmethod
    def grow(
        cls, points: np.ndarray, n_trees: int, points_per_tree: int, seed: int
    ) -> Self:
        """Fit each tree on an independent sample of ``points``. Requires at least two points."""
        rng = np.random.default_rng(seed)
        sample_size = min(points_per_tree, len(points))
        max_depth = math.ceil(math.log2(sample_size))
        shape = (n_trees, 1 << max_depth)
        forest = cls(
            np.zeros(shape, int), np.full(shape, np.inf), np.zeros(shape), sample_size
        )
        for tree in range(n_trees):
            stack = [(1, 0, rng.choice(points, sample_size, replace=False))]
            while stack:
                node, depth, samples = stack.pop()
                low = samples.min(axis=0)
                high = samples.max(axis=0)
                if depth == max_depth or (low == high).all():
                    # Unset thresholds are infinite, so scoring reaches this node's leftmost leaf.
                    leaf = (node << max_depth - depth) - (1 << max_depth)
                    forest.path_lengths[tree, leaf] = depth + average_path_length(
                        len(samples)
                    )
                    continue
                feature = rng.choice(np.flatnonzero(low < high))
                threshold = rng.uniform(
                    low[feature], np.nextafter(high[feature], -np.inf)
                )
                forest.features[tree, node], forest.splits[tree, node] = (
                    feature,
                    threshold,
                )
                right_mask = samples[:, feature] > threshold
                stack.append((2 * node, depth + 1, samples[~right_mask]))
                stack.append((2 * node + 1, depth + 1, samples[right_mask]))
        return forest

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores in (0, 1]: about 0.5 or less for inliers, higher for outliers."""
        n_trees, n_leaves = self.path_lengths.shape
        row_indices = np.arange(len(points))
        total_path_length = np.zeros(len(points))
        for features, splits, path_lengths in zip(
            self.features, self.splits, self.path_lengths
        ):
            node = np.ones(len(points), int)
            for _ in range(n_leaves.bit_length() - 1):
                node = 2 * node + (points[row_indices, features[node]] > splits[node])
            total_path_length += path_lengths[node - n_leaves]
        return 2 ** (
            -total_path_length / n_trees / average_path_length(self.points_per_tree)
        )
