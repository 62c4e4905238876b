"""Anomaly scoring based on Liu, Ting and Zhou, "Isolation Forest" (2008).

Random splits isolate an outlier in few steps, so a short path indicates an anomaly.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log, log2

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees stored one per array row, where node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A branch that ends early is padded with infinite thresholds, which route every point to its leftmost leaf.
    """

    feature: np.ndarray
    threshold: np.ndarray
    path_length: np.ndarray
    depth: int
    usual_path: float

    @classmethod
    def grow(
        cls, points: np.ndarray, trees: int, rows_per_tree: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on an independent random sample of up to ``rows_per_tree`` points."""
        rng = np.random.default_rng(seed)
        sample_size = min(rows_per_tree, len(points))
        depth = ceil(log2(max(sample_size, 2)))
        shape = (trees, 2 ** (depth + 1) - 1)
        forest = cls(
            np.zeros(shape, np.intp),
            np.full(shape, np.inf),
            np.zeros(shape),
            depth,
            expected_path_length(sample_size),
        )
        for tree in range(trees):
            forest._split(
                tree,
                0,
                0,
                points[rng.choice(len(points), sample_size, replace=False)],
                rng,
            )
        return forest

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: about 0.5 or less for inliers, and higher for anomalies."""
        if not self.usual_path:
            return np.full(len(points), 0.5)
        rows = np.arange(len(points))
        total_path_length = np.zeros(len(points))
        for feature, threshold, path_length in zip(
            self.feature, self.threshold, self.path_length
        ):
            node = np.zeros(len(points), np.intp)
            for _ in range(self.depth):
                node = 2 * node + 1 + (points[rows, feature[node]] > threshold[node])
            total_path_length += path_length[node]
        return 2 ** (-total_path_length / len(self.feature) / self.usual_path)

    def _split(
        self,
        tree: int,
        node: int,
        level: int,
        points: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        splittable_features = (
            np.flatnonzero(np.ptp(points, axis=0)) if len(points) else []
        )
        if level == self.depth or not len(splittable_features):
            leftmost_leaf = (node + 1) * 2 ** (self.depth - level) - 1
            self.path_length[tree, leftmost_leaf] = level + expected_path_length(
                len(points)
            )
            return
        self.feature[tree, node] = splittable_features[
            rng.integers(len(splittable_features))
        ]
        values = points[:, self.feature[tree, node]]
        self.threshold[tree, node] = rng.uniform(values.min(), values.max())
        right_mask = values > self.threshold[tree, node]
        self._split(tree, 2 * node + 1, level + 1, points[~right_mask], rng)
        self._split(tree, 2 * node + 2, level + 1, points[right_mask], rng)


def expected_path_length(num_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_points`` points."""
    if num_points <= 2:
        return float(num_points == 2)
    return (
        2 * (log(num_points - 1) + np.euler_gamma) - 2 * (num_points - 1) / num_points
    )
