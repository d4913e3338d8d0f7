"""Isolation forest anomaly detection (Liu, Ting and Zhou): points isolated by few random splits are anomalous.

A standard forest can't distinguish a point far outside the training sample from one at its boundary, and never splits
on a feature that is constant in the sample. This implementation scores each point as if it had been in the sample: at
every node on its path, it is isolated with the probability that a random split separates it from the node's points.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

_POINTS_PER_BATCH = 4096


@dataclass(frozen=True)
class IsolationForest:
    """An isolation forest with the nodes of all trees stored in flat arrays, roots first.

    A leaf references itself as its child, and its `steps` value is the expected remaining path length. `lows` and
    `highs` hold the bounds of each node's points, indexed by feature and node.
    """

    trees: int
    depth: int
    usual_path: float
    features: np.ndarray
    splits: np.ndarray
    left_children: np.ndarray
    steps: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        num_trees: int = 100,
        points_per_tree: int = 256,
        seed: int = 0,
    ) -> Self:
        """Fit each tree on an independent random subsample of the rows of `points`."""
        rng = np.random.default_rng(seed)
        points = points.astype(np.float32)
        sample_size = min(points_per_tree, len(points))
        max_depth = max(sample_size - 1, 1).bit_length()
        queue = [
            (points[rng.choice(len(points), sample_size, replace=False)], 0)
            for _ in range(num_trees)
        ]
        nodes = []
        for node_id, (node_points, depth) in enumerate(queue):
            lows = node_points.min(axis=0, initial=np.inf)
            highs = node_points.max(axis=0, initial=-np.inf)
            splittable_features = np.flatnonzero(lows < highs)
            if depth == max_depth or not len(splittable_features):
                nodes.append(
                    (
                        0,
                        np.inf,
                        node_id,
                        _average_path_length(len(node_points) + 1),
                        lows,
                        highs,
                    )
                )
                continue
            feature = splittable_features[rng.integers(len(splittable_features))]
            threshold = np.float64(rng.uniform(lows[feature], highs[feature]))
            nodes.append((feature, threshold, len(queue), 1.0, lows, highs))
            right_mask = node_points[:, feature] > threshold
            queue += [
                (node_points[~right_mask], depth + 1),
                (node_points[right_mask], depth + 1),
            ]
        fields = (np.array(field).T.copy() for field in zip(*nodes))
        return cls(num_trees, max_depth, _average_path_length(sample_size + 1), *fields)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: about 0.5 or less for inliers, near 1 for easily isolated outliers."""
        if not self.usual_path:
            return np.full(len(points), 0.5)
        batches = np.array_split(
            points.astype(np.float32), len(points) // _POINTS_PER_BATCH + 1
        )
        total_lengths = [
            sum(self._path_lengths(root, batch.T.copy()) for root in range(self.trees))
            for batch in batches
        ]
        return 2 ** (-np.concatenate(total_lengths) / self.trees / self.usual_path)

    def _path_lengths(self, root: int, points: np.ndarray) -> np.ndarray:
        """Return each point's expected path length in one tree. `points` has one column per point."""
        indices = np.arange(points.shape[1])
        nodes = np.full(len(indices), root)
        reach_prob = np.ones(len(indices))
        lengths = np.zeros(len(indices))
        for _ in range(self.depth + 1):
            lows = self.lows.take(nodes, axis=1)
            highs = self.highs.take(nodes, axis=1)
            widths = np.maximum(highs, points) - np.minimum(lows, points)
            isolation_prob = (
                (widths - (highs - lows)) / np.maximum(widths, np.float32(1e-30))
            ).mean(axis=0)
            lengths += reach_prob * (
                isolation_prob + (1 - isolation_prob) * self.steps[nodes]
            )
            children = self.left_children[nodes] + (
                points[self.features[nodes], indices] > self.splits[nodes]
            )
            reach_prob *= (1 - isolation_prob) * (children != nodes)
            nodes = children
        return lengths


def _average_path_length(num_points: int) -> float:
    """Return the average number of random splits needed to isolate one of `num_points` points."""
    if num_points <= 2:
        return float(num_points == 2)
    return (
        2 * (np.log(num_points - 1) + np.euler_gamma)
        - 2 * (num_points - 1) / num_points
    )
