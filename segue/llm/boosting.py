"""Gradient-boosted trees with monotonic constraints, stored as flat arrays of nodes."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from segue.llm.training import prior_log_odds, sigmoid

_MAX_BINS = 64
_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 1e-3


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble as node arrays. A row goes ``left`` if its feature is at most the threshold.

    Leaves point to themselves, so every row can be traversed for the same number of steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's logit, vectorising the traversal over all rows and trees."""
        node = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[node], axis=1)
            node = np.where(
                values <= self.threshold[node], self.left[node], self.right[node]
            )
        return self.bias + self.value[node].sum(axis=1)


def fit_boosted_trees(
    features: np.ndarray,
    target: np.ndarray,
    monotonic_constraints: Sequence[int],
    n_trees: int = 40,
    max_depth: int = 4,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit histogram-based boosted trees, minimising the logistic loss with Newton steps.

    The score is non-decreasing in features with constraint +1 and non-increasing in those with -1.
    A split on a constrained feature must order its child values accordingly, and their midpoint
    then bounds both subtrees.
    """
    builder = _TreeBuilder(
        features, np.array(monotonic_constraints)[:, None], learning_rate
    )
    bias = prior_log_odds(target)
    logits = np.full(len(target), bias)
    roots = [builder.add_tree(logits, target, max_depth) for _ in range(n_trees)]
    return BoostedTrees(
        *map(np.array, zip(*builder.nodes)), np.array(roots), max_depth, bias
    )


class _TreeBuilder:
    def __init__(
        self, features: np.ndarray, directions: np.ndarray, learning_rate: float
    ) -> None:
        self.features = features
        self.directions = directions
        self.rate = learning_rate
        self.bins = np.column_stack([_assign_bins(column) for column in features.T])
        self.nodes: list[tuple] = []

    def add_tree(self, logits: np.ndarray, target: np.ndarray, max_depth: int) -> int:
        """Fit one tree, add its leaf values to ``logits`` in place, and return its root index."""
        probs = sigmoid(logits)
        grad_stats = np.stack([target - probs, probs * (1 - probs)])

        def build_node(
            rows: np.ndarray, remaining_depth: int, low: float, high: float
        ) -> int:
            split = (
                self._best_split(rows, grad_stats[:, rows], low, high)
                if remaining_depth
                else None
            )
            if split is None:
                value = (
                    self.rate
                    * _newton_step(grad_stats[:, rows].sum(axis=1), low, high)[0]
                )
                logits[rows] += value
                self.nodes.append((0, 0.0, len(self.nodes), len(self.nodes), value))
                return len(self.nodes) - 1
            feature, split_bin, midpoint = split
            left_mask = self.bins[rows, feature] <= split_bin
            values = self.features[rows, feature]
            threshold = (values[left_mask].max() + values[~left_mask].min()) / 2
            child_bounds = [(low, high)] * 2
            if direction := self.directions[feature, 0]:
                child_bounds = [(low, midpoint), (midpoint, high)][::direction]
            left = build_node(rows[left_mask], remaining_depth - 1, *child_bounds[0])
            right = build_node(rows[~left_mask], remaining_depth - 1, *child_bounds[1])
            self.nodes.append((feature, threshold, left, right, 0.0))
            return len(self.nodes) - 1

        return build_node(np.arange(len(target)), max_depth, -np.inf, np.inf)

    def _best_split(
        self, rows: np.ndarray, grad_stats: np.ndarray, low: float, high: float
    ) -> tuple[int, int, float] | None:
        """Return the best split as (feature, last left bin, midpoint of child steps), or None."""
        n_features = self.bins.shape[1]
        flat_bins = (self.bins[rows] + np.arange(n_features) * _MAX_BINS).reshape(-1)
        histograms = [
            np.bincount(
                flat_bins, np.repeat(weights, n_features), n_features * _MAX_BINS
            ).reshape(n_features, _MAX_BINS)
            for weights in (*grad_stats, np.ones(len(rows)))
        ]
        left_sums = np.cumsum(histograms, axis=2)
        right_sums = left_sums[:, :, -1:] - left_sums
        left, left_gain = _newton_step(left_sums[:2], low, high)
        right, right_gain = _newton_step(right_sums[:2], low, high)
        valid = (
            (left_sums[2] > 0)
            & (right_sums[2] > 0)
            & (self.directions * (right - left) >= 0)
        )
        gain = np.where(valid, left_gain + right_gain, -np.inf)
        best = np.unravel_index(gain.argmax(), gain.shape)
        if (
            gain[best] - _newton_step(grad_stats.sum(axis=1), low, high)[1]
            < _MIN_SPLIT_GAIN
        ):
            return None
        return *best, (left[best] + right[best]) / 2


def _newton_step(
    grad_stats: np.ndarray, low: float, high: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal logit update, clipped to [low, high], and its loss reduction."""
    residual = grad_stats[0]
    hessian = grad_stats[1] + _L2_REGULARIZATION
    step = np.clip(residual / hessian, low, high)
    return step, step * residual - hessian * step**2 / 2


def _assign_bins(values: np.ndarray) -> np.ndarray:
    """Spread distinct values evenly across bins, so that sparse features keep their resolution."""
    distinct, rank = np.unique(values, return_inverse=True)
    return rank * _MAX_BINS // max(len(distinct), 1)
