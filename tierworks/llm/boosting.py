"""Gradient-boosted trees for binary classification, trained on a bounded sample and scored as one SQL expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_SPLIT_POINTS = 31
_RIDGE, _MIN_GAIN = 1.0, 0.5


@dataclass(frozen=True)
class Split:
    """An internal tree node. Rows with a feature value at or below the threshold ``cut`` go left. Leaves are floats."""

    feature: int
    cut: float
    left: Split | float
    right: Split | float


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble that predicts positive-class log-odds as the training prior plus one leaf value per tree."""

    prior: float
    trees: tuple[Split | float, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 40,
        depth: int = 4,
        rate: float = 0.3,
    ) -> BoostedTrees:
        """Fit the model using Newton boosting on the logistic loss. An empty training set yields log-odds of 0."""
        prior = logit((labels.sum() + 1) / (len(labels) + 2))
        fitted_trees = []
        if len(labels):
            thresholds = [_candidate_splits(values) for values in features.T]
            bins = np.column_stack(
                [np.searchsorted(*pair) for pair in zip(thresholds, features.T)]
            )
            scores = np.full(len(labels), prior)
            for _ in range(trees):
                probs = sigmoid(scores)
                fitted_trees.append(
                    _grow_tree(
                        bins,
                        thresholds,
                        labels - probs,
                        probs * (1 - probs),
                        depth,
                        rate,
                    )
                )
                scores += _predict_tree(fitted_trees[-1], features)
        return cls(float(prior), tuple(fitted_trees))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of the feature matrix."""
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.full(len(features), self.prior),
        )

    def sql(self, features_col: str) -> str:
        """Return SQL that computes the log-odds from the named feature array."""
        tree_exprs = ", ".join(
            _tree_to_sql(tree, features_col) for tree in (0.0, *self.trees)
        )
        return f"aggregate(array({tree_exprs}), {self.prior!r}D, (score, leaf) -> score + leaf)"


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def logit(probability: float) -> float:
    """Convert a probability to log-odds."""
    return float(np.log(probability / (1 - probability)))


def calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling and return the slope and intercept that map held-out scores to calibrated log-odds."""
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.column_stack([scores, np.ones_like(scores)])
    coefficients = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + _RIDGE * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, inputs.T @ (targets - probs) - _RIDGE * (coefficients - [1, 0])
        )
    return float(coefficients[0]), float(coefficients[1])


def _candidate_splits(values: np.ndarray) -> np.ndarray:
    """Return the midpoints between a feature's distinct values, subsampling the values evenly if there are too many."""
    distinct = np.unique(values)
    sampled = np.unique(
        distinct[
            np.linspace(0, len(distinct) - 1, _MAX_SPLIT_POINTS + 1).round().astype(int)
        ]
    )
    return (sampled[1:] + sampled[:-1]) / 2


def _grow_tree(
    bins: np.ndarray,
    thresholds: list[np.ndarray],
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    rate: float,
) -> Split | float:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    if depth:
        flat_bins = (
            bins + np.arange(len(thresholds)) * (_MAX_SPLIT_POINTS + 1)
        ).ravel()
        left_residual, left_hessian = (
            np.bincount(
                flat_bins,
                values.repeat(len(thresholds)),
                len(thresholds) * (_MAX_SPLIT_POINTS + 1),
            )
            .reshape(len(thresholds), -1)
            .cumsum(1)
            for values in (residuals, hessians)
        )
        gains = _node_score(left_residual, left_hessian) + _node_score(
            residual_sum - left_residual, hessian_sum - left_hessian
        )
        feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
        if (
            gains[feature, split_bin] - _node_score(residual_sum, hessian_sum)
            > _MIN_GAIN
        ):
            left_mask = bins[:, feature] <= split_bin
            children = (
                _grow_tree(
                    bins[mask],
                    thresholds,
                    residuals[mask],
                    hessians[mask],
                    depth - 1,
                    rate,
                )
                for mask in (left_mask, ~left_mask)
            )
            return Split(int(feature), float(thresholds[feature][split_bin]), *children)
    return float(rate * residual_sum / (hessian_sum + _RIDGE))


def _node_score(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
    return residual_sum**2 / (hessian_sum + _RIDGE)


def _predict_tree(node: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(node, Split):
        return node
    left_mask = features[:, node.feature] <= node.cut
    return np.where(
        left_mask,
        _predict_tree(node.left, features),
        _predict_tree(node.right, features),
    )


def _tree_to_sql(node: Split | float, features_col: str) -> str:
    if not isinstance(node, Split):
        return f"{node!r}D"
    return f"IF({features_col}[{node.feature}] <= {node.cut!r}D, {_tree_to_sql(node.left, features_col)}, {_tree_to_sql(node.right, features_col)})"
