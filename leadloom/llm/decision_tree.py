"""A binary decision tree for tables small enough to label by hand, applied with NumPy in tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class DecisionTree:
    """A leaf with its ``answer``, or a test of one feature with the subtrees for both outcomes."""

    answer: bool
    feature: int = 0
    threshold: float = 0.0
    branches: tuple[DecisionTree, DecisionTree] | None = None

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, depth: int = 8
    ) -> DecisionTree:
        """Grow a tree by the splits that most lower the Gini impurity; ties take the first."""
        answer = bool(2 * labels.sum() >= len(labels))
        splits = [
            (
                _weighted_gini_impurity(labels[column <= cut])
                + _weighted_gini_impurity(labels[column > cut]),
                feature,
                cut,
            )
            for feature, column in enumerate(features.T)
            for cut in _candidate_thresholds(column)
        ]
        if not (depth and splits and _weighted_gini_impurity(labels)):
            return cls(answer)
        _, feature, cut = min(splits)
        above = features[:, feature] > cut
        sides = (
            cls.fit(features[side], labels[side], depth - 1) for side in (~above, above)
        )
        return cls(answer, feature, float(cut), tuple(sides))

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the answer for each row."""
        answers = np.full(len(features), self.answer)
        if self.branches:
            above = features[:, self.feature] > self.threshold
            for side, branch in zip((~above, above), self.branches):
                answers[side] = branch.predict(features[side])
        return answers


def _candidate_thresholds(column: np.ndarray) -> np.ndarray:
    values = np.unique(column)
    return (values[:-1] + values[1:]) / 2


def _weighted_gini_impurity(labels: np.ndarray) -> float:
    return labels.sum() * (1 - labels.mean()) if len(labels) else 0.0
