"""Reduce a low-dimensional training set to its triangular R factor in one pass."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from termfit.operators.condense import ROW_COUNT, condense, compute_r_factor
from termfit.training.descent import (
    Fit,
    Progress,
    Quadratic,
    Settings,
    initial_coefficients,
)


@dataclass(frozen=True, eq=False)
class Summary:
    """Sufficient statistics for ridge regression on ``n_rows`` examples, in O(width^2) space."""

    factor: np.ndarray
    n_rows: int

    @classmethod
    def of_examples(cls, examples: DataFrame, width: int) -> "Summary":
        """Summarise valid examples. Only the condensed rows are collected to the driver."""
        return cls.of_condensed(condense(examples, width).toArrow(), width)

    @classmethod
    def of_condensed(cls, rows: pa.Table, width: int) -> "Summary":
        """Merge one group's condensed rows into a summary."""
        return cls(
            compute_r_factor(rows, width), pc.sum(rows[ROW_COUNT], min_count=0).as_py()
        )

    @property
    def width(self) -> int:
        """The number of features."""
        return self.factor.shape[1] - 1

    def mse(self, coefficients: np.ndarray) -> float:
        """Return the mean squared error of a model over the summarised examples."""
        residuals = self.factor[:, -1] - self.factor[:, :-1] @ coefficients
        return float(residuals @ residuals) / self.n_rows

    def fit(
        self,
        settings: Settings,
        start: Sequence[float] | None = None,
        progress: Progress | None = None,
    ) -> Fit:
        """Run gradient descent from ``start``, or from zeros, without rereading the data."""
        moments = self.factor.T @ self.factor / self.n_rows
        curvature = moments[:-1, :-1] + settings.lam * np.eye(self.width)
        objective = Quadratic(float(moments[-1, -1]), -2 * moments[-1, :-1], curvature)
        iterates = objective.descend(initial_coefficients(start, self.width), settings)
        return Fit.of_path(iterates, settings, progress)

    def without(self, feature_idx: int) -> "Summary":
        """Return a summary of the same examples with one feature dropped."""
        return Summary(np.delete(self.factor, feature_idx, axis=1), self.n_rows)

    def minimize(self, lam: float) -> np.ndarray:
        """Return the exact minimiser by least squares on the factor augmented with penalty rows."""
        penalty_rows = np.sqrt(lam * self.n_rows) * np.eye(self.width, self.width + 1)
        augmented = np.vstack([self.factor, penalty_rows])
        return np.linalg.lstsq(augmented[:, :-1], augmented[:, -1])[0]
