"""Ordinary least squares regression from moments computed in a single pass."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Below this, a coefficient of variation or an eigenvalue of the correlation matrix is treated as rounding error.
_EPSILON = 1e-12


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model: an intercept, a weight per feature column and the training RMSE."""

    intercept: float
    weights: Mapping[str, float]
    rmse: float

    def prediction(self) -> Column:
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for a linear regression: the row count, column means and covariances."""

    names: Sequence[str]
    rows: int
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Moments:
        """Compute the moments over the rows with no missing values in ``columns``."""
        upper_indices = np.triu_indices(len(columns))
        covariance_exprs = [
            F.covar_pop(columns[a], columns[b])
            for a, b in zip(*upper_indices, strict=True)
        ]
        complete_df = df.dropna(subset=list(columns))
        row_count, means, upper_values = complete_df.agg(
            F.count("*"), F.array(*map(F.avg, columns)), F.array(*covariance_exprs)
        ).first()
        covariances = np.zeros((len(columns), len(columns)))
        covariances[upper_indices] = covariances.T[upper_indices] = np.array(
            upper_values, dtype=float
        )
        return cls(list(columns), row_count, np.array(means, dtype=float), covariances)

    def fit(self, features: Sequence[str], label: str) -> LinearFit | None:
        """Fit an unregularized model with an intercept, or return ``None`` if the solution is not unique."""
        feature_idx = [self.names.index(name) for name in features]
        label_idx = self.names.index(label)
        stddevs = np.sqrt(np.abs(self.covariances[feature_idx, feature_idx]))
        if self.rows <= len(feature_idx) or np.any(
            stddevs <= _EPSILON * np.abs(self.means[feature_idx])
        ):
            return None
        correlations = self.covariances[np.ix_(feature_idx, feature_idx)] / np.outer(
            stddevs, stddevs
        )
        if np.any(np.linalg.eigvalsh(correlations) < _EPSILON):
            return None
        label_covariances = self.covariances[feature_idx, label_idx]
        weights = np.linalg.solve(correlations, label_covariances / stddevs) / stddevs
        residual_variance = (
            self.covariances[label_idx, label_idx] - weights @ label_covariances
        )
        intercept = float(self.means[label_idx] - weights @ self.means[feature_idx])
        return LinearFit(
            intercept,
            dict(zip(features, weights.tolist(), strict=True)),
            math.sqrt(max(residual_variance, 0)),
        )
