"""Means and co-moments of the features and the target: the sufficient statistics for a linear fit.

Spark computes them in one pass with partial aggregation, and the moments of two datasets merge exactly. One pass
therefore covers any number of penalties, folds or groups, and a streaming job can update them incrementally.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from itertools import combinations
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from ratewright.functions.sql import array
from ratewright.operators.frames import aggregate, replace_columns
from ratewright.operators.scaling import Scaler
from ratewright.schema import FEATURES, TARGET

COLUMNS = (*FEATURES, TARGET)
MOMENT_AGGREGATES = {
    "records": "count(*)",
    "sums": array(f"sum({column})" for column in COLUMNS),
    "products": array(
        f"sum({left} * {right})" for left, right in combinations(COLUMNS, 2)
    ),
    # Use var_pop: a sum of squares suffers catastrophic cancellation on nearly constant columns.
    "variances": array(f"var_pop({column})" for column in COLUMNS),
    "lows": array(f"min({column})" for column in FEATURES),
    "highs": array(f"max({column})" for column in FEATURES),
}


def aggregate_moments(
    records: DataFrame, *keys: str, **extra_aggregates: str
) -> DataFrame:
    """Aggregate by ``keys`` into rows for ``Moments.from_aggregates``, including any ``extra_aggregates``."""
    numeric_df = replace_columns(
        records, {column: f"double({column})" for column in COLUMNS}
    )
    return aggregate(numeric_df, *keys, **MOMENT_AGGREGATES, **extra_aggregates)


@dataclass(frozen=True, eq=False)
class Moments:
    """Sufficient statistics, with the features first and the target last. All arrays may have a leading group axis."""

    count: np.ndarray
    mean: np.ndarray
    covariance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def from_aggregates(cls, row: Mapping[str, Any]) -> Moments:
        count, sums, products, variances, low, high = (
            np.array(row[name], float) for name in MOMENT_AGGREGATES
        )
        mean = sums / count[..., None]
        left, right = np.triu_indices(len(COLUMNS), k=1)
        covariance = variances[..., None] * np.eye(len(COLUMNS))
        covariance[..., left, right] = (
            products / count[..., None] - mean[..., left] * mean[..., right]
        )
        covariance[..., right, left] = covariance[..., left, right]
        return cls(count, mean, covariance, low, high)

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> Moments:
        return cls(**{name: np.array(values) for name, values in document.items()})

    def to_document(self) -> dict[str, Any]:
        return {name: values.tolist() for name, values in asdict(self).items()}

    def __add__(self, other: Moments) -> Moments:
        count = self.count + other.count
        weight = other.count / count
        delta = other.mean - self.mean
        within_cov = (1 - weight) * self.covariance + weight * other.covariance
        between_cov = weight * (1 - weight) * np.outer(delta, delta)
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return Moments(
            count, self.mean + weight * delta, within_cov + between_cov, low, high
        )

    @property
    def _varies(self) -> np.ndarray:
        return self.low < self.high

    @property
    def centers(self) -> np.ndarray:
        return np.where(self._varies, self.mean[..., :-1], self.low)

    @property
    def scales(self) -> np.ndarray:
        return np.where(
            self._varies, np.sqrt(np.linalg.diagonal(self.covariance)[..., :-1]), 1.0
        )

    @property
    def scaler(self) -> Scaler:
        return Scaler(tuple(self.centers.tolist()), tuple(self.scales.tolist()))

    @property
    def target_mean(self) -> np.ndarray:
        return self.mean[..., -1]

    def normal_equations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the standardised features' covariances with each other and the target; 0 for constant features."""
        inv_scales = self._varies / self.scales
        gram = (
            self.covariance[..., :-1, :-1]
            * inv_scales[..., :, None]
            * inv_scales[..., None, :]
        )
        return gram, self.covariance[..., :-1, -1] * inv_scales
