"""Least squares, ridge and lasso regression, solved exactly from moments aggregated in Spark.

MLlib's ``LinearRegression`` scans the data for every fit, rescales its penalty by the target's standard deviation
and fits one model at a time. Aggregating the moments first reduces each fit to a system of eight equations.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ratewright.models.model import Model
from ratewright.models.moments import MOMENT_AGGREGATES, Moments, aggregate_moments

# Directions in feature space whose relative variance is below this cutoff are treated as exactly collinear.
_COLLINEARITY_TOLERANCE = 1e-10
_LASSO_TOLERANCE = 1e-13
_LASSO_SWEEPS = 100_000


def least_squares(moments: Moments) -> np.ndarray:
    """Return the minimum-norm weights that minimise the squared error."""
    gram, target_cov = moments.normal_equations()
    return np.linalg.lstsq(gram, target_cov, rcond=_COLLINEARITY_TOLERANCE)[0] * (
        gram.diagonal() > 0
    )


def ridge(moments: Moments, alpha: float) -> np.ndarray:
    """Return the weights that minimise the sum of squared errors plus ``alpha`` times their squared L2 norm."""
    gram, target_cov = moments.normal_equations()
    penalty = np.multiply.outer(alpha / moments.count, np.eye(gram.shape[-1]))
    return np.linalg.solve(gram + penalty, target_cov[..., None])[..., 0]


def lasso(moments: Moments, alpha: float) -> np.ndarray:
    """Return the weights that minimise half the mean squared error plus ``alpha`` times their L1 norm.

    Uses coordinate descent with covariance updates (Friedman, Hastie and Tibshirani, 2010).
    """
    gram, target_cov = moments.normal_equations()
    weights = np.zeros_like(target_cov)
    for _ in range(_LASSO_SWEEPS):
        previous_weights = weights.copy()
        for feature in np.flatnonzero(gram.diagonal()):
            residual_cov = (
                target_cov[feature]
                - gram[feature] @ weights
                + gram[feature, feature] * weights[feature]
            )
            weights[feature] = (
                residual_cov - np.clip(residual_cov, -alpha, alpha)
            ) / gram[feature, feature]
        if (
            np.abs(weights - previous_weights).max()
            <= _LASSO_TOLERANCE * np.abs(weights).max()
        ):
            return weights
    raise ArithmeticError(
        f"the lasso did not converge in {_LASSO_SWEEPS} sweeps; the features are nearly collinear"
    )


SOLVERS = {"linear_regression": least_squares, "ridge": ridge, "lasso": lasso}


def fit_linear(moments: Moments, family: str, parameters: Mapping[str, float]) -> Model:
    weights = SOLVERS[family](moments, **parameters)
    return Model(
        family, moments.scaler, float(moments.target_mean), tuple(weights.tolist())
    )


def rmse_from_moments(model: Model, moments: Moments) -> float:
    """Compute a linear model's RMSE from a dataset's moments, without scanning its records."""
    bias = (
        model.intercept
        + model.slopes @ (moments.mean[:-1] - model.scaler.centers)
        - moments.target_mean
    )
    residual_coefs = np.append(model.slopes, -1.0)
    return float(
        np.sqrt(max(residual_coefs @ moments.covariance @ residual_coefs, 0) + bias**2)
    )


def fit_ridge_per_group(records: DataFrame, key: str, alpha: float) -> DataFrame:
    """Fit a separate ridge model and scaler for each value of ``key``.

    Each group, whatever its size, is reduced to one row of moments before the shuffle. Tasks solve them in batches.
    """

    def solve_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            moments = Moments.from_aggregates(
                {name: batch[name].tolist() for name in MOMENT_AGGREGATES}
            )
            yield batch[[key, "records"]].assign(
                intercept=moments.target_mean,
                centers=list(moments.centers),
                scales=list(moments.scales),
                weights=list(ridge(moments, alpha)),
            )

    array_fields = ", ".join(
        f"{name} array<double>" for name in ("centers", "scales", "weights")
    )
    schema = f"{key} {records.schema[key].dataType.simpleString()}, records bigint, intercept double, {array_fields}"
    return aggregate_moments(records, key).mapInPandas(solve_batches, schema)
