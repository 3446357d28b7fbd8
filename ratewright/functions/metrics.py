"""SQL expressions for regression error metrics."""

from __future__ import annotations

from ratewright.functions.sql import literal


def error_metrics(predicted: str, actual: str) -> dict[str, str]:
    """Build aggregates for RMSE, MAE, R^2 and bias. For a constant target, R^2 is 1 for a perfect fit, otherwise 0."""
    error = f"({predicted} - {actual})"
    mse = f"avg({error} * {error})"
    return {
        "rmse": f"sqrt({mse})",
        "mae": f"avg(abs({error}))",
        "r2": (
            f"IF(min({actual}) = max({actual}), IF({mse} = 0, 1D, 0D), "
            f"1 - try_divide({mse}, var_pop({actual})))"
        ),
        "bias": f"avg({error})",
    }


def degradation_pct(rmse: str, baseline_rmse: str) -> str:
    """Return the percentage increase in RMSE over the baseline, or null unless the baseline is positive."""
    return f"IF({baseline_rmse} > 0, try_divide({rmse} - {baseline_rmse}, {baseline_rmse}) * 100, NULL)"


def is_degraded(rmse: str, baseline_rmse: str, threshold_pct: float) -> str:
    """Check whether RMSE exceeds the baseline by more than ``threshold_pct``. Unknown results are false, never null."""
    return f"coalesce({degradation_pct(rmse, baseline_rmse)} > {literal(threshold_pct)}, FALSE)"
