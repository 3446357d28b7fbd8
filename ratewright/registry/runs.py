"""Compare tracked runs by their parameters and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratewright.functions.json_values import json_number, parse_object
from ratewright.functions.numbers import is_present
from ratewright.functions.sql import is_in, literal
from ratewright.operators.frames import aggregate, project, project_once

FINISHED = "FINISHED"
METRICS = ("rmse", "mae", "r2", "inference_latency_ms")
_PARAMETER_TYPES = {
    "alpha": "double",
    "n_estimators": "int",
    "max_depth": "int",
    "learning_rate": "double",
}


def get_latest_metrics(metrics: DataFrame, *metric_names: str) -> DataFrame:
    """Return one row per run with the latest non-missing value of each given metric. Ties use the largest value."""
    valid_metrics = metrics.filter(
        f"{is_in('metric_name', metric_names)} AND {is_present('metric_value')}"
    )
    latest_exprs = {
        name: f"max(IF(metric_name = {literal(name)}, struct(logged_at, metric_value), NULL)).metric_value"
        for name in metric_names
    }
    return aggregate(valid_metrics, "run_id", **latest_exprs)


def get_evaluated_runs(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return finished runs joined to their latest ``rmse``, excluding runs without one."""
    return runs.filter(f"run_status = {literal(FINISHED)}").join(
        get_latest_metrics(metrics, "rmse"), "run_id"
    )


def build_tracking_table(
    runs: DataFrame, metrics: DataFrame, latency_limit_ms: float
) -> DataFrame:
    """Return every run with its main hyperparameters, its latest metrics and a ``too_slow`` latency flag."""
    run_cols = ("run_id", "model_name", "model_family", "run_status", "dataset_hash")
    parsed = project_once(
        runs, *run_cols, params=parse_object("params_json", _PARAMETER_TYPES)
    )
    param_exprs = {
        name: json_number(f"params.{name}", dtype)
        for name, dtype in _PARAMETER_TYPES.items()
    }
    joined = project(parsed, *run_cols, **param_exprs).join(
        get_latest_metrics(metrics, *METRICS), "run_id", "left"
    )
    return project(
        joined,
        "*",
        too_slow=f"coalesce(inference_latency_ms > {literal(latency_limit_ms)}, FALSE)",
    )


def build_leaderboard(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each family's best run by RMSE, with families ranked within each model name."""
    best_by_family = aggregate(
        get_evaluated_runs(runs, metrics),
        "model_name",
        "model_family",
        runs="count(*)",
        best="min(struct(rmse, started_at, run_id))",
    )
    rank = (
        "row_number() OVER (PARTITION BY model_name ORDER BY best.rmse, model_family)"
    )
    return project(
        best_by_family,
        "*",
        best_run_id="best.run_id",
        best_rmse="best.rmse",
        family_rank=rank,
    ).drop("best")
