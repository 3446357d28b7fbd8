"""Queries on tracked runs, registered model versions and the production alias."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewright.queries.inputs import load_registry
from ratewright.registry.runs import build_leaderboard, build_tracking_table
from ratewright.registry.versions import build_model_cards, compute_production_periods
from ratewright.settings import DEFAULTS
from ratewright.sources.tables import read_table


def _read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in table_names]


def run_tracking_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all runs with their hyperparameters, dataset hash and latest metrics, for comparing experiments."""
    return build_tracking_table(
        *_read_tables(spark, data_dir, "training_runs", "run_metrics"),
        DEFAULTS.latency_limit_ms,
    )


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank model families by their best run's RMSE for each model name."""
    return build_leaderboard(
        *_read_tables(spark, data_dir, "training_runs", "run_metrics")
    )


def register_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each evaluated, unregistered run as the next version of its model, and return all versions."""
    return load_registry(spark, data_dir).register_evaluated_runs()


def promote_best_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each model's lowest-RMSE version to production, and return the stage of every version."""
    return load_registry(spark, data_dir).promote_best()


def model_info_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered model's production version and the RMSE logged for its run."""
    return build_model_cards(
        *_read_tables(spark, data_dir, "model_versions", "alias_changes", "run_metrics")
    )


def production_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each model version was in production, for audits and rollbacks."""
    return compute_production_periods(
        *_read_tables(spark, data_dir, "model_versions", "alias_changes")
    )
