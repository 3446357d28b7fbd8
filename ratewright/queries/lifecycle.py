"""Jobs that span multiple stages of the model lifecycle."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratewright.plans.deliveries import monitor_deliveries
from ratewright.plans.ingestion import ingest_initial, merge_holdout
from ratewright.plans.lifecycle import run_lifecycle
from ratewright.plans.monitoring import monitor, retrain
from ratewright.plans.stages import TrainingStages
from ratewright.plans.workspace import Workspace
from ratewright.queries.inputs import (
    empty_without_training_data,
    create_training_workspace,
)
from ratewright.settings import DEFAULTS
from ratewright.sources.csv_files import deliveries_location
from ratewright.sources.tables import (
    read_stream,
    create_small_dataframe,
    table_location,
)
from ratewright.streaming.feedback import Posts
from ratewright.streaming.loop import RetrainingLoop

_METRICS_SCHEMA = "train_rows bigint, test_rows bigint, rmse double, mae double"
_DECISION_SCHEMA = (
    "max_psi double, drift_detected boolean, holdout_rmse double, baseline_rmse double, rmse_degraded boolean, "
    "retrain boolean, rows_before bigint, rows_after bigint"
)
_MONTHLY_REPORT_SCHEMA = (
    "month_start date, records bigint, sound_records bigint, max_psi double, rmse double, retrain boolean, "
    "rows_before bigint, rows_after bigint"
)
_TRAINING_RESULT_SCHEMA = f"model_name string, version_no bigint, model_family string, run_id string, {_METRICS_SCHEMA}, r2 double"
_RETRAINING_RESULT_SCHEMA = (
    f"{_METRICS_SCHEMA}, production_rmse double, improved boolean"
)
_LIFECYCLE_SCHEMA = f"version_no bigint, phase string, model_family string, stage string, {_METRICS_SCHEMA}, r2 double, {_DECISION_SCHEMA}"


def _create_ingested_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = Workspace.scratch(spark, history=data_dir)
    ingest_initial(table_location(spark, data_dir, "initial_policies"), workspace)
    return workspace


@empty_without_training_data(_TRAINING_RESULT_SCHEMA)
def run_all_training_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the prepare, train, evaluate and register stages, and return a summary of the new version."""
    return create_small_dataframe(
        spark,
        [
            TrainingStages(
                create_training_workspace(spark, data_dir), DEFAULTS
            ).run_all()
        ],
        _TRAINING_RESULT_SCHEMA,
    )


def monitor_retrain_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the holdout data for drift and the production model for degradation, and decide whether to retrain."""
    holdout_location = table_location(spark, data_dir, "holdout_policies")
    return create_small_dataframe(
        spark,
        [
            monitor(
                holdout_location, _create_ingested_workspace(spark, data_dir), DEFAULTS
            )
        ],
        _DECISION_SCHEMA,
    )


def monitor_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift, production model error and the retraining decision for each monthly batch of CSV files.

    A batch that triggers retraining is merged into the training table, so it joins the baseline for later months.
    """
    source = deliveries_location(spark, data_dir)
    workspace = create_training_workspace(spark, data_dir)
    decisions = (
        monitor_deliveries(source, workspace, DEFAULTS)
        if workspace.training_table.rows
        else []
    )
    monthly_rows = (
        {
            **decision,
            "month_start": date(*divmod(decision["batch_no"], 100), 1),
            "rmse": decision["holdout_rmse"],
        }
        for decision in decisions
    )
    return create_small_dataframe(spark, monthly_rows, _MONTHLY_REPORT_SCHEMA)


@empty_without_training_data(_RETRAINING_RESULT_SCHEMA)
def retrain_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the merged initial and holdout data, and evaluate the new model against the production model."""
    workspace = create_training_workspace(spark, data_dir)
    merge_holdout(table_location(spark, data_dir, "holdout_policies"), workspace)
    return create_small_dataframe(
        spark, [retrain(workspace, DEFAULTS)], _RETRAINING_RESULT_SCHEMA
    )


@empty_without_training_data(_LIFECYCLE_SCHEMA)
def run_full_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from file ingestion to production monitoring. Return one row per version registered."""
    source = deliveries_location(spark, data_dir)
    workspace = Workspace.scratch(spark, history=data_dir)
    return create_small_dataframe(
        spark, run_lifecycle(source, workspace, DEFAULTS), _LIFECYCLE_SCHEMA
    )


def continuous_retraining_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the request stream while retraining on feedback as needed. Return one row per cycle."""
    requests, serving_log = (
        read_stream(spark, data_dir, table)
        for table in ("predict_requests", "serving_log")
    )
    return RetrainingLoop(
        requests,
        Posts.read(spark, data_dir),
        serving_log,
        _create_ingested_workspace(spark, data_dir),
        DEFAULTS,
    ).catch_up()
