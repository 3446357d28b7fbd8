"""Drift detection for new records, live traffic and predictions, using the Population Stability Index (PSI)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewright.operators import drift
from ratewright.operators.encoding import encode
from ratewright.operators.frames import project
from ratewright.operators.serving import compute_daily_prediction_drift
from ratewright.plans.backlog import catch_up
from ratewright.plans.monitoring import report_drift
from ratewright.plans.workspace import Workspace
from ratewright.queries.inputs import (
    load_baseline_features,
    empty_without_training_data,
    sound_holdout,
    create_training_workspace,
)
from ratewright.schema import ID
from ratewright.session import new_scratch_location
from ratewright.settings import DEFAULTS
from ratewright.sources.tables import (
    holdout_policies,
    initial_policies,
    read_stream,
    read_table,
    create_small_dataframe,
    table_location,
)
from ratewright.streaming.drift import DailyDrift, DriftGauge

_IS_DRIFTED = drift.is_drifted(DEFAULTS.psi_threshold)
_BATCH_DECISION_SCHEMA = "batch_no int, max_psi double, merged boolean, rows_before bigint, rows_after bigint"


def _baseline(spark: SparkSession, data_dir: str) -> drift.Baseline:
    return drift.fit_training_baseline(initial_policies(spark, data_dir))


def drift_bin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and holdout counts for each feature and histogram bin."""
    return drift.align_histograms(
        encode(holdout_policies(spark, data_dir)), _baseline(spark, data_dir)
    )


def psi_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's PSI between training and holdout data, with its severity and the overall drift flag."""
    holdout = encode(holdout_policies(spark, data_dir))
    report = report_drift(
        holdout,
        _baseline(spark, data_dir),
        Workspace.scratch(spark),
        DEFAULTS.psi_threshold,
    )
    rows = (
        {**report, "feature": feature, **score}
        for feature, score in report["scores"].items()
    )
    schema = "feature string, psi double, level string, new_missing bigint, new_outside bigint, drift_detected boolean"
    return create_small_dataframe(spark, rows, schema)


def psi_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI per feature and holdout batch, along with the first batch in which each feature drifted."""
    holdout = encode(holdout_policies(spark, data_dir), "batch_no")
    scores = drift.compute_drift_scores(holdout, _baseline(spark, data_dir), "batch_no")
    first_drifted = (
        f"min(IF({_IS_DRIFTED}, batch_no, NULL)) OVER (PARTITION BY feature)"
    )
    return project(
        scores,
        "batch_no",
        "feature",
        "records",
        "psi",
        drifted=_IS_DRIFTED,
        first_drifted_batch=first_drifted,
    )


def psi_by_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature PSI between each broker's own training and holdout records."""
    training = load_baseline_features(spark, data_dir, ID, "broker_id")
    holdout = encode(holdout_policies(spark, data_dir), ID, "broker_id")
    return project(
        drift.compute_drift_by_group(training, holdout, "broker_id"),
        "*",
        drifted=_IS_DRIFTED,
    )


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily PSI of served predictions against the serving log's first week. No labels are required."""
    scores = compute_daily_prediction_drift(read_table(spark, data_dir, "serving_log"))
    return project(
        scores,
        "served_on",
        predictions="records",
        mean_charge="mean",
        psi="psi",
        drifted=_IS_DRIFTED,
    )


def drift_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the drift check on a different schema, comparing line items shipped before and since 1 July 2000."""
    items = spark.read.parquet(table_location(spark, data_dir, "lineitem").path)
    baseline, current = (
        items.filter(f"l_shipdate {operator} '2000-07-01'") for operator in ("<", ">=")
    )
    return project(
        drift.compute_table_drift(baseline, current, target="l_extendedprice"),
        "feature",
        baseline_values="aggregate(baseline_counts, 0L, (so_far, n) -> so_far + n)",
        new_values="records - missing - outside",
        psi="psi",
        drifted=_IS_DRIFTED,
    )


@empty_without_training_data(_BATCH_DECISION_SCHEMA)
def catch_up_drift_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the holdout batches in order, merging each drifted batch before checking the next."""
    batches = sound_holdout(spark, data_dir, ID, "batch_no")
    decisions = catch_up(
        batches, create_training_workspace(spark, data_dir), DEFAULTS.psi_threshold
    )
    return create_small_dataframe(spark, decisions, _BATCH_DECISION_SCHEMA)


def stream_daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily PSI per feature from the request stream."""
    requests = read_stream(spark, data_dir, "predict_requests")
    folder = new_scratch_location(spark, "stream")
    return DailyDrift(
        requests, folder, lambda: _baseline(spark, data_dir), DEFAULTS.psi_threshold
    ).catch_up()


def stream_drift_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's drift score for the latest day in the serving log stream."""
    calls = read_stream(spark, data_dir, "serving_log")
    folder = new_scratch_location(spark, "stream")
    return DriftGauge(calls, folder, lambda: _baseline(spark, data_dir)).catch_up()
