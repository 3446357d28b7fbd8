"""Online prediction queries and reports on the serving log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewright.operators import serving
from ratewright.operators.frames import project
from ratewright.queries.inputs import load_registry
from ratewright.schema import IMPACTS, PREDICTION
from ratewright.session import new_scratch_location
from ratewright.settings import DEFAULTS
from ratewright.sources.tables import read_stream, read_table
from ratewright.streaming.predictions import (
    DeadLetters,
    Predictions,
    ServingLog,
    VersionedPredictions,
)
from ratewright.streaming.service_metrics import (
    ServiceCounters,
    ServiceHistograms,
    WindowedServiceMetrics,
)


def stream_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid streaming request with the production model, including per-feature impacts."""
    requests = read_stream(spark, data_dir, "predict_requests")
    output_dir = new_scratch_location(spark, "stream")
    responses = Predictions(
        requests, output_dir, load_registry(spark, data_dir), DEFAULTS.model_name
    ).catch_up()
    return project(responses, "request_id", "model_version", PREDICTION, *IMPACTS)


def stream_predict_model_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid streaming request with the version that was in production when it was received."""
    requests = read_stream(spark, data_dir, "predict_requests")
    output_dir = new_scratch_location(spark, "stream")
    return VersionedPredictions(
        requests, output_dir, load_registry(spark, data_dir), DEFAULTS.model_name
    ).catch_up()


def stream_serving_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving log from the request stream, with each call's status, inputs, prediction and explanation."""
    requests = read_stream(spark, data_dir, "predict_requests")
    output_dir = new_scratch_location(spark, "stream")
    return ServingLog(
        requests, output_dir, load_registry(spark, data_dir), DEFAULTS.model_name
    ).catch_up()


def stream_request_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invalid field in the request stream with its rejection reason."""
    job = DeadLetters(
        read_stream(spark, data_dir, "predict_requests"),
        new_scratch_location(spark, "stream"),
    )
    return project(job.catch_up(), "request_id", "field", "reason")


def stream_service_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of requests, errors, rejections and feedback submissions."""
    serving_log, feedback = (
        read_stream(spark, data_dir, table)
        for table in ("serving_log", "feedback_posts")
    )
    return ServiceCounters(
        serving_log, feedback, new_scratch_location(spark, "stream")
    ).catch_up()


def stream_metric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative histograms of latency and predicted charge over the stream of successful calls."""
    return ServiceHistograms(
        read_stream(spark, data_dir, "serving_log"),
        new_scratch_location(spark, "stream"),
    ).catch_up()


def stream_scrape_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, errors, latency and counter values over 15-second tumbling windows."""
    return WindowedServiceMetrics(
        read_stream(spark, data_dir, "serving_log"),
        new_scratch_location(spark, "stream"),
    ).catch_up()


def prediction_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each served prediction for display: dollar amount, risk tier, model label and latency flag."""
    return serving.build_prediction_cards(
        read_table(spark, data_dir, "serving_log"), DEFAULTS.latency_limit_ms
    )


def rank_feature_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each served prediction's feature impacts by magnitude, with display labels and whole-dollar amounts."""
    return serving.rank_feature_impacts(read_table(spark, data_dir, "serving_log"))


def impact_chart_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each served explanation's chart labels: signed dollar impacts and axis bounds in thousands."""
    return serving.format_chart_labels(read_table(spark, data_dir, "serving_log"))


def served_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance for each model version, using the served explanations."""
    return serving.compute_importance_by_version(
        read_table(spark, data_dir, "serving_log")
    )


def risk_tier_by_bmi_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk tier distribution of served predictions for each BMI band."""
    return serving.summarise_risk_tiers_by_bmi_band(
        read_table(spark, data_dir, "serving_log")
    )


def latency_sla_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report latency against the 200 ms SLA by day and model version."""
    return serving.check_latency_limit(
        read_table(spark, data_dir, "serving_log"), DEFAULTS.latency_limit_ms
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily p50, p95 and p99 latency, within a rank error of 0.002."""
    return serving.compute_latency_percentiles(
        read_table(spark, data_dir, "serving_log"), rank_error=0.002
    )


def served_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily calls by served version and production version to detect missed model reloads."""
    periods = load_registry(spark, data_dir).periods(DEFAULTS.model_name)
    return serving.audit_served_versions(
        read_table(spark, data_dir, "serving_log"), DEFAULTS.model_name, periods
    )
