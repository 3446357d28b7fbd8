"""Queries on ground-truth feedback: the actual charges that clients report after a prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewright.operators import feedback
from ratewright.operators.frames import project
from ratewright.plans.workspace import Workspace
from ratewright.queries.inputs import load_registry
from ratewright.schema import FEATURES, ID, TARGET
from ratewright.session import new_scratch_location
from ratewright.settings import DEFAULTS
from ratewright.sources.tables import read_stream, read_table
from ratewright.streaming.feedback import (
    CurrentCharges,
    FeedbackLog,
    FeedbackPairs,
    PerformanceDecay,
    Posts,
)

_SOURCE_TABLES = ("feedback_posts", "serving_log")


def feedback_accuracy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling 7-day error metrics from feedback."""
    return feedback.compute_daily_accuracy(
        read_table(spark, data_dir, "feedback_posts")
    )


def feedback_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each feedback post is valid and matches a served prediction."""
    return feedback.reconcile_feedback(
        *(read_table(spark, data_dir, table) for table in _SOURCE_TABLES)
    )


def feedback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each day's predictions that received feedback, and the mean time to first feedback."""
    return feedback.compute_daily_coverage(
        *(read_table(spark, data_dir, table) for table in _SOURCE_TABLES)
    )


def feedback_to_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract labelled records from feedback and write them as a batch that can be merged into the training table."""
    batch = feedback.to_training_batch(
        feedback.extract_labelled_records(
            read_table(spark, data_dir, "feedback_posts")
        ),
        1,
    )
    written = Workspace.scratch(spark).output("feedback_batch").write(batch)
    return project(
        written.withColumnRenamed(ID, "post_id"),
        "prediction_id",
        "post_id",
        *FEATURES,
        TARGET,
    )


def stream_feedback_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid feedback posts and their absolute errors to an append-only log."""
    return FeedbackLog(
        read_stream(spark, data_dir, "feedback_posts"),
        new_scratch_location(spark, "stream"),
    ).catch_up()


def stream_feedback_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest actual charge for each prediction, so that corrections replace earlier posts."""
    return CurrentCharges(
        read_stream(spark, data_dir, "feedback_posts"),
        new_scratch_location(spark, "stream"),
    ).catch_up()


def stream_feedback_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each actual charge to its prediction and model version, if served within the preceding 7 days."""
    posts = Posts.read(spark, data_dir)
    calls = read_stream(spark, data_dir, "serving_log")
    return FeedbackPairs(posts, calls, new_scratch_location(spark, "stream")).catch_up()


def stream_performance_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each served version's live RMSE, and flag it if over 10% above the RMSE logged by its training run."""
    posts = Posts.read(spark, data_dir)
    calls = read_stream(spark, data_dir, "serving_log")
    job = PerformanceDecay(
        posts,
        calls,
        new_scratch_location(spark, "stream"),
        load_registry(spark, data_dir),
        DEFAULTS,
    )
    return job.catch_up()
