"""Aggregate feedback posts that report actual charges, and match them to prediction calls.

Prediction ids are entered by callers, so a placeholder id can cause arbitrary data skew. Posts are therefore
either reduced by partial aggregation or joined with a salted key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratewright.functions.numbers import null_if_missing
from ratewright.functions.sql import case_when
from ratewright.functions.traffic import IS_SUCCESS, IS_VALID_FEEDBACK
from ratewright.operators.frames import aggregate, project, union_all
from ratewright.operators.joins import find_hot_keys, salted_join
from ratewright.operators.requests import encode_valid_request_bodies
from ratewright.operators.serving import deduplicate_calls
from ratewright.schema import FEATURES, ID, PREDICTION, TARGET

_CALL_KEY = ["prediction_id"]


def compute_daily_accuracy(posts_df: DataFrame) -> DataFrame:
    """Compute daily error metrics and the trailing 7-day mean absolute error from valid posts."""
    errors_df = project(
        posts_df.filter(IS_VALID_FEEDBACK),
        received_on="date(received_at)",
        error=f"{PREDICTION} - actual_charge",
    )
    daily_df = aggregate(
        errors_df,
        "received_on",
        posts="count(*)",
        mae="avg(abs(error))",
        rmse="sqrt(avg(error * error))",
        bias="avg(error)",
    )
    # An unpartitioned window is safe here: there is only one row per calendar day.
    window_7d = "OVER (ORDER BY unix_date(received_on) RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)"
    return project(
        daily_df, "*", mae_7d=f"sum(mae * posts) {window_7d} / sum(posts) {window_7d}"
    )


def reconcile_feedback(posts_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Reconcile posts against the prediction log and return each post's ``outcome``.

    Matched posts also get the model version and the difference between the reported and served predictions.
    """
    validated_df = project(
        posts_df,
        "post_id",
        "prediction_id",
        "received_at",
        PREDICTION,
        is_valid=IS_VALID_FEEDBACK,
    )
    calls_df = deduplicate_calls(
        log_df,
        "served_at",
        "http_status",
        "model_version",
        served_charge=null_if_missing(PREDICTION),
    )
    joined_df = salted_join(validated_df, calls_df, _CALL_KEY, "post_id", "left")
    failure_cases = {
        "NOT is_valid": "'invalid'",
        "served_at IS NULL": "'unknown_prediction'",
        f"NOT {IS_SUCCESS}": "'not_answered'",
        "received_at < served_at": "'before_prediction'",
    }
    return project(
        project(
            joined_df,
            "*",
            outcome=case_when(failure_cases.items(), otherwise="'matched'"),
        ),
        "post_id",
        "outcome",
        model_version="IF(outcome = 'matched', model_version, NULL)",
        charge_gap=f"IF(outcome = 'matched', {PREDICTION} - served_charge, NULL)",
    )


def match_posts_to_calls(posts_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Join valid posts to successful calls on prediction id, dropping posts received before ``served_at``."""
    calls_df = deduplicate_calls(log_df.filter(IS_SUCCESS), "served_at")
    joined_df = salted_join(
        posts_df.filter(IS_VALID_FEEDBACK),
        calls_df,
        _CALL_KEY,
        "post_id",
        salting=find_hot_keys(posts_df, _CALL_KEY),
    )
    return joined_df.filter("received_at >= served_at")


def compute_daily_coverage(posts_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Compute the fraction of each day's predictions that received feedback, and the mean time to first feedback."""
    wait_hours_expr = "CAST(min(received_at) - served_at AS DECIMAL(18, 6)) / 3600D"
    labelled_df = aggregate(
        match_posts_to_calls(posts_df, log_df),
        "prediction_id",
        "served_at",
        n="count(*)",
        wait=wait_hours_expr,
    )
    calls_df = union_all(
        [labelled_df, deduplicate_calls(log_df.filter(IS_SUCCESS), "served_at")]
    )
    return aggregate(
        project(calls_df, "*", served_on="date(served_at)"),
        "served_on",
        predictions="count_if(n IS NULL)",
        with_feedback="count(n)",
        posts="coalesce(sum(n), 0)",
        coverage="count(n) / count_if(n IS NULL)",
        mean_wait_hours="avg(wait)",
    )


def get_latest_per_prediction(posts_df: DataFrame, *value_cols: str) -> DataFrame:
    """Return ``received_at``, ``post_id`` and ``value_cols`` from the latest post for each prediction id."""
    latest_df = aggregate(
        posts_df,
        "prediction_id",
        post=f"max(struct(received_at, post_id, {', '.join(value_cols)}))",
    )
    return latest_df.selectExpr("prediction_id", "post.*")


def extract_labelled_records(posts_df: DataFrame) -> DataFrame:
    """Return the features and actual charge from each prediction id's latest valid post with valid features."""
    valid_df = project(
        posts_df.filter(IS_VALID_FEEDBACK), "*", **{TARGET: "actual_charge"}
    )
    encoded_df = encode_valid_request_bodies(
        valid_df, "input_features", "prediction_id", "received_at", "post_id", TARGET
    )
    return get_latest_per_prediction(encoded_df, *FEATURES, TARGET)


def to_training_batch(labelled_df: DataFrame, batch_no: int) -> DataFrame:
    """Convert ``extract_labelled_records`` output to the training table schema, using the post id as the record id."""
    return labelled_df.selectExpr(
        f"post_id AS {ID}",
        f"int({batch_no}) AS batch_no",
        "prediction_id",
        *FEATURES,
        TARGET,
    )
