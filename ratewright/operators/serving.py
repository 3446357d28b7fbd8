"""Reports on the prediction serving log. Calls are deduplicated, so each is counted once."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from ratewright.functions.display import (
    bmi_band,
    dollar_text,
    feature_label,
    risk_tier,
    format_signed_dollars,
    format_thousands,
)
from ratewright.functions.numbers import is_present, nearest_whole
from ratewright.functions.sql import literal, struct
from ratewright.functions.traffic import (
    HAS_LATENCY,
    HAS_PREDICTION,
    IS_SUCCESS,
    SERVED_VERSION,
)
from ratewright.operators.drift import compute_drift_scores, fit_baseline
from ratewright.operators.frames import aggregate, project, project_once
from ratewright.operators.quantiles import ValueRange
from ratewright.registry.versions import ProductionPeriod, production_version_expr
from ratewright.schema import PREDICTION

LATENCY_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def deduplicate_calls(log_df: DataFrame, *kept: str, **expressions: str) -> DataFrame:
    """Return one row per call with its ID and the given columns and expressions.

    Duplicate rows are identical, so only the selected columns need to be shuffled.
    """
    return project(log_df, "prediction_id", *kept, **expressions).distinct()


def _get_explained_calls(log_df: DataFrame) -> DataFrame:
    successful_df = project(
        log_df.filter(IS_SUCCESS),
        "prediction_id",
        "feature_importance",
        model_version=SERVED_VERSION,
    )
    return successful_df.dropDuplicates(["prediction_id"])


def build_prediction_cards(log_df: DataFrame, latency_limit_ms: float) -> DataFrame:
    """Build each prediction's display fields: risk tier, formatted charge, model labels and a latency flag."""
    calls_df = deduplicate_calls(
        log_df.filter(HAS_PREDICTION),
        PREDICTION,
        "model_name",
        "model_version",
        "latency_ms",
    )
    return project(
        calls_df,
        "prediction_id",
        risk_tier=risk_tier(PREDICTION),
        charge_text=dollar_text(PREDICTION),
        model_label="replace(model_name, '_', ' ')",
        version_label="concat('v', model_version)",
        latency_ok=f"{is_present('latency_ms')} AND latency_ms < {literal(latency_limit_ms)}",
    )


def _sorted_impacts_expr() -> str:
    """Return SQL that drops entries with no impact and stable-sorts the rest by descending absolute impact."""
    valid_entries = f"filter(feature_importance, entry -> {is_present('entry.impact')})"
    sort_struct = struct(
        {"size": "-abs(entry.impact)", "place": "place", "entry": "entry"}
    )
    return (
        f"sort_array(transform({valid_entries}, (entry, place) -> {sort_struct})).entry"
    )


def format_chart_labels(log_df: DataFrame) -> DataFrame:
    """Format each explained call's chart labels: signed dollar impacts and axis limits in thousands."""
    impacts_df = project_once(
        _get_explained_calls(log_df),
        "prediction_id",
        impacts=f"{_sorted_impacts_expr()}.impact",
    )
    return project(
        impacts_df.filter("array_size(impacts) > 0"),
        "prediction_id",
        impacts_text=f"array_join(transform(impacts, impact -> {format_signed_dollars('impact')}), '; ')",
        lowest_text=format_thousands("array_min(impacts)"),
        highest_text=format_thousands("array_max(impacts)"),
    )


def rank_feature_impacts(log_df: DataFrame) -> DataFrame:
    """Rank each call's features by descending absolute impact, with labels and impacts in whole dollars.

    Ties keep their original order.
    """
    entries_df = _get_explained_calls(log_df).selectExpr(
        "prediction_id", f"posexplode({_sorted_impacts_expr()}) AS (place, entry)"
    )
    return project(
        entries_df,
        "prediction_id",
        impact_rank="place + 1",
        label=feature_label("entry.feature"),
        dollars=nearest_whole("entry.impact"),
    )


def compute_importance_by_version(log_df: DataFrame) -> DataFrame:
    """Rank each model version's features by mean absolute impact, excluding failed (all-zero) explanations."""
    valid_entries = f"filter(feature_importance, entry -> entry.feature IS NOT NULL AND {is_present('entry.impact')})"
    successful_entries = "IF(exists(usable, entry -> entry.impact <> 0), usable, NULL)"
    entries_df = project(
        _get_explained_calls(log_df), "*", usable=valid_entries
    ).selectExpr("model_version", f"inline({successful_entries})")
    means_df = aggregate(
        entries_df,
        "model_version",
        "feature",
        entries="count(*)",
        mean_abs_impact="avg(abs(impact))",
        mean_impact="avg(impact)",
    )
    rank_expr = "row_number() OVER (PARTITION BY model_version ORDER BY mean_abs_impact DESC, feature)"
    return project(means_df, "*", importance_rank=rank_expr)


def summarise_risk_tiers_by_bmi_band(log_df: DataFrame) -> DataFrame:
    """Return the prediction count, share of the band and mean charge for each BMI band and risk tier."""
    calls_df = deduplicate_calls(
        log_df.filter(HAS_PREDICTION), PREDICTION, bmi="inputs.bmi"
    )
    labelled_df = project(
        calls_df, PREDICTION, bmi_band=bmi_band("bmi"), risk_tier=risk_tier(PREDICTION)
    )
    tiers_df = aggregate(
        labelled_df,
        "bmi_band",
        "risk_tier",
        predictions="count(*)",
        mean=f"avg({PREDICTION})",
    )
    share_expr = "predictions / sum(predictions) OVER (PARTITION BY bmi_band)"
    return project(
        tiers_df,
        "bmi_band",
        "risk_tier",
        "predictions",
        share=share_expr,
        mean_charge="mean",
    )


def check_latency_limit(log_df: DataFrame, limit_ms: float) -> DataFrame:
    """Aggregate latency by day and model version, flagging a breach when the mean exceeds ``limit_ms``."""
    calls_df = deduplicate_calls(
        log_df.filter(HAS_LATENCY),
        "latency_ms",
        served_on="date(served_at)",
        model_version=SERVED_VERSION,
    )
    return aggregate(
        calls_df,
        "served_on",
        "model_version",
        calls="count(*)",
        mean_latency_ms="avg(latency_ms)",
        max_latency_ms="max(latency_ms)",
        slow_calls=f"count_if(latency_ms > {literal(limit_ms)})",
        breached=f"avg(latency_ms) > {literal(limit_ms)}",
    )


def compute_latency_percentiles(log_df: DataFrame, rank_error: float) -> DataFrame:
    """Estimate daily median and tail latency within ``rank_error``, using quantile sketches merged across tasks."""
    calls_df = deduplicate_calls(
        log_df.filter(HAS_LATENCY), "latency_ms", served_on="date(served_at)"
    )
    percentiles_expr = f"percentile_approx(latency_ms, {literal(LATENCY_PERCENTILES.values())}, {round(4 / rank_error)})"
    estimates = {
        name: f"{percentiles_expr}[{index}]"
        for index, name in enumerate(LATENCY_PERCENTILES)
    }
    return aggregate(
        calls_df, "served_on", calls="count(*)", max_ms="max(latency_ms)", **estimates
    )


def compute_daily_prediction_drift(
    log_df: DataFrame, baseline_days: int = 7
) -> DataFrame:
    """Compute daily prediction drift scores and ``mean``, using the log's first ``baseline_days`` as the baseline."""
    predictions_df = project(
        log_df.filter(HAS_PREDICTION), "*", served_on="date(served_at)"
    )
    daily_ranges_df = aggregate(
        predictions_df, "served_on", low=f"min({PREDICTION})", high=f"max({PREDICTION})"
    )
    days = daily_ranges_df.orderBy("served_on").take(baseline_days)
    baseline_end = days[0].served_on + timedelta(baseline_days) if days else date.max
    days = [day for day in days if day.served_on < baseline_end]
    ranges = (
        {
            PREDICTION: ValueRange(
                min(day.low for day in days), max(day.high for day in days)
            )
        }
        if days
        else {}
    )
    baseline_df, current_df = (
        deduplicate_calls(
            predictions_df.filter(f"served_at {op} timestamp_ntz '{baseline_end}'"),
            "served_on",
            PREDICTION,
        )
        for op in ("<", ">=")
    )
    return compute_drift_scores(
        current_df, fit_baseline(baseline_df, ranges), "served_on", describe=True
    )


def audit_served_versions(
    log_df: DataFrame, model_name: str, periods: Sequence[ProductionPeriod]
) -> DataFrame:
    """Count a model's successful calls by day, served version and the version in production at the time."""
    model_calls_df = log_df.filter(
        f"{IS_SUCCESS} AND model_name = {literal(model_name)}"
    )
    version_exprs = {
        "served_version": SERVED_VERSION,
        "production_version": production_version_expr("served_at", periods),
    }
    return aggregate(
        deduplicate_calls(model_calls_df, served_on="date(served_at)", **version_exprs),
        "served_on",
        *version_exprs,
        calls="count(*)",
        is_stale="NOT served_version <=> string(production_version)",
    )
