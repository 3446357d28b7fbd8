"""Statistical feature profiles, used as baselines for drift detection."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from ratewright.functions.hashing import content_hash, row_hash
from ratewright.functions.json_values import (
    is_object,
    json_number,
    json_string,
    parse_nested_objects,
)
from ratewright.functions.sql import literal
from ratewright.operators.drift import Baseline, Histogram, count_bins
from ratewright.operators.frames import aggregate_to_rows, project, project_once
from ratewright.operators.quantiles import OrderStatistics, ValueRange
from ratewright.schema import FEATURES, INDICATORS

PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
STATISTICS = ("mean", "variance", "std", "min", "max", *PERCENTILES)
# The quantiles needed to profile each feature.
PROFILE_QUANTILES = dict.fromkeys(FEATURES, tuple(PERCENTILES.values()))

Profile = dict[str, dict[str, Any]]


def profile_features(
    records: DataFrame, order_stats: Mapping[str, OrderStatistics]
) -> Profile:
    """Compute each feature's exact statistics and bin counts from its ``PROFILE_QUANTILES`` and one more pass."""
    value_ranges = {
        feature: order_stats[feature].span
        for feature in FEATURES
        if feature in order_stats
    }
    histograms_df = project(
        count_bins(records, value_ranges, describe=True), "*", std="sqrt(variance)"
    )
    rows_by_feature = {row.feature: row for row in histograms_df.collect()}
    return {
        feature: {
            **{
                name: rows_by_feature[feature][name]
                for name in ("mean", "variance", "std")
            },
            "min": value_range.minimum,
            "max": value_range.maximum,
            **{
                name: order_stats[feature].quantile(probability)
                for name, probability in PERCENTILES.items()
            },
            "count": order_stats[feature].count,
            "bin_counts": rows_by_feature[feature].counts,
        }
        for feature, value_range in value_ranges.items()
    }


def baseline_from_profile(profile: Profile) -> Baseline:
    """Extract baseline histograms from a profile, so that a drift check only needs to read the new data."""
    feature_stats = {
        name: stats for name, stats in profile.items() if not name.startswith("_")
    }
    return {
        name: Histogram(ValueRange(stats["min"], stats["max"]), stats["bin_counts"])
        for name, stats in feature_stats.items()
    }


def compute_approximate_profiles(
    records: DataFrame, group_key: str, rank_error: float
) -> DataFrame:
    """Return one row per group and feature with exact moments, min and max, and quartiles within ``rank_error``."""

    def build_numeric_stats(feature: str) -> dict[str, str]:
        percentiles_expr = f"percentile_approx({feature}, {literal(PERCENTILES.values())}, {round(2 / rank_error)})"
        quartiles = {
            name: f"{percentiles_expr}[{index}]"
            for index, name in enumerate(PERCENTILES)
        }
        return {
            "std": f"stddev_samp({feature})",
            "min": f"min({feature})",
            "max": f"max({feature})",
            **quartiles,
        }

    def build_indicator_stats(feature: str) -> dict[str, str]:
        """Derive the statistics of a binary feature from its mean (the fraction of ones)."""
        mean_expr = f"avg({feature})"
        quartiles = {
            name: f"{mean_expr} > {literal(1 - probability)}"
            for name, probability in PERCENTILES.items()
        }
        std_expr = f"sqrt(try_divide({mean_expr} * (1 - {mean_expr}) * count(*), count(*) - 1))"
        return {
            "std": std_expr,
            "min": f"{mean_expr} = 1",
            "max": f"{mean_expr} > 0",
            **quartiles,
        }

    def build_profile_row(feature: str) -> dict[str, str]:
        stat_exprs = (
            build_indicator_stats(feature)
            if feature in INDICATORS
            else build_numeric_stats(feature)
        )
        double_exprs = {name: f"double({expr})" for name, expr in stat_exprs.items()}
        return {
            "feature": literal(feature),
            "count": "count(*)",
            "mean": f"avg({feature})",
            **double_exprs,
        }

    return aggregate_to_rows(records, [group_key], map(build_profile_row, FEATURES))


def batch_summaries(records: DataFrame) -> DataFrame:
    """Compute statistics per ``batch_no`` and feature that can be merged to profile any set of batches."""
    row_exprs = (
        {
            "feature": literal(feature),
            "n": "count(*)",
            "center": f"avg({feature})",
            "squares": f"var_pop({feature}) * count(*)",
            "low": f"double(min({feature}))",
            "high": f"double(max({feature}))",
            "content": content_hash("row"),
        }
        for feature in FEATURES
    )
    return aggregate_to_rows(
        project(records, "*", row=row_hash(sorted(records.columns))),
        ["batch_no"],
        row_exprs,
    )


def compute_cumulative_profiles(summaries_df: DataFrame) -> DataFrame:
    """Merge ``batch_summaries`` into feature profiles up to and including each batch. A null batch sorts first."""
    window = "OVER (PARTITION BY feature ORDER BY batch_no NULLS FIRST)"
    # Shift by the first batch's mean to avoid catastrophic cancellation in the variance when the mean is large.
    shifted_df = project(summaries_df, "*", shift=f"center - first(center) {window}")
    sum_squares_expr = f"sum(squares + n * shift * shift) {window} - pow(sum(n * shift) {window}, 2) / sum(n) {window}"
    return project(
        shifted_df,
        "batch_no",
        "feature",
        count=f"sum(n) {window}",
        mean=f"sum(n * center) {window} / sum(n) {window}",
        variance=f"try_divide(IF(min(low) {window} < max(high) {window}, {sum_squares_expr}, 0D), sum(n) {window} - 1)",
        min=f"min(low) {window}",
        max=f"max(high) {window}",
    )


def parse_profile_documents(runs_df: DataFrame) -> DataFrame:
    """Parse ``baselines_json`` into one row per run and feature. Fields with the wrong JSON type become null."""
    profiled_df = runs_df.filter("baselines_json IS NOT NULL")
    parsed_df = project_once(
        profiled_df, "run_id", entries=parse_nested_objects("baselines_json")
    )
    metadata_exprs = {
        "row_count": json_number("entries['_meta']['row_count']", "bigint"),
        "source": json_string("entries['_meta']['source']"),
    }
    names_expr = (
        "filter(array_distinct(map_keys(entries)), name -> NOT startswith(name, '_'))"
    )
    features_expr = f"transform({names_expr}, name -> struct(name AS feature, entries[name] AS entry))"
    entries_df = (
        project_once(parsed_df, "*", **metadata_exprs)
        .selectExpr("*", f"inline({features_expr})")
        .filter("entry IS NOT NULL")
    )
    stat_exprs = {name: json_number(f"entry['{name}']") for name in STATISTICS}
    stat_exprs |= {
        "count": json_number("entry['count']", "bigint"),
        **{name: name for name in metadata_exprs},
    }
    return project(entries_df, "run_id", "feature", **stat_exprs)


def find_malformed_profile_documents(runs_df: DataFrame) -> DataFrame:
    """Return runs whose ``baselines_json`` is non-null but is not a single JSON object."""
    malformed_df = runs_df.filter(
        f"baselines_json IS NOT NULL AND NOT {is_object('baselines_json')}"
    )
    return project(malformed_df, "run_id", "baselines_json")
