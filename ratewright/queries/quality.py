"""Data quality checks and outlier detection for policy records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.sql import literal
from ratewright.operators.capping import (
    cap_outliers,
    estimate_fences,
    compute_fences_by_group,
    find_outliers,
)
from ratewright.operators.encoding import encode_valid_records
from ratewright.operators.frames import project, union_all
from ratewright.operators.quality import check_counts, refused_categories
from ratewright.plans.ingestion import validate_and_quarantine
from ratewright.plans.training_table import HOLDOUT, INITIAL
from ratewright.plans.workspace import Workspace
from ratewright.schema import ID
from ratewright.sources.tables import holdout_policies, initial_policies


def _check_both_datasets(
    spark: SparkSession, data_dir: str, check: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    reports = {
        INITIAL: check(initial_policies(spark, data_dir)),
        HOLDOUT: check(holdout_policies(spark, data_dir)),
    }
    return union_all(
        report.selectExpr(f"{literal(name)} AS dataset", "*")
        for name, report in reports.items()
    )


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, out-of-range values and unknown categories per column in both policy tables."""
    report = _check_both_datasets(spark, data_dir, check_counts)
    return Workspace.scratch(spark).output("quality_report").write(report)


def unexpected_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category values that fail validation, with their record and distinct broker counts."""
    return _check_both_datasets(spark, data_dir, refused_categories)


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the holdout records into accepted and quarantined sets, and return those with errors or warnings."""
    records = validate_and_quarantine(
        holdout_policies(spark, data_dir), Workspace.scratch(spark), HOLDOUT
    )
    flagged_records = records.filter("errors <> '' OR warnings <> ''")
    return project(
        flagged_records,
        ID,
        "errors",
        "warnings",
        action="IF(errors = '', 'keep', 'quarantine')",
    )


def iqr_outlier_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the BMI and charges outliers, each with the IQR fence it is capped to."""
    records = encode_valid_records(initial_policies(spark, data_dir), ID)
    return find_outliers(records, cap_outliers(records).fences)


def iqr_fences_by_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact IQR fences per broker and count the values outside them."""
    return compute_fences_by_group(
        encode_valid_records(initial_policies(spark, data_dir), ID, "broker_id"),
        "broker_id",
    )


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate IQR fences from approximate quartiles (rank error 0.001), avoiding the extra passes for exact ones."""
    return estimate_fences(
        encode_valid_records(initial_policies(spark, data_dir)), rank_error=0.001
    )
