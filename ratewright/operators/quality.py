"""Data quality checks for policy records."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from ratewright.functions.records import (
    CHECKS,
    ERROR,
    IS_VALID_RECORD,
    WARNING,
    Check,
    get_checks_by_name,
    failed_checks,
    is_allowed,
)
from ratewright.functions.sql import any_of, array, case_when, literal
from ratewright.operators.frames import aggregate, aggregate_to_rows, expand, project
from ratewright.schema import CATEGORIES


class QualityCounts(NamedTuple):
    """A table's total and invalid record counts, and the failure count of each check that failed at least once."""

    records: int
    unsound: int
    failures: dict[Check, int]


def compute_quality_counts(records: DataFrame) -> QualityCounts:
    failure_counts_expr = array(f"count_if({check.fails})" for check in CHECKS)
    row = aggregate(
        records,
        records="count(*)",
        unsound=f"count_if(NOT {IS_VALID_RECORD})",
        failed=failure_counts_expr,
    ).first()
    return QualityCounts(
        row.records,
        row.unsound,
        {check: n for check, n in zip(CHECKS, row.failed, strict=True) if n},
    )


def check_counts(records: DataFrame) -> DataFrame:
    """Count failing records in a single pass, returning one row per check."""
    row_exprs = (
        {
            "column_name": literal(check.column),
            "check_name": literal(check.name),
            "severity": literal(check.severity),
            "failed_rows": f"count_if({check.fails})",
            "total_rows": "count(*)",
        }
        for check in CHECKS
    )
    return aggregate_to_rows(records, [], row_exprs)


def with_validation_results(records: DataFrame) -> DataFrame:
    """Add ``errors`` and ``warnings`` columns listing each record's failed checks."""
    return project(
        records, "*", errors=failed_checks(ERROR), warnings=failed_checks(WARNING)
    )


def refused_categories(records: DataFrame) -> DataFrame:
    """Count records and distinct brokers per invalid category value, flagging values that are valid in lowercase."""
    checks = get_checks_by_name("category")
    row_exprs = [
        {
            "column_name": literal(check.column),
            "found": f"IF({check.fails}, {check.column}, NULL)",
        }
        for check in checks
    ]
    invalid_df = records.filter(any_of(check.fails for check in checks))
    invalid_values_df = expand(invalid_df, ["broker_id"], row_exprs).filter(
        "found IS NOT NULL"
    )
    counts_df = aggregate(
        invalid_values_df,
        "column_name",
        "found",
        records="count(*)",
        brokers="count(DISTINCT broker_id)",
    )
    cases = (
        (f"column_name = {literal(column)}", is_allowed(column, "lower(found)"))
        for column in CATEGORIES
    )
    return project(counts_df, "*", case_only=case_when(cases))
