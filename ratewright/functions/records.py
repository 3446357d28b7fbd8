"""Row-level validation and feature encoding for policy records."""

from __future__ import annotations

from typing import NamedTuple

from ratewright.functions.numbers import is_present, null_if_missing
from ratewright.functions.sql import all_of, is_in, literal
from ratewright.schema import CATEGORIES, RANGES, RECORD_COLUMNS, REGION_FEATURES

ERROR, WARNING = "error", "warn"


class Check(NamedTuple):
    """A validation rule for a single column. ``fails`` is a SQL predicate that never evaluates to null."""

    column: str
    name: str
    severity: str
    fails: str

    @property
    def label(self) -> str:
        return f"{self.column}:{self.name}"


def in_range(column: str, value: str) -> str:
    low, high = RANGES[column]
    return f"({value} >= {low} AND {value} <= {high})"


def is_allowed(column: str, value: str) -> str:
    return is_in(value, CATEGORIES[column])


def _has_value(column: str) -> str:
    return f"({column} IS NOT NULL)" if column in CATEGORIES else is_present(column)


def _build_column_checks(column: str) -> tuple[Check, Check]:
    has_value = _has_value(column)
    missing_check = Check(column, "missing", ERROR, f"(NOT {has_value})")
    if column in RANGES:
        return missing_check, Check(
            column,
            "range",
            WARNING,
            f"({has_value} AND NOT {in_range(column, column)})",
        )
    return missing_check, Check(
        column, "category", ERROR, f"({has_value} AND NOT {is_allowed(column, column)})"
    )


CHECKS = tuple(
    check for column in RECORD_COLUMNS for check in _build_column_checks(column)
)

IS_COMPLETE = all_of(map(_has_value, RECORD_COLUMNS))
# A record is valid if it has no errors. Out-of-range numbers only produce warnings.
IS_VALID_RECORD = all_of(
    [IS_COMPLETE, *(is_allowed(column, column) for column in CATEGORIES)]
)


def get_checks_by_name(name: str) -> list[Check]:
    return [check for check in CHECKS if check.name == name]


def failed_checks(severity: str) -> str:
    """A record's failed checks of one severity, such as 'sex:category,bmi:missing'."""
    labels = (
        f"IF({check.fails}, {literal(check.label)}, NULL)"
        for check in CHECKS
        if check.severity == severity
    )
    return f"concat_ws(',', {', '.join(labels)})"


# Feature encoding expressions shared by training, batch scoring and serving.
FEATURE_EXPRESSIONS = {
    "age": "age",
    "sex": "CASE sex WHEN 'female' THEN 1 WHEN 'male' THEN 0 END",
    "bmi": null_if_missing("bmi"),
    "children": "children",
    "smoker": "CASE smoker WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END",
    **{
        feature: f"int(region <=> {literal(region)})"
        for feature, region in REGION_FEATURES.items()
    },
}
