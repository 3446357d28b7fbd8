"""Validate and encode the JSON bodies of prediction requests.

Unlike training record validation, online validation rejects out-of-range numbers, accepts numeric strings and
matches categories case-insensitively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratewright.functions.json_values import (
    json_number,
    json_string,
    parse_members_as_strings,
    parse_object,
)
from ratewright.functions.numbers import is_whole, parse_double
from ratewright.functions.records import FEATURE_EXPRESSIONS, in_range, is_allowed
from ratewright.functions.sql import all_of, array, case_when, literal, struct
from ratewright.operators.frames import project, project_once
from ratewright.schema import (
    CATEGORIES,
    FEATURE_TYPES,
    INPUT_SCHEMA,
    INPUTS,
    RECORD_TYPES,
)


def _has_expected_type(column: str, value_expr: str) -> str:
    return (
        is_whole(value_expr)
        if RECORD_TYPES[column] == "int"
        else f"({value_expr} IS NOT NULL)"
    )


def _is_valid_field(column: str) -> str:
    if column in CATEGORIES:
        return is_allowed(column, column)
    return all_of([_has_expected_type(column, column), in_range(column, column)])


_IS_VALID = f"coalesce({all_of(map(_is_valid_field, INPUTS))}, FALSE)"


def _with_parsed_inputs(requests_df: DataFrame, body_col: str) -> DataFrame:
    """Add ``_members`` (null for a malformed body) and the six inputs as doubles or lowercase strings."""
    parsed_df = project_once(
        requests_df, "*", _members=parse_members_as_strings(body_col, INPUTS)
    )
    input_exprs = {
        column: (
            f"lower(_members.{column})"
            if column in CATEGORIES
            else parse_double(f"_members.{column}")
        )
        for column in INPUTS
    }
    return project_once(parsed_df, "*", **input_exprs)


def encode_request_bodies(
    requests_df: DataFrame, body_col: str, *keep_cols: str
) -> DataFrame:
    """Return ``keep_cols``, ``is_valid`` and the eight encoded features, which are all null for an invalid body.

    ``keep_cols`` may also include ``inputs``, a struct of the six input values of a valid body.
    """
    inputs_expr = f"CAST(IF(is_valid, struct({', '.join(INPUTS)}), NULL) AS struct<{INPUT_SCHEMA}>)"
    validated_df = project(
        project(_with_parsed_inputs(requests_df, body_col), "*", is_valid=_IS_VALID),
        "*",
        inputs=inputs_expr,
    )
    feature_exprs = {
        feature: f"CAST(IF(is_valid, {expression}, NULL) AS {FEATURE_TYPES[feature]})"
        for feature, expression in FEATURE_EXPRESSIONS.items()
    }
    return project(validated_df, *keep_cols, "is_valid", **feature_exprs)


def encode_valid_request_bodies(
    requests_df: DataFrame, body_col: str, *keep_cols: str
) -> DataFrame:
    return (
        encode_request_bodies(requests_df, body_col, *keep_cols)
        .filter("is_valid")
        .drop("is_valid")
    )


def _rejection_reason_expr(column: str) -> str:
    typed_field = f"_typed.{column}"
    if column in CATEGORIES:
        invalid_value_case = (
            f"{json_string(typed_field)} IS NOT NULL",
            "'not_allowed'",
        )
    else:
        invalid_value_case = (
            _has_expected_type(
                column, f"coalesce({column}, {json_number(typed_field)})"
            ),
            "'out_of_range'",
        )
    missing_case = (f"{typed_field} IS NULL AND _members.{column} IS NULL", "'missing'")
    return case_when(
        [(_is_valid_field(column), "NULL"), missing_case, invalid_value_case],
        otherwise="'wrong_type'",
    )


def find_rejected_fields(requests_df: DataFrame, body_col: str) -> DataFrame:
    """Return one row per invalid request and failing ``field``, with the ``reason`` and the original columns."""
    invalid_df = _with_parsed_inputs(requests_df, body_col).filter(f"NOT {_IS_VALID}")
    # Reparse only the few invalid bodies, this time preserving JSON types.
    typed_df = project_once(invalid_df, "*", _typed=parse_object(body_col, INPUTS))
    malformed_expr = array([struct({"field": "'body'", "reason": "'malformed'"})])
    field_errors_expr = array(
        struct({"field": literal(column), "reason": _rejection_reason_expr(column)})
        for column in INPUTS
    )
    field_results_df = typed_df.selectExpr(
        *requests_df.columns,
        f"inline(IF(_members IS NULL, {malformed_expr}, {field_errors_expr}))",
    )
    return field_results_df.filter("reason IS NOT NULL")
