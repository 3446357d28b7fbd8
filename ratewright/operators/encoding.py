"""Feature encoding for policy records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratewright.functions.numbers import null_if_missing
from ratewright.functions.records import FEATURE_EXPRESSIONS, IS_VALID_RECORD
from ratewright.functions.sql import case_when, literal
from ratewright.operators.frames import project
from ratewright.operators.joins import lookup_join
from ratewright.operators.ordering import with_running_totals
from ratewright.schema import ID, TARGET


def encode(records: DataFrame, *passthrough: str) -> DataFrame:
    """Select the ``passthrough`` columns, the eight encoded features and the charges. Unusable values become null."""
    return project(
        records,
        *passthrough,
        **FEATURE_EXPRESSIONS,
        **{TARGET: null_if_missing(TARGET)},
    )


def encode_valid_records(records: DataFrame, *passthrough: str) -> DataFrame:
    """Like ``encode``, but for valid records only, so features and charges are never null."""
    return project(
        records.filter(IS_VALID_RECORD),
        *passthrough,
        **{**FEATURE_EXPRESSIONS, "bmi": "bmi", TARGET: TARGET},
    )


def fit_categories(records: DataFrame, column: str) -> DataFrame:
    """Fit a column's one-hot vocabulary: each observed ``category`` with its ``hot_position``.

    Categories are sorted by code point. The first is the reference category, which has no position and encodes as all
    zeros. The vocabulary stays a DataFrame because dirty text can have unbounded cardinality.
    """
    categories = (
        project(records, category=column).filter("category IS NOT NULL").distinct()
    )
    numbered = with_running_totals(categories, [], ["category"], number="1")
    return project(
        numbered, "category", hot_position="IF(number > 1, int(number - 2), NULL)"
    )


def one_hot_encode(records: DataFrame, column: str, vocabulary: DataFrame) -> DataFrame:
    """One-hot encode ``column`` with a fitted ``vocabulary``, in sparse form: the vector's width and non-zero index."""
    width = vocabulary.filter("hot_position IS NOT NULL").count()
    known_categories = project(vocabulary, "*", is_known="TRUE")
    joined = lookup_join(
        project(records, ID, category=column),
        known_categories,
        ["category"],
        ID,
        "left",
    )
    outcomes = {
        "category IS NULL": "'missing'",
        "is_known IS NULL": "'unseen'",
        "hot_position IS NULL": "'reference'",
    }
    return project(
        joined,
        ID,
        width=literal(width),
        outcome=case_when(outcomes.items(), otherwise="'encoded'"),
        hot_position="hot_position",
        hot_column=f"IF(hot_position IS NULL, NULL, concat({literal(column)}, '_', category))",
    )
