"""DataFrame projection, aggregation and reshaping helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ratewright.functions.sql import alias_expressions, array, quoted, struct

SUMMARY_ROW_LIMIT = 1_000_000


def columns(expressions: Mapping[str, str]) -> list[Column]:
    return [F.expr(expression) for expression in alias_expressions(expressions)]


def project(df: DataFrame, *kept: str, **expressions: str) -> DataFrame:
    """Select the ``kept`` columns (``"*"`` for all), followed by aliased SQL expressions."""
    return df.selectExpr(
        *(name if name == "*" else quoted(name) for name in kept),
        *alias_expressions(expressions),
    )


def project_once(df: DataFrame, *kept: str, **expressions: str) -> DataFrame:
    """Select columns like ``project``, but evaluate expensive expressions only once per row.

    The optimizer inlines a plain projection into every downstream filter that uses it. A generator prevents this.
    """
    return df.selectExpr(*kept, f"inline({array([struct(expressions)])})")


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace the columns named in ``expressions``, preserving column order."""
    return df.selectExpr(
        *alias_expressions(
            {name: expressions.get(name, quoted(name)) for name in df.columns}
        )
    )


def aggregate(df: DataFrame, *keys: str, **aggregates: str) -> DataFrame:
    """Compute named SQL aggregates grouped by ``keys``, or globally if no keys are given."""
    if not keys:
        return project(df, **aggregates)
    return df.groupBy(*keys).agg(*columns(aggregates))


def expand(
    df: DataFrame, kept: Sequence[str], row_exprs: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Explode each input row into one row per column-to-expression mapping in ``row_exprs``."""
    return df.selectExpr(*kept, f"inline({array(map(struct, row_exprs))})")


def aggregate_to_rows(
    df: DataFrame, keys: Sequence[str], row_exprs: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Aggregate once, then explode each group into one row per column-to-aggregate mapping in ``row_exprs``."""
    return aggregate(df, *keys, _rows=array(map(struct, row_exprs))).selectExpr(
        *keys, "inline(_rows)"
    )


def unpivot(df: DataFrame, value_cols: Iterable[str], *kept: str) -> DataFrame:
    """Unpivot numeric columns into rows of ``column_no`` (the index in ``value_cols``) and ``value``."""
    values_expr = array(f"double({quoted(name)})" for name in value_cols)
    return df.selectExpr(
        *kept, f"posexplode(CAST({values_expr} AS array<double>)) AS (column_no, value)"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def collect_summary(summary_df: DataFrame) -> list[Row]:
    """Collect a summary by batch, day or version to the driver, raising if it exceeds ``SUMMARY_ROW_LIMIT`` rows."""
    rows = summary_df.limit(SUMMARY_ROW_LIMIT + 1).collect()
    if len(rows) > SUMMARY_ROW_LIMIT:
        raise ValueError(
            f"a summary of {', '.join(summary_df.columns)} has over {SUMMARY_ROW_LIMIT} rows"
        )
    return rows
