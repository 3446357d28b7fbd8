"""Outlier capping: clip values to Tukey's fences, 1.5 interquartile ranges (IQR) beyond the quartiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from ratewright.functions.sql import any_of, case_when, literal
from ratewright.operators.frames import (
    aggregate,
    aggregate_to_rows,
    expand,
    project,
    replace_columns,
    unpivot,
)
from ratewright.operators.joins import lookup_join
from ratewright.operators.quantiles import (
    OrderStatistics,
    compute_grouped_quantiles,
    compute_order_statistics,
)
from ratewright.schema import CAPPED_COLUMNS, ID
from ratewright.sources.tables import create_small_dataframe

IQR_MULTIPLIER = 1.5
QUARTILES = (0.25, 0.75)


class Fence(NamedTuple):
    """Inclusive lower and upper bounds for a column. Values outside them are outliers."""

    lower: float
    upper: float

    @classmethod
    def around(cls, statistics: OrderStatistics) -> Fence:
        q1, q3 = map(statistics.quantile, QUARTILES)
        return cls(q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1))

    def excludes(self, value: str) -> str:
        return f"({value} < {literal(self.lower)} OR {value} > {literal(self.upper)})"

    def clip(self, value: str) -> str:
        lower = literal(self.lower)
        upper = literal(self.upper)
        return case_when(
            [(f"{value} < {lower}", lower), (f"{value} > {upper}", upper)],
            otherwise=value,
        )


@dataclass(frozen=True)
class CappingResult:
    """Capped records with their count, fences and column statistics. Both mappings are empty for empty input."""

    records: DataFrame
    count: int
    fences: Mapping[str, Fence]
    statistics: Mapping[str, OrderStatistics]


def apply_fences(records: DataFrame, fences: Mapping[str, Fence]) -> DataFrame:
    return replace_columns(
        records, {column: fence.clip(column) for column, fence in fences.items()}
    )


def cap_outliers(
    records: DataFrame,
    columns: Sequence[str] = CAPPED_COLUMNS,
    also_measure: Mapping[str, Sequence[float]] | None = None,
) -> CappingResult:
    """Compute exact fences for ``columns`` and clip their values.

    ``also_measure`` maps additional columns to quantiles. Their post-capping statistics come from the same passes.
    """
    quantiles = dict(also_measure or {})
    quantiles |= {
        column: (*quantiles.get(column, ()), *QUARTILES) for column in columns
    }
    statistics = compute_order_statistics(records, quantiles)
    fences = {
        column: Fence.around(statistics[column])
        for column in columns
        if column in statistics
    }
    statistics |= {
        column: statistics[column].clipped(*fence) for column, fence in fences.items()
    }
    count = max((stats.count for stats in statistics.values()), default=0)
    return CappingResult(apply_fences(records, fences), count, fences, statistics)


def find_outliers(records: DataFrame, fences: Mapping[str, Fence]) -> DataFrame:
    """Return one row per value outside its column's fence, with its side (low or high) and capped value."""
    if not fences:
        schema = "record_id bigint, column_name string, original double, side string, capped double"
        return create_small_dataframe(records.sparkSession, [], schema)
    outlier_records = records.filter(
        any_of(fence.excludes(column) for column, fence in fences.items())
    )
    projections = [
        {
            "column_name": literal(column),
            "original": column,
            "side": f"IF({column} < {literal(fence.lower)}, 'low', 'high')",
            "capped": fence.clip(column),
        }
        for column, fence in fences.items()
    ]
    return expand(outlier_records, [ID], projections).filter("original <> capped")


def estimate_fences(records: DataFrame, rank_error: float) -> DataFrame:
    """Return approximate quartiles within ``rank_error``, their fences and the exact count of values outside them."""
    statistics = compute_order_statistics(
        records, dict.fromkeys(CAPPED_COLUMNS, QUARTILES), rank_error
    )
    if not statistics:
        fields = "q1 double, q3 double, lower_fence double, upper_fence double"
        return create_small_dataframe(
            records.sparkSession,
            [],
            f"column_name string, records bigint, {fields}, outliers bigint",
        )

    def build_summary_exprs(column: str, stats: OrderStatistics) -> dict[str, str]:
        fence = Fence.around(stats)
        q1, q3 = map(stats.quantile, QUARTILES)
        return {
            "column_name": literal(column),
            "records": "count(*)",
            "q1": literal(q1),
            "q3": literal(q3),
            "lower_fence": literal(fence.lower),
            "upper_fence": literal(fence.upper),
            "outliers": f"count_if({fence.excludes(column)})",
        }

    return aggregate_to_rows(
        records,
        [],
        [build_summary_exprs(column, stats) for column, stats in statistics.items()],
    )


def compute_fences_by_group(records: DataFrame, key: str) -> DataFrame:
    """Compute exact quartiles and fences per group, with counts of the values below and above the fences."""
    keys = [key, "column_no"]
    values = unpivot(records, CAPPED_COLUMNS, key, ID)
    fences = project(
        compute_grouped_quantiles(values, keys, ID, q1=QUARTILES[0], q3=QUARTILES[1]),
        "*",
        lower_fence=f"q1 - {literal(IQR_MULTIPLIER)} * (q3 - q1)",
        upper_fence=f"q3 + {literal(IQR_MULTIPLIER)} * (q3 - q1)",
    )
    aggregates = {
        name: f"any_value({name})"
        for name in ("records", "q1", "q3", "lower_fence", "upper_fence")
    }
    aggregates |= {
        "below": "count_if(value < lower_fence)",
        "above": "count_if(value > upper_fence)",
    }
    summary = aggregate(lookup_join(values, fences, keys, ID), *keys, **aggregates)
    return summary.selectExpr(
        key, f"{literal(CAPPED_COLUMNS)}[column_no] AS column_name", *aggregates
    )
