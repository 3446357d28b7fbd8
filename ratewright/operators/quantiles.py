"""Exact quantiles without a global sort or a shuffle to a single task.

Spark's ``percentile`` keeps every distinct value of a group in one buffer. This module instead builds a histogram
with order-preserving buckets, locates the bucket containing each target rank, and refines only that bucket.
Quantiles are interpolated linearly between the two values around position ``p * (n - 1)``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ratewright.functions.numbers import is_present
from ratewright.functions.sql import any_of, is_in, literal, quoted
from ratewright.operators.frames import aggregate, expand, project, unpivot
from ratewright.operators.joins import lookup_join
from ratewright.operators.ordering import with_running_totals

_LOG_SCALE_EXPR = "signum(value) * log1p(abs(value))"
# First-pass buckets are about 0.1% wide. They need no precomputed range, and 1.5 million of them cover all doubles.
_BUCKET_EXPR = f"floor({_LOG_SCALE_EXPR} * 1024)"
# Grouped quantiles use wider buckets so that even small groups have fewer buckets than values.
_GROUP_BUCKET_EXPR = f"floor({_LOG_SCALE_EXPR} * 32)"
# Each refinement pass splits a bucket into this many equal-width sub-buckets, or into its distinct values
# if it has at most this many rows.
_SLICES = 2**16


class ValueRange(NamedTuple):
    """The minimum and maximum of a column."""

    minimum: float
    maximum: float

    def including(self, *values: float) -> ValueRange:
        return ValueRange(min(self.minimum, *values), max(self.maximum, *values))


@dataclass(frozen=True)
class OrderStatistics:
    """A column's value count and its values at selected zero-based ranks, including the minimum and maximum."""

    count: int
    values: Mapping[int, float]

    @property
    def span(self) -> ValueRange:
        return ValueRange(self.values[0], self.values[self.count - 1])

    def quantile(self, probability: float) -> float:
        position = probability * (self.count - 1)
        lower = self.values[math.floor(position)]
        upper = self.values[math.ceil(position)]
        return lower + (upper - lower) * (position - math.floor(position))

    def clipped(self, low: float, high: float) -> OrderStatistics:
        """Return the statistics of the clipped column. Clipping preserves order, so no rescan is needed."""
        return OrderStatistics(
            self.count,
            {rank: min(max(value, low), high) for rank, value in self.values.items()},
        )


class _Bracket(NamedTuple):
    """A column's interval ``[low, high]``, containing ``size`` values and preceded by ``before`` smaller values."""

    column: str
    low: float
    high: float
    before: int
    size: int

    @property
    def contains(self) -> str:
        return f"{quoted(self.column)} BETWEEN {literal(self.low)} AND {literal(self.high)}"

    @property
    def slice_key(self) -> str:
        fraction_expr = f"({quoted(self.column)} - {literal(self.low)}) / {literal(self.high - self.low)}"
        bucket_expr = (
            f"floor({fraction_expr} * {_SLICES})"
            if self.size > _SLICES
            else quoted(self.column)
        )
        return f"IF({self.contains}, double({bucket_expr}), NULL)"


def _count_buckets(bucketed_df: DataFrame) -> dict[int, pd.DataFrame]:
    counts_df = aggregate(
        bucketed_df,
        "column_no",
        "bucket",
        n="count(*)",
        low="min(value)",
        high="max(value)",
    )
    return dict(
        list(counts_df.toArrow().to_pandas().sort_values("bucket").groupby("column_no"))
    )


def _build_initial_histograms(
    df: DataFrame, names: Sequence[str], bucket: str
) -> dict[str, pd.DataFrame]:
    bucketed_df = project(
        unpivot(df, names).where(is_present("value")), "*", bucket=bucket
    )
    return {
        names[index]: buckets for index, buckets in _count_buckets(bucketed_df).items()
    }


def _refine_histograms(
    df: DataFrame, brackets: Sequence[_Bracket]
) -> dict[_Bracket, pd.DataFrame]:
    candidates_df = df.where(any_of(bracket.contains for bracket in brackets))
    row_exprs = [
        {
            "column_no": str(index),
            "value": f"double({quoted(bracket.column)})",
            "bucket": bracket.slice_key,
        }
        for index, bracket in enumerate(brackets)
    ]
    histograms = _count_buckets(
        expand(candidates_df, [], row_exprs).where("bucket IS NOT NULL")
    )
    return {brackets[index]: buckets for index, buckets in histograms.items()}


def _find_rank_bracket(
    column: str, rank: int, buckets: pd.DataFrame, before: int = 0, slack: float = 0
) -> _Bracket:
    """Find the bucket containing ``rank``, narrowed to its min or max if the rank is within ``slack`` of that end."""
    cumulative_counts = before + buckets["n"].to_numpy().cumsum()
    index = int(np.searchsorted(cumulative_counts, rank, side="right"))
    start_rank = int(cumulative_counts[index - 1]) if index else before
    low = float(buckets["low"].iloc[index])
    high = float(buckets["high"].iloc[index])
    if rank - start_rank <= slack:
        high = low
    elif cumulative_counts[index] - 1 - rank <= slack:
        low = high
    return _Bracket(
        column, low, high, start_rank, int(cumulative_counts[index]) - start_rank
    )


def _resolve_brackets(
    df: DataFrame, brackets: Mapping[tuple[str, int], _Bracket]
) -> dict[tuple[str, int], float]:
    """Refine each (column, rank) bracket until it contains one distinct value. All brackets share each pass."""
    refined = dict(brackets)
    while unresolved := {
        target: bracket
        for target, bracket in refined.items()
        if bracket.low < bracket.high
    }:
        histograms = _refine_histograms(df, sorted(set(unresolved.values())))
        for (column, rank), bracket in unresolved.items():
            refined[column, rank] = _find_rank_bracket(
                column, rank, histograms[bracket], bracket.before
            )
    return {target: bracket.low for target, bracket in refined.items()}


def _get_bounding_ranks(probabilities: Sequence[float], count: int) -> set[int]:
    positions = [probability * (count - 1) for probability in (0, *probabilities, 1)]
    return {*map(math.floor, positions), *map(math.ceil, positions)}


def compute_order_statistics(
    df: DataFrame,
    probabilities_by_column: Mapping[str, Sequence[float]],
    rank_error: float = 0.0,
) -> dict[str, OrderStatistics]:
    """Compute order statistics for each column's requested quantiles, exactly unless ``rank_error`` is positive.

    This typically takes two passes, and three suffice for 10^12 distinct values from a smooth distribution. With
    a rank error of 0.001, one is usually enough. Each pass collects only histograms. Missing values are ignored,
    and columns with no values are omitted.
    """
    quantile_col_indices = [
        index
        for index, probabilities in enumerate(probabilities_by_column.values())
        if probabilities
    ]
    histograms = _build_initial_histograms(
        df,
        list(probabilities_by_column),
        f"IF({is_in('column_no', quantile_col_indices)}, {_BUCKET_EXPR}, 0)",
    )
    counts = {column: int(buckets["n"].sum()) for column, buckets in histograms.items()}
    ranks = {
        column: _get_bounding_ranks(probabilities_by_column[column], count)
        for column, count in counts.items()
    }
    brackets = {
        (column, rank): _find_rank_bracket(
            column, rank, histograms[column], slack=rank_error * count
        )
        for column, count in counts.items()
        for rank in ranks[column]
    }
    values = _resolve_brackets(df, brackets)
    return {
        column: OrderStatistics(
            count, {rank: values[column, rank] for rank in ranks[column]}
        )
        for column, count in counts.items()
    }


def compute_column_ranges(df: DataFrame, names: Sequence[str]) -> dict[str, ValueRange]:
    """Return the minimum and maximum of each named column, omitting columns with no values."""
    return {
        name: stats.span
        for name, stats in compute_order_statistics(
            df, dict.fromkeys(names, ())
        ).items()
    }


def compute_cut_points(
    df: DataFrame, names: Sequence[str], bins: int
) -> dict[str, np.ndarray]:
    """Compute cut points between values that split each column into at most ``bins`` roughly equal-frequency bins."""
    cut_points = {}
    for name, buckets in _build_initial_histograms(df, names, _BUCKET_EXPR).items():
        midpoints = (
            buckets["high"].to_numpy()[:-1] / 2 + buckets["low"].to_numpy()[1:] / 2
        )
        if len(midpoints) >= bins:
            cumulative_counts = buckets["n"].to_numpy().cumsum()
            cut_indices = np.searchsorted(
                cumulative_counts, cumulative_counts[-1] * np.arange(1, bins) / bins
            )
            midpoints = midpoints[
                np.unique(np.minimum(cut_indices, len(midpoints) - 1))
            ]
        cut_points[name] = midpoints
    return cut_points


def compute_grouped_quantiles(
    df: DataFrame, keys: Sequence[str], row_id_col: str, **quantiles: float
) -> DataFrame:
    """Compute exact named quantiles of the ``value`` column for any number of groups of any size.

    Returns one row per group with the keys, the ``records`` count and the quantiles. The ``value`` column must
    not contain missing values.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    positions = {
        name: f"({literal(probability)} * (records - 1))"
        for name, probability in quantiles.items()
    }
    bucketed_df = project(df, *keys, row_id_col, "value", bucket=_GROUP_BUCKET_EXPR)
    histogram_df = project(
        aggregate(bucketed_df, *keys, "bucket", n="count(*)"),
        "*",
        before=f"sum(n) OVER ({partition_clause} ORDER BY bucket) - n",
        records=f"sum(n) OVER ({partition_clause})",
    )
    contains_rank = any_of(
        f"ceil({position}) >= before AND floor({position}) < before + n"
        for position in positions.values()
    )
    candidates_df = lookup_join(
        bucketed_df,
        histogram_df.where(contains_rank).drop("n"),
        [*keys, "bucket"],
        row_id_col,
    )
    value_counts_df = aggregate(
        candidates_df, *keys, "bucket", "before", "records", "value", n="count(*)"
    )
    ranked_df = with_running_totals(
        value_counts_df, [*keys, "bucket"], ["value"], through="n"
    )

    def build_quantile_expr(position: str) -> str:
        lower, upper = (
            f"min(IF(before + through > {round_fn}({position}), value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"

    return aggregate(
        ranked_df,
        *keys,
        "records",
        **{name: build_quantile_expr(position) for name, position in positions.items()},
    )
