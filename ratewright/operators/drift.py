"""Drift detection: compare histograms on a baseline's bin edges using the Population Stability Index (PSI).

All columns are binned in one pass, and only their counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, NumericType

from ratewright.functions.bins import (
    NUM_BINS,
    MISSING,
    OUTSIDE,
    bin_number,
    bin_edge_exprs,
    compute_bin_edges,
    outer_edge_exprs,
    psi,
)
from ratewright.functions.sql import array, case_when, literal, quoted, typed_literal
from ratewright.operators.capping import cap_outliers
from ratewright.operators.encoding import encode_valid_records
from ratewright.operators.frames import aggregate, project, union_all, unpivot
from ratewright.operators.joins import lookup_join
from ratewright.operators.quantiles import ValueRange, compute_column_ranges
from ratewright.schema import FEATURES, ID

# A PSI between this value and the alert threshold is classified as moderate drift.
MODERATE_PSI = 0.1

# Compute the variance from offsets to the minimum to preserve precision when the mean is large.
_BIN_AGGREGATES = {
    "total": "sum(value)",
    "distances": "sum(distance)",
    "squares": "sum(distance * distance)",
    "least": "min(value)",
    "greatest": "max(value)",
}
_COLUMN_AGGREGATES = {
    "mean": "sum(total) / sum(n)",
    "variance": "try_divide(sum(squares) - sum(distances) * sum(distances) / sum(n), sum(n) - 1)",
    "least": "min(least)",
    "greatest": "max(greatest)",
}


class Histogram(NamedTuple):
    """A column's value range and its bin counts over that range."""

    span: ValueRange
    counts: Sequence[int]

    def plus(self, counts: Sequence[int]) -> Histogram:
        return Histogram(
            self.span,
            [
                current + added
                for current, added in zip(self.counts, counts, strict=True)
            ],
        )


Baseline = Mapping[str, Histogram]


def get_baseline_spans(baseline: Baseline) -> dict[str, ValueRange]:
    return {feature: histogram.span for feature, histogram in baseline.items()}


def is_drifted(threshold: float) -> str:
    return f"(psi >= {literal(threshold)})"


def _counts(condition: str = "TRUE") -> str:
    return array(
        f"sum(IF(bin = {bin_no} AND {condition}, n, 0))" for bin_no in range(NUM_BINS)
    )


def _lookup_by_column(values: Iterable[Any], dtype: str) -> str:
    """Build a SQL expression that indexes the per-column ``values`` by the row's ``column_no``."""
    return f"{typed_literal(list(values), f'array<{dtype}>')}[column_no]"


def _unpivot_and_bin(
    df: DataFrame, spans: Mapping[str, ValueRange], keys: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per value, with ``column_no``, ``bin``, ``value`` and its ``distance`` from the minimum."""
    columns = {f"_{index}": quoted(name) for index, name in enumerate(spans)}
    edges = (list(map(literal, compute_bin_edges(*span))) for span in spans.values())
    bins = f"posexplode(CAST({array(map(bin_number, columns, edges))} AS array<int>)) AS (column_no, bin)"
    value = case_when(
        ((f"column_no = {index}", name) for index, name in enumerate(columns)),
        otherwise="0D",
    )
    minimum = _lookup_by_column((span.minimum for span in spans.values()), "double")
    binned = project(df, *keys, **columns).selectExpr("*", bins)
    return project(
        binned, *keys, "column_no", "bin", value=value, distance=f"value - {minimum}"
    )


def count_bins(
    df: DataFrame, spans: Mapping[str, ValueRange], *keys: str, describe: bool = False
) -> DataFrame:
    """Compute a histogram for each column in ``spans``, grouped by ``keys``.

    Each row has the ``feature`` name, bin ``counts``, number of ``records``, and counts of values ``missing`` or
    ``outside`` the range. Without keys, every column gets a row even for empty input. For columns without missing
    values, ``describe`` adds the ``mean``, sample ``variance``, ``least`` and ``greatest`` in the same pass.
    """
    bin_aggs = {"n": "count(*)"}
    column_aggs = {
        "feature": _lookup_by_column(spans, "string"),
        "counts": _counts(),
        "records": "sum(n)",
        "missing": f"sum(IF(bin = {MISSING}, n, 0))",
        "outside": f"sum(IF(bin = {OUTSIDE}, n, 0))",
    }
    if describe:
        bin_aggs = bin_aggs | _BIN_AGGREGATES
        column_aggs = column_aggs | _COLUMN_AGGREGATES
    bins = aggregate(
        _unpivot_and_bin(df, spans, keys), *keys, "column_no", "bin", **bin_aggs
    )
    if not keys:
        zero_counts = project(
            df.sparkSession.range(0, len(spans), 1, 1), column_no="int(id)", n="0L"
        )
        bins = union_all([bins, zero_counts])
    return aggregate(bins, *keys, "column_no", **column_aggs)


def fit_baseline(df: DataFrame, spans: Mapping[str, ValueRange]) -> Baseline:
    counts = dict(count_bins(df, spans).select("feature", "counts").collect())
    return {
        feature: Histogram(span, counts[feature]) for feature, span in spans.items()
    }


def fit_training_baseline(records: DataFrame) -> Baseline:
    """Compute feature histograms with the same preprocessing as training: valid records only, with BMI capped."""
    capped = cap_outliers(
        encode_valid_records(records), ["bmi"], also_measure=dict.fromkeys(FEATURES, ())
    )
    return fit_baseline(
        capped.records,
        {feature: stats.span for feature, stats in capped.statistics.items()},
    )


def with_psi(bin_counts: DataFrame, baseline: Baseline) -> DataFrame:
    """Add ``baseline_counts`` and ``psi`` to the output of ``count_bins`` over the baseline's value ranges."""
    expected = _lookup_by_column(
        (histogram.counts for histogram in baseline.values()), "array<bigint>"
    )
    return project(
        bin_counts, "*", baseline_counts=expected, psi=psi("baseline_counts", "counts")
    )


def compute_drift_scores(
    new_df: DataFrame, baseline: Baseline, *keys: str, describe: bool = False
) -> DataFrame:
    """Run ``count_bins`` on ``new_df`` and add each row's ``psi`` against the baseline."""
    return with_psi(
        count_bins(new_df, get_baseline_spans(baseline), *keys, describe=describe),
        baseline,
    )


def align_histograms(new_df: DataFrame, baseline: Baseline) -> DataFrame:
    """Return one row per feature and bin, with its edges and its counts in the baseline and in ``new_df``."""
    bin_edges = _lookup_by_column(
        (compute_bin_edges(*histogram.span) for histogram in baseline.values()),
        "array<double>",
    )
    return project(
        compute_drift_scores(new_df, baseline).selectExpr(
            "*", "posexplode(counts) AS (bin_no, new_count)"
        ),
        "feature",
        "bin_no",
        lower_edge=f"{bin_edges}[bin_no]",
        upper_edge=f"{bin_edges}[bin_no + 1]",
        baseline_count="baseline_counts[bin_no]",
        new_count="new_count",
    )


def get_comparable_columns(
    old_df: DataFrame, new_df: DataFrame, target: str, integers: bool = False
) -> list[str]:
    """Return the floating-point columns common to both tables, or all common numeric columns if ``integers`` is set.

    Excludes the target and columns whose names start with an underscore.
    """
    dtypes = NumericType if integers else (FloatType, DoubleType)
    old_names, new_names = (
        [field.name for field in df.schema if isinstance(field.dataType, dtypes)]
        for df in (old_df, new_df)
    )
    return [
        name
        for name in old_names
        if name in new_names and name != target and not name.startswith("_")
    ]


def compute_table_drift(
    old_df: DataFrame, new_df: DataFrame, target: str, integers: bool = False
) -> DataFrame:
    """Compute drift scores for the columns from ``get_comparable_columns`` that have a value in ``old_df``."""
    return compute_drift_scores(
        new_df,
        fit_baseline(
            old_df,
            compute_column_ranges(
                old_df, get_comparable_columns(old_df, new_df, target, integers)
            ),
        ),
    )


def compute_drift_by_group(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Compute each feature's ``psi`` between a group's old and new records, using per-group bin edges.

    The edges are joined to the records, so no group has to fit in one task. Groups missing from either input are
    omitted.
    """
    lows, highs = zip(
        *(outer_edge_exprs(f"min({name})", f"max({name})") for name in FEATURES),
        strict=True,
    )
    group_edges = aggregate(old_df, key, lows=array(lows), highs=array(highs))
    tagged = (
        project(df, key, ID, *FEATURES, is_new=flag)
        for df, flag in ((old_df, "FALSE"), (new_df, "TRUE"))
    )
    values = unpivot(
        lookup_join(union_all(tagged), group_edges, [key], ID),
        FEATURES,
        key,
        "is_new",
        "lows",
        "highs",
    )
    bin_expr = bin_number("value", bin_edge_exprs("low", "high"))
    binned = project(
        values, "*", low="lows[column_no]", high="highs[column_no]", bin=bin_expr
    )
    bin_counts = aggregate(
        aggregate(binned, key, "is_new", "column_no", "bin", n="count(*)"),
        key,
        "column_no",
        baseline_rows="sum(IF(is_new, 0, n))",
        new_rows="sum(IF(is_new, n, 0))",
        baseline_counts=_counts("NOT is_new"),
        counts=_counts("is_new"),
    )
    return project(
        bin_counts.filter("new_rows > 0"),
        key,
        feature=f"{literal(FEATURES)}[column_no]",
        baseline_rows="baseline_rows",
        new_rows="new_rows",
        psi=psi("baseline_counts", "counts"),
    )
