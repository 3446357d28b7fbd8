"""Equal-width binning and the Population Stability Index (PSI) between two sets of bin counts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from ratewright.functions.numbers import is_present
from ratewright.functions.sql import array, case_when, literal

NUM_BINS = 10
# Pseudocount for empty bins, to avoid log(0).
EMPTY_BIN_SMOOTHING = 0.001
# For a constant column, the bin range extends this far on either side of the value.
CONSTANT_COLUMN_MARGIN = 0.5
# Sentinel bin indices for missing and out-of-range values.
MISSING, OUTSIDE = -1, -2


def compute_bin_edges(minimum: float, maximum: float) -> list[float]:
    """Return equal-width bin edges spanning a column's range."""
    margin = CONSTANT_COLUMN_MARGIN if minimum == maximum else 0
    low, high = minimum - margin, maximum + margin
    return [*(low + i * ((high - low) / NUM_BINS) for i in range(NUM_BINS)), high]


def outer_edge_exprs(minimum: str, maximum: str) -> tuple[str, str]:
    """Return SQL expressions for the first and last edges of ``compute_bin_edges``, for bounds that vary by row."""
    margin = f"IF({minimum} = {maximum}, {literal(CONSTANT_COLUMN_MARGIN)}, 0D)"
    return f"({minimum} - {margin})", f"({maximum} + {margin})"


def bin_edge_exprs(low: str, high: str) -> list[str]:
    return [
        *(f"{low} + {i} * (({high} - {low}) / {NUM_BINS})" for i in range(NUM_BINS)),
        high,
    ]


def bin_number(value: str, bin_edges: Sequence[str]) -> str:
    """Return a value's bin index. Bins are left-closed, and the last bin also includes its right edge.

    The value is compared directly with the edges, since dividing by the bin width would misassign values near an edge.
    """
    edge_cases = zip(
        (f"{value} < {edge}" for edge in bin_edges[:-1]),
        (OUTSIDE, *range(NUM_BINS - 1)),
        strict=True,
    )
    cases = [
        (f"NOT {is_present(value)}", MISSING),
        *edge_cases,
        (f"{value} <= {bin_edges[-1]}", NUM_BINS - 1),
    ]
    return case_when(
        ((condition, str(bin_index)) for condition, bin_index in cases),
        otherwise=str(OUTSIDE),
    )


def sum_bin_counts(counts: str) -> str:
    """Build an aggregate that sums arrays of bin counts element-wise."""
    return array(f"sum({counts}[{i}])" for i in range(NUM_BINS))


def _normalize_counts(counts: str) -> str:
    smoothed = (
        f"transform({counts}, n -> greatest(double(n), {literal(EMPTY_BIN_SMOOTHING)}))"
    )
    return f"aggregate({smoothed}, 0D, (so_far, n) -> so_far + n, whole -> transform({smoothed}, n -> n / whole))"


def psi(baseline_counts: str, new_counts: str) -> str:
    """Build a SQL expression for the PSI between two arrays of bin counts."""
    terms = f"zip_with({_normalize_counts(baseline_counts)}, {_normalize_counts(new_counts)}, (e, a) -> (a - e) * ln(a / e))"
    return f"aggregate({terms}, 0D, (so_far, term) -> so_far + term)"


def compute_psi(baseline_counts: Sequence[int], new_counts: Sequence[int]) -> float:
    """Compute the same metric as ``psi`` in NumPy, for counts that have already been collected."""
    smoothed = np.maximum([baseline_counts, new_counts], EMPTY_BIN_SMOOTHING)
    expected, actual = smoothed / smoothed.sum(axis=1, keepdims=True)
    return float((actual - expected) @ np.log(actual / expected))
