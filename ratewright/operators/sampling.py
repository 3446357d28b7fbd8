"""Seeded, exact-size splits and samples that are deterministic across runs and independent of partitioning."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame

from ratewright.functions.hashing import random_sort_key, hex_prefix_to_int
from ratewright.functions.sql import case_when, literal
from ratewright.operators.frames import aggregate, project
from ratewright.schema import FEATURES, ID
from ratewright.session import materialize, ensure_parallelism

BACKGROUND_SIZE = 50
BACKGROUND_SEED = 0

# Random sort keys are bucketed by their first _PREFIX_LENGTH hex digits, with _SLICES buckets per pass.
_PREFIX_LENGTH = 15
_NUM_PREFIXES = 16**_PREFIX_LENGTH
_SLICES = 2**20
_IS_TEST = "_is_test"


@dataclass(frozen=True)
class Split:
    """Records split into training and test sets by the ``is_test`` SQL predicate."""

    records: DataFrame
    is_test: str
    train_rows: int
    test_rows: int

    @property
    def sizes(self) -> dict[str, int]:
        return {"train_rows": self.train_rows, "test_rows": self.test_rows}

    @property
    def train(self) -> DataFrame:
        return self.records.where(f"NOT {self.is_test}").drop(_IS_TEST)

    @property
    def test(self) -> DataFrame:
        return self.records.where(self.is_test).drop(_IS_TEST)

    def materialized(self) -> Split:
        """Return a materialized split, so repeated reads do not recompute the records or their assignments."""
        flagged_df = project(
            ensure_parallelism(self.records), "*", **{_IS_TEST: self.is_test}
        )
        return replace(self, records=materialize(flagged_df), is_test=_IS_TEST)


def _prefix_to_key(prefix: int) -> str:
    """Return a SQL string literal that sorts just before all keys with this prefix.

    Past the last prefix, use the sentinel 'g', which sorts after every hex string.
    """
    return literal(f"{prefix:0{_PREFIX_LENGTH}x}" if prefix < _NUM_PREFIXES else "g")


def _count_prefix_buckets(keys_df: DataFrame, start: int, end: int) -> pd.DataFrame:
    """Build a cumulative histogram of key prefixes in ``[start, end)``, with underflow and overflow buckets.

    Returns one row per non-empty bucket: its prefix range ``[first, after)`` and cumulative count ``through``.
    """
    bucket_width = -(-(end - start) // _SLICES)
    out_of_range_cases = [
        (f"key < {_prefix_to_key(start)}", "0"),
        (f"key >= {_prefix_to_key(end)}", str(end)),
    ]
    bucket_start_expr = f"{start} + ({hex_prefix_to_int('key', _PREFIX_LENGTH)} - {start}) DIV {bucket_width} * {bucket_width}"
    bucketed_df = project(
        keys_df, first=case_when(out_of_range_cases, otherwise=bucket_start_expr)
    )
    bucket_end_cases = [
        (f"first < {start}", str(start)),
        (f"first < {end}", f"least(first + {bucket_width}, {end})"),
    ]
    bucket_end_expr = case_when(bucket_end_cases, otherwise=str(_NUM_PREFIXES))
    buckets = (
        aggregate(bucketed_df, "first", after=bucket_end_expr, n="count(*)")
        .toArrow()
        .to_pandas()
        .sort_values("first")
    )
    return buckets.assign(through=buckets["n"].cumsum())[["first", "after", "through"]]


def _find_split_boundary(
    keys_df: DataFrame, buckets: pd.DataFrame, target_count: int
) -> str:
    """Return the SQL comparison that selects the ``target_count`` smallest keys.

    A bucket that straddles the boundary is refined recursively.
    """
    bucket_start, bucket_end, cumulative_count = map(
        int, buckets.iloc[buckets["through"].searchsorted(target_count)]
    )
    if cumulative_count == target_count:
        return f"< {_prefix_to_key(bucket_end)}"
    if bucket_end - bucket_start > 1:
        return _find_split_boundary(
            keys_df,
            _count_prefix_buckets(keys_df, bucket_start, bucket_end),
            target_count,
        )
    same_prefix_df = keys_df.where(
        f"startswith(key, {_prefix_to_key(bucket_start)})"
    ).orderBy("key", ascending=False)
    return f"<= {literal(same_prefix_df.offset(cumulative_count - target_count).first().key)}"


def exact_split(
    records: DataFrame, key: str, test_fraction: float, about: int
) -> Split:
    """Split n records, assigning the ``ceil(test_fraction * n)`` with the smallest random ``key`` to the test set.

    The records are not sorted or shuffled. Keys are uniformly distributed, so the boundary lies within a few
    standard deviations of its expected position, and one counting pass usually finds it. ``about`` is an estimate
    of n that only affects the search range of that pass. Records with equal keys go to the same set.
    """
    keys_df = project(records, key=key)
    margin = 3 / math.sqrt(max(about, 1))
    start, end = (
        int(min(max(test_fraction + offset, 0), 1) * _NUM_PREFIXES)
        for offset in (-margin, margin)
    )
    buckets = _count_prefix_buckets(keys_df, start, end)
    if buckets.empty:
        return Split(records, "FALSE", 0, 0)
    total_rows = int(buckets["through"].iloc[-1])
    test_rows = math.ceil(Fraction(str(test_fraction)) * total_rows)
    return Split(
        records,
        f"({key} {_find_split_boundary(keys_df, buckets, test_rows)})",
        total_rows - test_rows,
        test_rows,
    )


def random_sample(records: DataFrame, size: int, seed: int) -> DataFrame:
    """Return a seeded random sample of ``size`` records, with the random sort key in the ``draw`` column."""
    return (
        project(records, "*", draw=random_sort_key(seed, ID))
        .orderBy("draw")
        .limit(size)
    )


def sample_background(records: DataFrame) -> DataFrame:
    """Sample and number the background records used to explain a linear model's predictions."""
    sample_df = random_sample(records, BACKGROUND_SIZE, BACKGROUND_SEED)
    return sample_df.selectExpr(
        "row_number() OVER (ORDER BY draw) AS sample_no", ID, *FEATURES
    )
