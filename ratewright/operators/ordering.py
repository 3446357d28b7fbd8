"""Running totals and lagged values within groups of any size.

A window partitioned by key sorts an entire group in one task. To avoid this, rows are first range-partitioned
into evenly sized blocks. Windows run within each block, and one summary row per block carries state across
block boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratewright.operators.frames import aggregate, project
from ratewright.session import materialize

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # Range bounds are sampled, so checkpoint to keep block assignments stable across both reads.
    return materialize(
        project(
            df.repartitionByRange(*keys, *order_by), "*", _block="spark_partition_id()"
        )
    )


def _over_clause(
    keys: Sequence[str], order_by: Sequence[str], window_frame: str = ""
) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"OVER ({partition_clause} ORDER BY {', '.join(order_by)} {window_frame})"


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: str | None = None,
    **value_exprs: str,
) -> DataFrame:
    """Add a per-group cumulative sum for each named expression. ``order_by`` must be unique within a group.

    To skip the range-partitioning pass, supply a ``block`` expression that yields blocks of bounded size and is
    non-decreasing in the sort order.
    """
    partitioned_df = (
        project(df, "*", _block=block)
        if block
        else _range_partition(df, keys, order_by)
    )
    block_keys = [*keys, "_block"]
    block_sums_df = aggregate(
        partitioned_df,
        *block_keys,
        **{name: f"sum({expr})" for name, expr in value_exprs.items()},
    )
    preceding_window = _over_clause(keys, ["_block"], _PRECEDING_ROWS_FRAME)
    offsets_df = project(
        block_sums_df,
        *block_keys,
        **{f"_{name}": f"sum({name}) {preceding_window}" for name in value_exprs},
    )
    total_exprs = {
        name: f"coalesce(_{name}, 0) + sum({expr}) {_over_clause(block_keys, order_by, _CUMULATIVE_FRAME)}"
        for name, expr in value_exprs.items()
    }
    return project(
        partitioned_df.join(offsets_df, block_keys), *df.columns, **total_exprs
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *value_cols: str
) -> DataFrame:
    """Add ``previous``, a struct of ``value_cols`` from the preceding row in the group, or null for the first row."""
    partitioned_df = _range_partition(df, keys, order_by)
    block_keys = [*keys, "_block"]
    struct_expr = f"struct({', '.join(value_cols)})"
    last_rows_df = aggregate(
        partitioned_df,
        *block_keys,
        _last=f"max_by({struct_expr}, struct({', '.join(order_by)}))",
    )
    previous_block_df = project(
        last_rows_df,
        *block_keys,
        _carried=f"lag(_last) {_over_clause(keys, ['_block'])}",
    )
    previous_expr = (
        f"coalesce(lag({struct_expr}) {_over_clause(block_keys, order_by)}, _carried)"
    )
    return project(
        partitioned_df.join(previous_block_df, block_keys),
        *df.columns,
        previous=previous_expr,
    )
