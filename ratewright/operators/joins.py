"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StructField

from ratewright.functions.sql import is_in, quoted
from ratewright.operators.frames import aggregate, project
from ratewright.session import materialize

BROADCAST_LIMIT_BYTES = 64 * 2**20
# Use several salt buckets per core, up to the maximum, so that a hot key hashes evenly across partitions.
_PARTITIONS_PER_CORE = 8
_MAX_SALT_BUCKETS = 2000


class SaltingPlan(NamedTuple):
    """The hashes of the join keys to salt, and the number of salt buckets per key."""

    key_hashes: Sequence[int]
    parts: int

    def parts_of(self, join_keys: Sequence[str]) -> str:
        """Return a SQL expression for the salt bucket count of a row's key, which is 1 unless the key is hot."""
        return (
            f"IF({is_in(_key_hash_expr(join_keys), self.key_hashes)}, {self.parts}, 1)"
        )


def _key_hash_expr(join_keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, join_keys))})"


def find_hot_keys(fact_df: DataFrame, join_keys: Sequence[str]) -> SaltingPlan:
    """Find keys with more than one salt bucket's share of the rows, using a single-pass, fixed-size sketch.

    The sketch returns at most as many keys as there are salt buckets. It may include false positives, which are
    harmless to salt.
    """
    num_buckets = min(
        _PARTITIONS_PER_CORE * fact_df.sparkSession.sparkContext.defaultParallelism,
        _MAX_SALT_BUCKETS,
    )
    key_hashes = (
        project(fact_df, key_hash=_key_hash_expr(join_keys))
        .freqItems(["key_hash"], 1 / num_buckets)
        .first()[0]
    )
    return SaltingPlan(sorted(key_hashes), num_buckets)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    row_id_col: str,
    how: str = "inner",
    salting: SaltingPlan | None = None,
) -> DataFrame:
    """Inner- or left-join two large DataFrames, salting the hot keys of ``fact_df``.

    Fact rows with a hot key are salted by a hash of ``row_id_col``. Only lookup rows for hot keys are replicated.
    """
    num_buckets_expr = (salting or find_hot_keys(fact_df, join_keys)).parts_of(
        join_keys
    )
    salted_df = project(
        fact_df,
        "*",
        _salt=f"int(pmod(xxhash64({quoted(row_id_col)}), {num_buckets_expr}))",
    )
    replicated_df = project(
        lookup_df, "*", _salt=f"explode(sequence(0, {num_buckets_expr} - 1))"
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def _byte_size_expr(field: StructField) -> str:
    if isinstance(field.dataType, NumericType):
        return "8"
    if isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, NumericType
    ):
        return f"24 + 8 * coalesce(array_size({quoted(field.name)}), 0)"
    return f"16 + coalesce(octet_length(string({quoted(field.name)})), 0)"


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    row_id_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``lookup_df`` to ``fact_df``, using a broadcast join if it is small enough and a salted join otherwise."""
    lookup_df = materialize(lookup_df)
    row_bytes_expr = " + ".join(["16L", *map(_byte_size_expr, lookup_df.schema.fields)])
    if (
        aggregate(lookup_df, size=f"coalesce(sum({row_bytes_expr}), 0)").first().size
        <= BROADCAST_LIMIT_BYTES
    ):
        return fact_df.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(fact_df, lookup_df, join_keys, row_id_col, how)
