"""Deterministic sampling and content hashing, independent of row order, partitioning and retries."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from typing import Any

from ratewright.functions.sql import quoted


def random_sort_key(seed: int, *id_columns: str) -> str:
    """Return a seeded pseudorandom sort key for a row, as a hex string."""
    id_exprs = ", '|', ".join(f"string({quoted(column)})" for column in id_columns)
    return f"md5(concat('{int(seed)}|', {id_exprs}))"


def hex_prefix_to_int(hex_string: str, num_digits: int) -> str:
    """Convert the first ``num_digits`` hex digits to a bigint."""
    return f"bigint(conv(substr({hex_string}, 1, {num_digits}), 16, 10))"


def assign_fold(seed: int, id_column: str, num_folds: int) -> str:
    return (
        f"int({hex_prefix_to_int(random_sort_key(seed, id_column), 8)} % {num_folds})"
    )


def row_hash(columns: Sequence[str]) -> str:
    """Return a 64-bit hash of a row's values, including a null flag per column because ``xxhash64`` skips nulls."""
    hash_inputs = (f"isnull({column}), {column}" for column in map(quoted, columns))
    return f"xxhash64({', '.join(hash_inputs)})"


def content_hash(row_hashes: str) -> str:
    """Build an aggregate that fingerprints a multiset of rows from their ``row_hash`` values.

    The hashes are summed, so partial aggregates can merge in any order and duplicate rows affect the result. Summing
    in 16-bit chunks avoids overflow for up to 10^14 rows.
    """
    sums = (
        f"string(sum(shiftright({row_hashes}, {shift}) & 65535))"
        for shift in range(0, 64, 16)
    )
    return f"md5(concat_ws('|', string(count(*)), {', '.join(sums)}))"


def document_hash(document: Any) -> str:
    """Return a stable hash of a small JSON-serializable value."""
    return hashlib.md5(
        json.dumps(document, sort_keys=True).encode(), usedforsecurity=False
    ).hexdigest()
