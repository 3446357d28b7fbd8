"""Helpers for building Spark SQL expressions from identifiers and Python values."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from numbers import Integral, Real
from typing import Any

# Escape "$" because Spark applies variable substitution to "${name}", even inside string literals.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def literal(value: Any) -> str:
    """Render a Python value as a SQL literal. Floats keep full precision, and sequences become arrays."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, Integral):
        return f"({int(value)})"
    if isinstance(value, Real):
        return (
            f"({float(value)!r}D)"
            if math.isfinite(value)
            else f"double('{float(value)}')"
        )
    return array(map(literal, value))


def typed_literal(value: Any, data_type: str) -> str:
    """Render a literal of type ``data_type``, even if the value is None or an empty sequence."""
    return f"CAST({literal(value)} AS {data_type})"


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def struct(fields: Mapping[str, str]) -> str:
    field_exprs = (f"{literal(name)}, {value}" for name, value in fields.items())
    return f"named_struct({', '.join(field_exprs)})"


def all_of(conditions: Iterable[str]) -> str:
    return f"({' AND '.join(conditions)})"


def any_of(conditions: Iterable[str]) -> str:
    return f"({' OR '.join(conditions)})"


def total(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms)})"


def is_in(value: str, options: Iterable[Any]) -> str:
    in_list = ", ".join(map(literal, options))
    return f"({value} IN ({in_list}))" if in_list else "FALSE"


def case_when(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from (condition, result) pairs."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases
    )
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]
