"""SQL expressions for numeric validation, parsing and rounding. Null, NaN and infinite values count as missing."""

import sys

from ratewright.functions.sql import literal

# A plain decimal number, with an optional exponent and optional surrounding spaces.
_NUMERIC_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *\z"


def is_present(number: str) -> str:
    """Check whether the number is non-null and finite. The result is never null."""
    return f"({number} IS NOT NULL AND abs(double({number})) <= {literal(sys.float_info.max)})"


def null_if_missing(number: str) -> str:
    return f"IF({is_present(number)}, {number}, NULL)"


def parse_double(text: str) -> str:
    """Parse a string as a double, or null if invalid. Stricter than a cast, which also accepts '1d' and 'inf'."""
    return f"IF({text} RLIKE {literal(_NUMERIC_PATTERN)}, try_cast({text} AS DOUBLE), NULL)"


def is_whole(number: str) -> str:
    return f"({number} = rint({number}))"


def safe_cast(number: str, data_type: str) -> str:
    """Cast a double to ``data_type``, or null if it is missing or, for integer types, fractional or out of range."""
    if data_type == "double":
        return null_if_missing(number)
    return f"IF({is_whole(number)}, try_cast({number} AS {data_type}), NULL)"


def nearest_whole(number: str) -> str:
    """Round to the nearest integer, with ties towards positive infinity. The result is a double."""
    return f"(rint({number}) + IF({number} - rint({number}) = 0.5D, 1D, 0D))"
