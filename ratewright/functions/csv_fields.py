"""SQL expressions for parsing delivered CSV text into lines, fields and typed values.

Spark's CSV reader matches columns by position and supports only one null token. Brokers use different column orders
and several null tokens, so fields are resolved from each file's own header.
"""

from ratewright.functions.numbers import safe_cast, parse_double
from ratewright.functions.sql import is_in, literal

# Field values that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

_BYTE_ORDER_MARK = literal("\N{BYTE ORDER MARK}")
_FIELD_AND_COMMA = literal('("[^"]*+(?:""[^"]*+)*+"|[^,]*+),')


def _strip_bom(text: str) -> str:
    return f"IF(startswith({text}, {_BYTE_ORDER_MARK}), substr({text}, 2), coalesce({text}, ''))"


def split_lines(text: str) -> str:
    """Split text into non-empty lines without line terminators. Null text yields an empty array."""
    return rf"array_remove(split(replace({_strip_bom(text)}, '\r\n', '\n'), '\n'), '')"


def clean_line(line: str) -> str:
    """Strip the byte-order mark and trailing carriage returns from a single LF-delimited line."""
    return rf"trim(TRAILING '\r' FROM {_strip_bom(line)})"


def split_fields(line: str) -> str:
    """Split a line into fields, preserving their quotes."""
    quote_aware_split = (
        f"regexp_extract_all(concat({line}, ','), {_FIELD_AND_COMMA}, 1)"
    )
    return f"""IF(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def unquote_field(field: str) -> str:
    is_quoted = f"""startswith({field}, '"') AND endswith({field}, '"') AND length({field}) > 1"""
    return f"""IF({is_quoted}, replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def parse_field(text: str, data_type: str) -> str:
    """Parse an unquoted field as ``data_type``, returning null if it is missing or malformed."""
    if data_type == "string":
        return f"IF({is_in(text, NULL_TOKENS)}, NULL, {text})"
    return safe_cast(parse_double(text), data_type)
