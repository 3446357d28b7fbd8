"""Strict JSON parsing on top of ``from_json``, which by default accepts single quotes, NaN and trailing text.

Initializing a parser costs more than parsing a short object, so typical flat objects take a regex fast path. The
regex accepts nothing that the parser would reject, and all other input falls back to the parser.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from ratewright.functions.numbers import is_whole, parse_double
from ratewright.functions.sql import array, case_when, literal, quoted, struct

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

_OBJECT_START_PATTERN = r"^\s*+\{"
_ANY_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_SIMPLE_NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]{0,15}+)(?:\.[0-9]{1,20}+)?+"
_SIMPLE_STRING_PATTERN = r'"[ !#-\[\]-~]*+"'
_SIMPLE_MEMBER_PATTERN = (
    f"{_SIMPLE_STRING_PATTERN}: ?+(?>{_SIMPLE_STRING_PATTERN}|{_SIMPLE_NUMBER_PATTERN})"
)
_FLAT_OBJECT_PATTERN = (
    rf"^\{{{_SIMPLE_MEMBER_PATTERN}(?:, ?+{_SIMPLE_MEMBER_PATTERN}){{0,30}}+\}}\z"
)

# The parser limits the length of numbers and field names. Tokens up to this length are always within its limits.
_MAX_TOKEN_LENGTH = 900
_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"?+|[-+.0-9eE]++|[^"\-+.0-9eE]++'
_NUMBER_PATTERN = r"^-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+\z"
_STRING_PATTERN = r'^"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"\z'

# The parser also limits nesting depth. Input no longer than _MAX_TOKEN_LENGTH can't reach that limit.
_LEVELS_PER_LAYER = _MAX_TOKEN_LENGTH // 2
_BRACKET_SEGMENT_PATTERN = r'(?s)[\[\]{}](?:"(?:[^"\\]++|\\.)*+"?+|[^"\[\]{}]++)*+'


def _bind_variable(name: str, value: str, expression: str) -> str:
    """Bind ``name`` to ``value`` within ``expression``, so the value is evaluated only once."""
    return f"transform(array({value}), {name} -> {expression})[0]"


def _fit_parser_limits(text: str, keep_strings: bool = False) -> str:
    """Rewrite ``text`` to fit the parser's limits. A valid object stays valid, and its fields validate the same way."""
    within_limits = _bind_variable(
        "shortened",
        _shorten_long_tokens(text, keep_strings),
        _limit_nesting_depth("shortened"),
    )
    return f"IF(octet_length({text}) <= {_MAX_TOKEN_LENGTH}, {text}, {within_limits})"


def _find_brackets(text: str) -> str:
    """Return an array with one struct per bracket outside string literals.

    Each struct holds the bracket's index (``place``), whether it is an opening bracket (``opens``), its nesting
    ``depth``, and the text segment up to the next bracket (``piece``).
    """
    segments = f"""transform(regexp_extract_all({text}, {literal(_BRACKET_SEGMENT_PATTERN)}, 0),
        (piece, place) -> struct(piece AS piece, place AS place, left(piece, 1) IN ('[', '{{') AS opens))"""
    # Opening (or closing) bracket n is preceded by n of the same type, so its depth follows from its overall index.
    depth_exprs = {"b.opens": "2 * n - b.place", "NOT b.opens": "b.place - 2 * n - 1"}
    bracket_arrays = (
        f"transform(filter(pieces, b -> {predicate}), (b, n) -> struct(b.piece, b.place, b.opens, {depth} AS depth))"
        for predicate, depth in depth_exprs.items()
    )
    return _bind_variable("pieces", segments, f"concat({', '.join(bracket_arrays)})")


def _limit_nesting_depth(text: str) -> str:
    """Split an object that is nested too deeply into layers of bounded depth. Other input is returned unchanged.

    Each array or object that starts a new layer is replaced with ``[]`` and hoisted into a list under an extra
    empty-string key, so the parser still validates every character.
    """
    layer = f"(greatest(b.depth, 0) DIV {_LEVELS_PER_LAYER})"
    is_boundary = f"b.depth > 0 AND b.depth % {_LEVELS_PER_LAYER} = 0"
    opens_layer = f"{is_boundary} AND b.opens"
    closes_layer = f"{is_boundary} AND NOT b.opens"
    bracket = f"IF(b.place = 0, '],', IF({opens_layer}, ',', '') || left(b.piece, 1))"
    trailing_text = f"IF({closes_layer}, '[]', '') || substr(b.piece, 2)"
    fragments = [
        struct({"height": f"-{layer}", "place": "2 * b.place", "piece": bracket}),
        struct(
            {
                "height": f"int({closes_layer}) - {layer}",
                "place": "2 * b.place + 1",
                "piece": trailing_text,
            }
        ),
    ]
    deepest_first = f"array_join(sort_array(flatten(transform(brackets, b -> {array(fragments)}))).piece, '')"
    layered_json = (
        f"""concat(substring_index({text}, '{{', 1), '{{"":[0', {deepest_first})"""
    )
    is_balanced = "2 * size(filter(brackets, b -> b.opens)) = size(brackets)"
    result = f"IF({is_balanced} AND exists(brackets, b -> {is_boundary}), {layered_json}, {text})"
    return _bind_variable("brackets", _find_brackets(text), result)


def _shorten_long_tokens(text: str, keep_strings: bool) -> str:
    """Replace each oversized number or string token with a short one that validates the same way."""

    def to_json_number(number: str) -> str:
        return f"replace(string({number}), 'Infinity', '1e999')"

    parsed_number = parse_double("substr(token, 2, length(token) - 2)")
    cases = [
        (f"length(token) <= {_MAX_TOKEN_LENGTH}", "token"),
        (f"token RLIKE {literal(_NUMBER_PATTERN)}", to_json_number("double(token)")),
    ]
    if not keep_strings:
        cases.append(
            (
                f"token RLIKE {literal(_STRING_PATTERN)}",
                f"""concat('"', coalesce({to_json_number(parsed_number)}, '...'), '"')""",
            )
        )
    tokens = f"transform(regexp_extract_all({text}, {literal(_TOKEN_PATTERN)}, 0), token -> {case_when(cases, 'token')})"
    return f"array_join({tokens}, '')"


def is_object(text: str) -> str:
    """Check whether the text is exactly one JSON object. The result is never null."""
    # Parse the text as the first element of an array, followed by a sentinel that holds the text's hash. The
    # sentinel is parsed as the second and final element only if the text is a single value.
    sentinel = f"string(xxhash64({text}))"
    json_array = f"""concat('[', {_fit_parser_limits(text)}, ',{{"_end":"', {sentinel}, '"}}]')"""
    parsed_array = (
        f"from_json({json_array}, 'array<struct<_end string>>', {_STRICT_JSON_OPTIONS})"
    )
    is_valid = f"{text} RLIKE {literal(_OBJECT_START_PATTERN)} AND slice({parsed_array}._end, 2, 2) <=> array({sentinel})"
    return (
        f"coalesce({text} RLIKE {literal(_FLAT_OBJECT_PATTERN)} OR {is_valid}, FALSE)"
    )


def parse_object(
    text: str, field_names: Iterable[str], data_type: str = "variant"
) -> str:
    """Parse ``field_names`` into a struct of ``data_type`` fields, or null unless the text is one JSON object."""
    schema = ", ".join(f"{quoted(name)} {data_type}" for name in field_names)
    return f"IF({is_object(text)}, from_json({_fit_parser_limits(text)}, {literal(schema)}), NULL)"


def parse_members_as_strings(text: str, field_names: Sequence[str]) -> str:
    """Parse ``field_names`` into a struct of strings, discarding JSON types, or null unless the text is one object."""
    fields_pattern = ", ?+".join(
        f'"{name}": ?+(?:"([a-zA-Z]++)"|({_SIMPLE_NUMBER_PATTERN}))'
        for name in field_names
    )
    fast_path_pattern = literal(rf"^\{{{fields_pattern}\}}\z")
    replacement = ",".join(f"${2 * i + 1}${2 * i + 2}" for i in range(len(field_names)))
    matched_values = f"split(nullif(regexp_replace({text}, {fast_path_pattern}, '{replacement}'), {text}), ',')"
    fast_path_struct = struct(
        {name: f"listed[{i}]" for i, name in enumerate(field_names)}
    )
    fallback_struct = parse_object(text, field_names, "string")
    return _bind_variable(
        "listed",
        matched_values,
        f"IF(listed IS NULL, {fallback_struct}, {fast_path_struct})",
    )


def parse_nested_objects(text: str) -> str:
    """Parse a JSON object into a map from each key to its value's variant fields, or to null for non-object values."""
    map_type = "map<string, variant>"
    variant_map = f"transform_values(try_cast(try_parse_json(document) AS {map_type}), (k, v) -> try_cast(v AS {map_type}))"
    # Variants don't support duplicate keys, so those documents fall back to a map of strings. A copy with every
    # string prefixed by an underscore distinguishes real objects from strings that only look like objects.
    prefixed_map = f"""from_json(regexp_replace(document, {literal(_ANY_STRING_PATTERN)}, '"_$1"'), 'map<string, string>')"""
    parsed_value = f"IF(startswith({prefixed_map}[concat('_', k)], '{{'), from_json(v, '{map_type}'), NULL)"
    fallback_map = f"transform_values(from_json(document, 'map<string, string>'), (k, v) -> {parsed_value})"
    objects = _bind_variable(
        "document",
        _fit_parser_limits(text, keep_strings=True),
        f"coalesce({variant_map}, {fallback_map})",
    )
    return f"IF({is_object(text)}, {objects}, NULL)"


def json_number(variant: str, data_type: str = "double") -> str:
    """Cast a variant to ``data_type``, or null unless it is a JSON number. Integer types require a whole number."""
    is_valid = f"schema_of_variant({variant}) NOT IN ('STRING', 'BOOLEAN')"
    if data_type != "double":
        is_valid += f" AND {is_whole(f'try_cast({variant} AS DOUBLE)')}"
    return f"IF({is_valid}, try_cast({variant} AS {data_type}), NULL)"


def json_string(variant: str) -> str:
    """Cast a variant to a string, or null unless it is a JSON string."""
    return f"IF(schema_of_variant({variant}) = 'STRING', try_cast({variant} AS STRING), NULL)"
