"""Strict JSON parsing. A document parses to null if any part of it is malformed.

Spark's parser loses information in three ways: it ignores content after the first value, reformats numbers, and
returns the same text for an object and a string containing that object's JSON. These functions escape such cases
with a sentinel before parsing and remove it from the result. Most documents need no escaping, so a much cheaper
check runs first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.names import ColumnOrName, quoted, to_column

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

# A random string that is not expected to appear in any document.
_NUMBER_SENTINEL = "zQ7xKv2Jw9"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?=\s*+[,\]}])"
)
_NUMBER_END_PATTERN = r"(?![0-9.eE])"
# Spark preserves integer formatting, and a double represents any integer of up to 15 digits exactly.
_INTEGER_PATTERN = rf"(?:0|-?[1-9][0-9]*+){_NUMBER_END_PATTERN}"
_FLOAT_OR_SHORT_INTEGER_PATTERN = (
    rf"-?(?:[0-9]++[.eE][0-9eE+-]++|[0-9]{{1,15}}+{_NUMBER_END_PATTERN})"
)
# A float also keeps its formatting, unless it has a trailing zero, an exponent or many digits, or is very small
# or large. The last alternative matches the integer -0.
_REFORMATTED_NUMBER_PATTERNS = (
    r"\.(?:[0-9]{2,}+(?<=0)|000|[0-9]{9}|(?<=[0-9]{8}\.))",
    r"[0-9](?:[eE][+-]?[0-9]++|(?<=-0))[\s,\]}]",
)


def parse_json_strict(text: ColumnOrName, data_type: str) -> Column:
    """Parse ``text`` as the given DDL type, returning null unless it is exactly one JSON value of that type.

    The input is wrapped in an object as its first field, immediately followed by a sentinel field. Truncated
    input or trailing content invalidates the wrapper.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_NUMBER_SENTINEL}":{{"value":'),
        text,
        F.lit(f',"{_NUMBER_SENTINEL}":null}}}}'),
    )
    parsed = F.from_json(
        wrapped,
        f"{_NUMBER_SENTINEL} map<string, {data_type}>, malformed string",
        _STRICT_JSON_OPTIONS,
    )

    def is_well_formed(wrapper: Column) -> Column:
        return (
            F.map_keys(wrapper[_NUMBER_SENTINEL]) == F.lit(["value", _NUMBER_SENTINEL])
        ) & wrapper["malformed"].isNull()

    return F.get(F.filter(F.array(parsed), is_well_formed), 0)[_NUMBER_SENTINEL][
        "value"
    ]


def extract_json_objects(text: ColumnOrName, envelope_key: str | None = None) -> Column:
    """Return the JSON text of each element of an array, either at the top level or under ``envelope_key``.

    Elements that are not objects become null. Numbers keep their original formatting.
    """
    text, escaped = to_column(text), _escape_numbers(text)
    may_have_object_string = text.contains('"{') | text.contains('"\\u007')
    escaped = F.when(
        may_have_object_string,
        F.regexp_replace(escaped, r'"(?=\{|\\u007[bB])', f'"{_NUMBER_SENTINEL}'),
    ).otherwise(escaped)
    if envelope_key is None:
        elements = parse_json_strict(escaped, "array<string>")
    else:
        elements = parse_json_strict(
            escaped, f"struct<{quoted(envelope_key)}: array<string>>"
        )[envelope_key]
    return F.transform(
        elements,
        lambda element: F.when(element.startswith("{"), _unescape_numbers(element)),
    )


def json_fields(record: ColumnOrName) -> Column:
    """Parse a JSON object into a map from its top-level keys to their values as strings.

    Unlike a struct, the map needs no predefined schema and distinguishes a missing key from an explicit null.
    """
    fields = F.from_json(_escape_numbers(record), "map<string, string>")
    return F.transform_values(fields, lambda _, value: _restore_source_text(value))


def quote_large_integers(text: ColumnOrName) -> Column:
    """Quote the integers in JSON text that could lose precision as doubles."""
    text = to_column(text)
    return F.when(
        text.rlike("[0-9]{16}"),
        _quote_numbers(text, _FLOAT_OR_SHORT_INTEGER_PATTERN, ""),
    ).otherwise(text)


def _escape_numbers(text: ColumnOrName) -> Column:
    """Escape the numbers in JSON text that Spark would reformat. See :func:`_restore_source_text`."""
    text = to_column(text)
    has_reformatted_float, has_exponent = map(text.rlike, _REFORMATTED_NUMBER_PATTERNS)
    return F.when(
        has_reformatted_float | has_exponent,
        _quote_numbers(text, _INTEGER_PATTERN, _NUMBER_SENTINEL),
    ).otherwise(text)


def _restore_source_text(value: Column) -> Column:
    """Restore the original text of a value parsed as a string from the output of :func:`_escape_numbers`."""
    return F.when(
        value.startswith(_NUMBER_SENTINEL),
        F.substr(value, F.lit(len(_NUMBER_SENTINEL) + 1)),
    ).otherwise(_unescape_numbers(value))


def _quote_numbers(text: ColumnOrName, skip_pattern: str, prefix: str) -> Column:
    """Quote and prefix the JSON numbers that do not match ``skip_pattern``.

    Each match starts where the previous one ended and skips string literals, leaving their digits unchanged.
    """
    return F.regexp_replace(
        text,
        rf'\G((?:[^"0-9-]++|{_STRING_PATTERN}|{skip_pattern})*+)({_NUMBER_PATTERN})',
        f'$1"{prefix}$2"',
    )


def _unescape_numbers(text: Column) -> Column:
    restored = F.regexp_replace(
        text, f'"{_NUMBER_SENTINEL}([0-9.eE+-]++)"|("){_NUMBER_SENTINEL}', "$1$2"
    )
    return F.when(text.contains(_NUMBER_SENTINEL), restored).otherwise(text)
