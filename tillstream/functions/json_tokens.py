"""Type-preserving parsing of JSON values.

For a string field, `from_json` returns `2` for both the number 2 and the string "2". Inserting a marker
(a space) at the start of every string literal before parsing distinguishes them. A value parsed this way
is called a token: it is a JSON string if it starts with the marker, and JSON text otherwise.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    instr,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    timestamp_seconds,
    when,
)

STRING_MARKER = " "

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DOUBLE_PATTERN = r'(?:-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?|"-?Infinity")'
# String encodings of the doubles that JSON cannot represent as numbers.
_NON_FINITE = ("NaN", "Infinity", "-Infinity")

_DATE_PATTERN = r"[+-]?[0-9]{4,5}-[0-9]{2}-[0-9]{2}"
_DATE_MINUTE_PATTERN = _DATE_PATTERN + r"[T ][0-9]{2}:[0-9]{2}"
_SECONDS_PATTERN = r":[0-9]{2}(?:\.[0-9]+)?"
_TIMEZONE_PATTERN = r"Z|[+-][0-9]{2}(?::?[0-9]{2})?"
# Regex replacements, applied in order, that normalize a timestamp to the format Spark casts reliably.
_ISO_SHORTHANDS = {
    r"\A([0-9]{4})([0-9]{2})([0-9]{2})(?=T|\z)": "$1-$2-$3",
    rf"\A{_DATE_PATTERN}\z": "$0T00:00",
    rf"\A({_DATE_PATTERN}T[0-9]{{2}})([0-9]{{2}})([0-9]{{2}})": "$1:$2:$3",
    rf"\A({_DATE_PATTERN}T[0-9]{{2}})([0-9]{{2}})": "$1:$2",
    rf"\A{_DATE_MINUTE_PATTERN}(?![:.,])": "$0:00",
    r"(?<=:[0-9]{2}),": ".",
    rf"\A{_DATE_MINUTE_PATTERN}{_SECONDS_PATTERN}\z": "$0Z",
}
# Spark stores timestamps as microseconds in a signed 64-bit integer.
_MAX_EPOCH_SECONDS = 2**63 // 10**6


def mark_strings(json_text: Column) -> Column:
    """Insert `STRING_MARKER` after every quote, so that every JSON key and string starts with it.

    After a closing quote, the marker is insignificant whitespace. Quotes inside strings are also marked,
    so tokens are suitable for parsing types, numbers and dates, but not free text.
    """
    for quote in ('"', "'"):
        json_text = replace(json_text, lit(quote), lit(quote + STRING_MARKER))
    return json_text


def quote_numbers(json_text: Column) -> Column:
    """Quote every number in the JSON text so that it is parsed without loss of precision."""
    prefix_pattern = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^-"0-9]++)*+)'
    return regexp_replace(
        json_text, prefix_pattern + r"(-?[0-9][-+.0-9eE]*+)", '$1"$2"'
    )


def parse_exact_int(literal: Column) -> Column:
    """Parse a numeric literal such as 2.0 or 0.2e1 as a 32-bit integer, or return null if the cast is lossy."""
    parsed_int = literal.try_cast("double").try_cast("int")
    return when(
        _significant_digits(literal) == _significant_digits(parsed_int.cast("string")),
        parsed_int,
    )


def may_be_rounded(lines: Column) -> Column:
    """Check whether any line in `lines` looks like a number that the parser converted to a double."""
    # Substring checks are much cheaper than the regex and rule out nearly every value.
    return (lines.contains(".") | lines.contains('"')) & lines.rlike(
        rf"(?m)^{_DOUBLE_PATTERN}$"
    )


def restore_precision(parsed_text: Column, literal: Column) -> Column:
    """Return the `literal` from `quote_numbers` if conversion to double lost precision, otherwise `parsed_text`."""
    lost_precision = parsed_text.rlike(rf"\A{_DOUBLE_PATTERN}\z") & (
        _significant_digits(parsed_text) != _significant_digits(literal)
    )
    return when(lost_precision, literal).otherwise(parsed_text)


def parse_string(token: Column) -> Column:
    """Return a string token without its leading marker, or null for other token types."""
    return when(
        token.startswith(STRING_MARKER), substr(token, lit(len(STRING_MARKER) + 1))
    )


def is_integer(token: Column) -> Column:
    """Check whether the token consists of ASCII digits with an optional minus sign."""
    return token.rlike(_INTEGER_PATTERN)


def json_type(token: Column) -> Column:
    """Return the token's JSON type: "null", "string", "object", "array", "boolean", "integer" or "number"."""
    return (
        when(token.isNull(), "null")
        .when(token.startswith(STRING_MARKER), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .when(is_integer(token), "integer")
        .otherwise("number")
    )


def parse_number(token: Column) -> Column:
    """Parse any numeric token as a double, stripping the quotes that the JSON parser adds on overflow."""
    return when(token.rlike(r'\A[-0-9"]'), btrim(token, lit('"')).try_cast("double"))


def double_value(token: Column) -> Column:
    """Parse a number, or the string "NaN", "Infinity" or "-Infinity", as a double."""
    is_non_finite = token.isin([STRING_MARKER + literal for literal in _NON_FINITE])
    return when(is_non_finite, parse_string(token).try_cast("double")).otherwise(
        parse_number(token)
    )


def int_value(token: Column) -> Column:
    """Parse a 32-bit integer literal. Return null for anything else, including 2.0 and "2"."""
    return when(is_integer(token), token.try_cast("int"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 string, with or without separators, as a timestamp.

    The time zone defaults to UTC, and date-only values resolve to midnight.
    """
    normalized = text
    for pattern, replacement in _ISO_SHORTHANDS.items():
        normalized = regexp_replace(normalized, pattern, replacement)
    validated = regexp_extract(
        normalized,
        rf"\A{_DATE_MINUTE_PATTERN}{_SECONDS_PATTERN}(?:{_TIMEZONE_PATTERN})\z",
        0,
    )
    # Fast path: values like 2024-07-02T03:04:05.000000 only need a time zone suffix, so skip the regexes.
    is_common_format = (
        (octet_length(text) == 26) & (instr(text, "T") == 11) & (instr(text, ".") == 20)
    )
    return coalesce(
        when(is_common_format, concat(text, lit("Z"))).try_cast("timestamp"),
        validated.try_cast("timestamp"),
    )


def timestamp_value(token: Column) -> Column:
    """Parse an integer token as epoch seconds, or a string token with `parse_iso_timestamp`."""
    seconds = token.try_cast("long")
    from_epoch = timestamp_seconds(
        when(seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds)
    )
    return when(is_integer(token), from_epoch).otherwise(
        parse_iso_timestamp(parse_string(token))
    )


def _significant_digits(number: Column) -> Column:
    return regexp_replace(number, r"\A[-.0]+|[.0]*(?:[eE].*)?\z|\.", "")
