"""Serialization of sales to and from keyed JSON messages, for both batch and streaming DataFrames.

Parsing never drops a message and never fails. JSON keys are case-sensitive, unknown keys are ignored
and duplicate keys resolve to the last value. A type mismatch nulls only the affected field, and
a payload that does not begin with a complete JSON object produces a row of nulls.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    from_json,
    inline_outer,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StringType

from tillstream.functions import json_tokens
from tillstream.functions.json_tokens import STRING_MARKER
from tillstream.functions.money import revenue
from tillstream.functions.text import decode_utf8
from tillstream.functions.times import WIRE_TIME_OPTIONS
from tillstream.schema import FIELD_TYPES, FIELDS, POSITION_COLUMNS, build_struct_type

_CORRUPT_RECORD_COLUMN = "_flagged"
_PARSE_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}

# Token parsers for the non-string fields.
_FIELD_PARSERS = {
    "productPrice": json_tokens.double_value,
    "productQuantity": json_tokens.int_value,
    "transactionDate": json_tokens.timestamp_value,
}


def encode_messages(transactions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialize to a binary `key` (the transaction id) and `value` (all eleven fields as JSON, including nulls)."""
    payload = to_json(
        F.struct(*FIELDS), {**WIRE_TIME_OPTIONS, "ignoreNullFields": "false"}
    )
    key = col("transactionId")
    return transactions.select(
        *keep, key.cast("binary").alias("key"), payload.cast("binary").alias("value")
    )


def decode_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode each message's key and value into the string columns `message_key` and `payload`."""
    key = decode_utf8(col("key"))
    value = decode_utf8(col("value"))
    return messages.select(*keep, key.alias("message_key"), value.alias("payload"))


def position_id() -> Column:
    """Build a document id that is stable across replays: `topic:partition:offset`."""
    return concat_ws(":", *POSITION_COLUMNS).alias("_id")


def flatten(df: DataFrame, struct: Column, keep: Sequence[str] = ()) -> DataFrame:
    """Expand a struct's fields into top-level columns, in order. A null struct produces a row of nulls.

    With `struct.*`, the optimizer would copy the struct's expression into every downstream filter and
    parse the payload once per predicate. It does not push predicates through `inline`.
    """
    return df.withColumn("_struct", struct).select(
        *keep, inline_outer(array("_struct"))
    )


def parse_fields(
    messages: DataFrame,
    fields: Sequence[str] = FIELDS,
    keep: Sequence[str] = (),
    diagnose: bool = False,
) -> DataFrame:
    """Return each message's `keep` columns followed by the `fields` parsed from its payload.

    If `diagnose` is set, a final `defect` column gives the parse error: "empty",
    "malformed" or "wrong_type". It is null for payloads that parse cleanly.
    """
    payload = col("value").cast("string")
    # Read dates as strings: the built-in parser would accept "03:04:05" as a time on the current date.
    field_types = {
        name: StringType() if name == "transactionDate" else FIELD_TYPES[name]
        for name in fields
    }
    output_fields = [*fields, "defect"] if diagnose else fields

    def to_struct(values: dict[str, Column]) -> Column:
        return F.struct(*[values[name].alias(name) for name in output_fields])

    # One pass is enough for nearly every message. Ambiguous payloads are reparsed as tokens, which
    # are bound to a lambda argument so they are evaluated once however often they are referenced.
    parsed = col("_parsed")
    tokens = _from_json(
        json_tokens.mark_strings(payload),
        {STRING_MARKER + name: StringType() for name in _FIELD_PARSERS},
    )
    string_fields = {
        name: StringType() for name in fields if name not in _FIELD_PARSERS
    }
    may_be_rounded = json_tokens.may_be_rounded(
        concat_ws("\n", *[parsed[name] for name in string_fields])
    )
    literals = when(
        may_be_rounded, _from_json(json_tokens.quote_numbers(payload), string_fields)
    )
    reparsed = array(F.struct(tokens.alias("tokens"), literals.alias("literals")))
    strict_result = transform(
        reparsed, lambda x: to_struct(_extract_strict_values(parsed, x, fields))
    )[0]
    sale = when(
        _needs_strict_parsing(parsed, fields) | may_be_rounded, strict_result
    ).otherwise(to_struct(_extract_builtin_values(parsed, fields)))
    return flatten(
        messages.withColumn("_parsed", _from_json(payload, field_types)), sale, keep
    )


def with_revenue(transactions: DataFrame) -> DataFrame:
    """Add the derived `revenue` column."""
    return transactions.withColumn("revenue", revenue())


def parse_sales(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each message's `keep` columns followed by the eleven parsed sale fields and `revenue`."""
    return with_revenue(parse_fields(messages, keep=keep))


def _from_json(payload: Column, field_types: dict) -> Column:
    return from_json(
        payload,
        build_struct_type(**field_types, **{_CORRUPT_RECORD_COLUMN: StringType()}),
        _PARSE_OPTIONS,
    )


def _needs_strict_parsing(parsed: Column, fields: Sequence[str]) -> Column:
    """Check whether the built-in parser may have been too permissive with the payload.

    It flags malformed JSON and type errors alike, and after either may retain invalid values, such as the
    earlier value of a duplicate key. It also accepts "+INF", and an all-digit date may have been a JSON string.
    """
    needs_reparse = parsed[_CORRUPT_RECORD_COLUMN].isNotNull()
    if "productPrice" in fields:
        needs_reparse |= F.abs(parsed["productPrice"]) == float("inf")
    if "transactionDate" in fields:
        date_text = parsed["transactionDate"]
        needs_reparse |= ~date_text.contains(":") & json_tokens.is_integer(date_text)
    return needs_reparse


def _extract_builtin_values(parsed: Column, fields: Sequence[str]) -> dict[str, Column]:
    values = {name: parsed[name] for name in fields}
    defect = when(parsed.isNull(), "empty")
    if "transactionDate" in fields:
        values["transactionDate"] = json_tokens.parse_iso_timestamp(
            parsed["transactionDate"]
        )
        defect = defect.when(
            parsed["transactionDate"].isNotNull() & values["transactionDate"].isNull(),
            "wrong_type",
        )
    return values | {"defect": defect}


def _extract_strict_values(
    parsed: Column, reparsed: Column, fields: Sequence[str]
) -> dict[str, Column]:
    tokens = reparsed["tokens"]
    literals = reparsed["literals"]
    # Any JSON value can be read as a token, so a corrupt record here can only mean malformed JSON.
    is_object = tokens[_CORRUPT_RECORD_COLUMN].isNull()
    values = {name: parsed[name] for name in fields}
    defect = when(~is_object, "malformed")
    for name in fields:
        if name in _FIELD_PARSERS:
            token = tokens[STRING_MARKER + name]
            values[name] = _FIELD_PARSERS[name](token)
            defect = defect.when(
                token.isNotNull() & values[name].isNull(), "wrong_type"
            )
        else:
            values[name] = json_tokens.restore_precision(values[name], literals[name])
    return {name: when(is_object, value) for name, value in values.items()} | {
        "defect": defect
    }
