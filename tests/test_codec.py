"""Tests for encoding sales as messages and parsing them back. The malformed payloads are synthetic."""

import json
import math
import random
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.awkward_data import EDGE_CASE_PAYLOADS
from tests.support import (
    assert_same_rows,
    create_df,
    messages,
    payload,
    read_table,
    collect_dicts,
    sale,
)
from tillstream.operators.codec import (
    encode_messages,
    flatten,
    parse_fields,
    parse_sales,
)
from tillstream.plans.catalog import get_named_queries
from tillstream.schema import FIELDS, TRANSACTION_SCHEMA


def parse_column(spark, payloads, column):
    parsed_df = parse_fields(messages(spark, payloads), keep=["offset"], diagnose=True)
    return [
        row[column] for row in collect_dicts(parsed_df.orderBy("offset").select(column))
    ]


def parse_field_values(spark, field, literals):
    return dict(
        zip(
            literals,
            parse_column(spark, [f'{{"{field}": {text}}}' for text in literals], field),
        )
    )


def test_parses_valid_payload_and_computes_revenue(spark):
    assert collect_dicts(parse_sales(messages(spark, [payload()]))) == [
        sale() | {"revenue": 19.99 * 3}
    ]


def test_parses_prices(spark):
    expected = {"5": 5.0, "-5.5": -5.5, "1e2": 100.0}
    expected |= {"1e999": math.inf, '"Infinity"': math.inf, '"-Infinity"': -math.inf}
    expected |= dict.fromkeys(
        ['"5.5"', '"+INF"', '"infinity"', '""', "true", "[5]", "null"]
    )
    assert parse_field_values(spark, "productPrice", expected) == expected
    assert all(
        map(
            math.isnan,
            parse_field_values(spark, "productPrice", ['"NaN"', "NaN"]).values(),
        )
    )


def test_parses_quantities(spark):
    expected = {"3": 3, "-2": -2, "2147483647": 2**31 - 1} | dict.fromkeys(
        ["2.0", "2.5", '"2"', "2147483648", "1e1"]
    )
    assert parse_field_values(spark, "productQuantity", expected) == expected


def test_string_fields_keep_non_string_values_as_compact_json(spark):
    expected = {"7": "7", "true": "true", '{ "k" : [1, "a"] }': '{"k":[1,"a"]}'}
    expected |= {'" x\\n"': " x\n", '""': "", "null": None}
    expected |= {
        literal: literal
        for literal in (
            "1e400",
            "-1e-400",
            "0.12345678901234567890123",
            "2.0000000000000001",
        )
    }
    expected |= {"10.50": "10.5", "-0.0": "-0.0", '"1.50"': "1.50", "[1.5]": "[1.5]"}
    assert parse_field_values(spark, "productBrand", expected) == expected


def test_parses_dates(spark):
    def utc(*parts):
        return datetime(*parts, tzinfo=UTC)

    expected = {
        '"2024-01-02T03:04:05.123456"': utc(2024, 1, 2, 3, 4, 5, 123456),
        '"2024-01-02T03:04:05.123456789"': utc(2024, 1, 2, 3, 4, 5, 123456),
        '"2024-01-02T03:04:05.1+0700"': utc(2024, 1, 1, 20, 4, 5, 100000),
        '"2024-01-02T03:04:05-05:30"': utc(2024, 1, 2, 8, 34, 5),
        '"2024-01-02T03:04Z"': utc(2024, 1, 2, 3, 4),
        '"2024-03-10 02:30:00"': utc(2024, 3, 10, 2, 30),
        '"2024-01-02"': utc(2024, 1, 2),
        '"20240702T030405Z"': utc(2024, 7, 2, 3, 4, 5),
        '"20240702T0304+0130"': utc(2024, 7, 2, 1, 34),
        '"20240702"': utc(2024, 7, 2),
        '"2024-07-02T03:04:05,25"': utc(2024, 7, 2, 3, 4, 5, 250000),
        "1704164645": utc(2024, 1, 2, 3, 4, 5),
        "-1": utc(1969, 12, 31, 23, 59, 59),
    }
    expected |= dict.fromkeys(
        ['"soon"', '"03:04:05"', '"2024-02-30"', '"2024-02-30T03:04:05.123456"', '""']
    )
    expected |= dict.fromkeys(
        ['"1704164645"', "1704164645.5", str(10**17), '"2024-07-02T03:04,5"']
    )
    assert parse_field_values(spark, "transactionDate", expected) == expected


def test_duplicate_keys_use_last_value_even_on_type_mismatch(spark):
    value_pairs = [(1, 2), (1, '"1"'), ('"x"', 3)]
    payloads = [
        f'{{"productQuantity": {first}, "productQuantity": {last}}}'
        for first, last in value_pairs
    ]
    assert parse_column(spark, payloads, "productQuantity") == [2, None, 3]


def test_type_mismatch_does_not_affect_other_fields(spark):
    name = 'a "quoted", it\'s \\ ' * 20_000
    parsed = collect_dicts(
        parse_fields(messages(spark, [payload(productPrice="1", productName=name)]))
    )
    assert parsed == [sale(productPrice=None, productName=name)]


@pytest.mark.parametrize(
    "field", ["transactionId", "productPrice", "productQuantity", "transactionDate"]
)
def test_single_field_parse_matches_full_parse(spark, field):
    edge_cases_df = messages(spark, EDGE_CASE_PAYLOADS)
    expected_df = parse_fields(edge_cases_df, keep=["offset"]).select("offset", field)
    assert_same_rows(
        collect_dicts(parse_fields(edge_cases_df, [field], keep=["offset"])),
        collect_dicts(expected_df),
    )


def generate_corrupt_payloads(count):
    """Yield copies of a valid payload with a few characters randomly inserted, replaced or deleted."""
    rng = random.Random(4)
    valid_payload = '{"transactionId": "t", "productQuantity": 3, "x": ["a", {"b": 1}], "currency": "u", "productPrice": 1.5}'
    fragments = [
        '"',
        "\\",
        "\n",
        "\n}",
        "\\q,",
        "}",
        "{",
        "[",
        "]",
        ",",
        ":",
        " ",
        "0",
        "-",
        ".",
        "e",
        "null",
        "",
    ]
    for _ in range(count):
        text = valid_payload
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(fragments)
                + text[position + rng.choice([0, 0, 1, 2, 9]) :]
            )
        yield text


def parse_with_python(text):
    """Return the JSON object at the start of `text`, or None if there is no valid object."""
    try:
        value, _ = json.JSONDecoder().raw_decode(text.lstrip(" \t\r\n"))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.mark.parametrize("diagnose", [False, True])
@pytest.mark.parametrize("fields", [["transactionId", "currency"], FIELDS])
def test_corrupt_payload_parsing_matches_python_json(spark, fields, diagnose):
    payloads = list(generate_corrupt_payloads(20_000))
    parsed_df = parse_fields(
        messages(spark, payloads), fields, keep=["offset"], diagnose=diagnose
    )
    for text, row in zip(
        payloads, collect_dicts(parsed_df.orderBy("offset")), strict=True
    ):
        expected = parse_with_python(text)
        if diagnose:
            assert (row["defect"] == "malformed") == (expected is None), text
        for name in fields:
            value = (expected or {}).get(name)
            if name == "productPrice":
                assert row[name] == (
                    value if type(value) in (int, float) else None
                ), text
            elif name == "productQuantity":
                assert row[name] == (value if type(value) is int else None), text
            elif value is None or isinstance(value, str):
                assert row[name] == value, text
            else:
                assert json.loads(row[name]) == value, text


def test_flatten_keeps_rows_with_null_struct(spark):
    struct = when(col("id") == 0, F.struct(lit("a").alias("x"), lit(2).alias("y")))
    assert_same_rows(
        collect_dicts(flatten(spark.range(2), struct, ["id"])),
        [{"id": 0, "x": "a", "y": 2}, {"id": 1, "x": None, "y": None}],
    )


SALE_STRATEGY = st.fixed_dictionaries(
    {name: st.none() | st.text() for name in FIELDS}
    | {
        "productPrice": st.none() | st.floats(),
        "productQuantity": st.none() | st.integers(-(2**31), 2**31 - 1),
        "transactionDate": st.none() | st.datetimes(timezones=st.just(UTC)),
    }
)


@settings(max_examples=12, deadline=None, database=None)
@given(st.lists(SALE_STRATEGY, min_size=10, max_size=40))
def test_encode_parse_round_trip(spark, sales):
    sales_df = create_df(spark, sales, TRANSACTION_SCHEMA)
    assert repr(collect_dicts(parse_fields(encode_messages(sales_df)))) == repr(
        collect_dicts(sales_df)
    )


@pytest.mark.parametrize("query", ["publish_transactions", "encode_messages"])
def test_messages_are_standard_json_keyed_by_transaction_id(spark, awkward_dir, query):
    def reject_constant(constant):
        raise AssertionError(f"{constant} is not JSON")

    decoded = []
    for row in collect_dicts(get_named_queries()[query](spark, awkward_dir)):
        fields = json.loads(row["payload"], parse_constant=reject_constant)
        price = fields["productPrice"]
        date_text = fields["transactionDate"]
        assert tuple(fields) == FIELDS
        assert row["message_key"] == fields["transactionId"]
        assert row.get("date_text", date_text) == date_text
        assert date_text is None or len(date_text) == len("2024-07-02T03:04:05.000000")
        timestamp = date_text and datetime.fromisoformat(date_text).replace(tzinfo=UTC)
        decoded.append(
            fields
            | {
                "productPrice": None if price is None else float(price),
                "transactionDate": timestamp,
            }
        )
    assert_same_rows(decoded, read_table(awkward_dir, "pending_transactions"))


@pytest.mark.parametrize("query", ["decode_payload", "stream_source"])
def test_decoding_replaces_invalid_utf8_bytes(spark, awkward_dir, query):
    def decode_utf8(raw):
        return None if raw is None else raw.decode(errors="replace")

    expected = [
        {name: row[name] for name in ("topic", "partition", "offset", "timestamp")}
        | {"message_key": decode_utf8(row["key"]), "payload": decode_utf8(row["value"])}
        for row in read_table(awkward_dir, "topic_messages")
    ]
    assert_same_rows(
        collect_dicts(get_named_queries()[query](spark, awkward_dir)), expected
    )
