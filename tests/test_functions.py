"""Tests for money, time and text column expressions."""

import math
import random
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.support import documents, collect_dicts, sale, collect_sorted_tuples
from tillstream.functions.money import price_cents, revenue_cents, positive_price_cents
from tillstream.functions.times import GRAINS, period_start
from tillstream.operators.cleaning import standardize


def values(spark, sales, column):
    return [
        row["value"]
        for row in collect_dicts(
            documents(spark, sales).orderBy("_id").select(column.alias("value"))
        )
    ]


def test_prices_round_half_up_from_decimal_representation(spark):
    rng = random.Random(1)
    prices = [1.005, -1.005, 2.675, 0.004, 0.005, 1e9, -1e9, 999999999.995, 1e-300]
    prices += [
        round(rng.uniform(-(10**exponent), 10**exponent), digits)
        for exponent in range(9)
        for digits in (2, 3, 9) * 30
    ]
    expected = [
        int((Decimal(repr(price)) * 100).quantize(Decimal(1), ROUND_HALF_UP))
        for price in prices
    ]
    assert (
        values(spark, [sale(productPrice=price) for price in prices], price_cents())
        == expected
    )


def test_invalid_prices_are_null(spark):
    sales = [
        sale(productPrice=price)
        for price in (None, math.nan, math.inf, -1.1e9, 0.0, -1.0, 0.001)
    ]
    assert values(spark, sales, price_cents()) == [None, None, None, None, 0, -100, 0]
    assert values(spark, sales, positive_price_cents()) == [None] * 6 + [0]


def test_revenue_stays_exact_beyond_64_bits(spark):
    assert values(
        spark, [sale(productPrice=1e9, productQuantity=2**31 - 1)], revenue_cents()
    ) == [10**11 * (2**31 - 1)]


def test_period_start_uses_utc_for_pre_epoch_timestamps(spark):
    sales = [sale(transactionDate=datetime(1969, 12, 31, 23, 59, 59, 999999, UTC))]
    starts = [
        values(spark, sales, period_start("transactionDate", grain))[0]
        for grain in GRAINS
    ]
    assert starts == [
        datetime(1969, 12, *parts, tzinfo=UTC)
        for parts in [(31, 23), (31,), (29,), (1,)]
    ]


def test_period_start_rejects_unknown_grain(spark):
    with pytest.raises(ValueError, match="grain"):
        period_start("transactionDate", "fortnight")


def test_standardize_normalizes_text_and_is_idempotent(spark):
    composed = "caf\u00e9 cr\u00e8me"
    decomposed = "cafe\u0301 cre\u0300me"
    names = [
        composed.replace(" ", "  "),
        f" {decomposed}\r\n".replace(" ", "\t"),
        composed.upper(),
        decomposed.title(),
    ]
    standardized_df = standardize(
        documents(
            spark,
            [
                sale(productName=name, currency=" usd", productBrand="\t")
                for name in names
            ],
        )
    )
    distinct_rows = set(
        collect_sorted_tuples(
            standardized_df, "productName", "currency", "productBrand", "changed"
        )
    )
    assert distinct_rows == {("caf\u00e9 cr\u00e8me", "USD", None, True)}
    assert set(collect_sorted_tuples(standardize(standardized_df), "changed")) == {
        (False,)
    }
