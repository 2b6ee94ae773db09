"""Query tests on small inputs with hand-computed expected results."""

import math
from datetime import date

import pytest

from tests.support import (
    at,
    make_progress_record,
    make_message,
    payload,
    sale,
    collect_sorted_tuples,
    with_ids,
    write_tables,
)
from tillstream.plans.catalog import get_named_queries

JULY, AUGUST = date(2024, 7, 1), date(2024, 8, 1)


@pytest.fixture
def result_of(spark, tmp_path):
    def run_query(name, *columns, stored=(), **tables):
        data_dir = write_tables(
            tmp_path, stored_transactions=with_ids(stored), **tables
        )
        return collect_sorted_tuples(
            get_named_queries()[name](spark, data_dir), *columns
        )

    return run_query


def bought(transaction_id, seconds=0, **overrides):
    return sale(
        transactionId=transaction_id, transactionDate=at(seconds=seconds), **overrides
    )


def test_customer_rfm(result_of):
    sales = [("a", 0, 10.0), ("b", 1, 1.0), ("b", 2, 1.0), ("c", 2, 50.0)]
    sales += [("d", 0, 1.0), ("d", 1, 1.0), ("d", 3, 1.005)]
    stored = [
        bought("t", seconds, customerId=customer, productPrice=price, productQuantity=1)
        for customer, seconds, price in sales
    ]
    assert result_of("customer_rfm", stored=stored) == [
        ("USD", "a", at(), 1, 10.0, 1, 1, 3),
        ("USD", "b", at(seconds=2), 2, 2.0, 2, 3, 1),
        ("USD", "c", at(seconds=2), 1, 50.0, 2, 1, 4),
        ("USD", "d", at(seconds=3), 3, 3.01, 4, 4, 2),
    ]


def test_batch_latency(result_of):
    messages = [
        make_message(n, value, timestamp=at(seconds=n))
        for n, value in enumerate(["ab", None, "c", "d"])
    ]
    progress_log = [
        make_progress_record(1, 3, at(seconds=10)),
        make_progress_record(2, 3, at(seconds=20)),
        make_progress_record(3, 4, None),
    ]
    latency = result_of(
        "batch_latency", topic_messages=messages, checkpoint_offsets=progress_log
    )
    assert sorted(latency) == [(1, 3, 3, 9.0, 10.0, 10.0), (2, 0, 0, None, None, None)]


def test_watermark_loss(result_of):
    messages = [
        make_message(n, payload(transactionDate=at(hours=-hours_late)))
        for n, hours_late in enumerate([500, 0, 1, 7, 100])
    ]
    messages += [
        make_message(5, "{}"),
        make_message(9, payload(transactionDate=at(days=-99)), partition=1),
    ]
    losses = result_of(
        "watermark_loss",
        "allowance_hours",
        "dated_messages",
        "dropped",
        topic_messages=messages,
    )
    assert losses == [
        (1, 6, 2),
        (6, 6, 2),
        (24, 6, 1),
        (72, 6, 1),
        (168, 6, 0),
        (336, 6, 0),
    ]


def test_partition_balance(result_of):
    hours_and_partitions = [(0, 0), (0, 1), (0, 1), (0, 1), (1, 2)]
    messages = [
        make_message(n, "xy", partition=p, timestamp=at(hours=h))
        for n, (h, p) in enumerate(hours_and_partitions)
    ]
    assert result_of("partition_balance", topic_messages=messages) == [
        ("sales", at(), 4, 8, 2, 0, 1, 1.5),
        ("sales", at(hours=1), 1, 2, 3, 2, 2, 3.0),
    ]


def test_double_charges(result_of):
    stored = [
        bought("a"),
        bought("a"),
        bought("b", 60),
        bought("c", 121),
        bought("d", 122),
        bought(None, 1),
    ]
    stored.append(bought("d", 122, productQuantity=1))
    assert result_of("double_charges", stored=stored) == [
        ("b", "ann", at(seconds=60), "a", 60.0)
    ]


def test_return_matching(result_of):
    stored = [
        bought("early"),
        bought("tie a", 5),
        bought("tie b", 5),
        bought("later", 10),
    ]
    returns = [
        ("too many", 5, -4),
        ("just in time", 10 + 720 * 3600, -3),
        ("too late", 11 + 720 * 3600, -1),
    ]
    stored += [
        bought(transaction_id, seconds, productQuantity=quantity)
        for transaction_id, seconds, quantity in returns
    ]
    assert result_of(
        "return_matching",
        "transactionId",
        "purchase_id",
        "exceeds_purchase",
        stored=stored,
    ) == [
        ("just in time", "later", False),
        ("too late", None, None),
        ("too many", "tie b", True),
    ]


def test_revenue_bridge(result_of):
    sales = [
        ("a", 0, 1),
        ("a", 0, 2),
        ("twice", 30, 2),
        ("b", 900, 7),
        ("back", 999, -4),
    ]
    stored = [
        bought(transaction_id, seconds, productPrice=10.0, productQuantity=quantity)
        for transaction_id, seconds, quantity in sales
    ]
    assert result_of("revenue_bridge", stored=stored) == [
        ("USD", JULY, 80.0, 10.0, 20.0, 40.0, 50.0)
    ]


def test_price_volume_effects(result_of):
    sales = [("both", 0, 10.0, 2), ("both", 0, 13.0, 1), ("lost", 0, 5.0, 1)]
    sales += [
        ("both", 31, 12.0, 5),
        ("gained", 31, 7.0, 1),
        ("both", 31, 12.0, -1),
        ("both", 100, 1.0, 1),
    ]
    stored = [
        sale(
            productId=product,
            transactionDate=at(days=day),
            productPrice=price,
            productQuantity=quantity,
        )
        for product, day, price, quantity in sales
    ]
    assert result_of("price_volume_effects", stored=stored) == [
        ("USD", AUGUST, 38.0, 5.0, 22.0, 7.0, 5.0, 67.0)
    ]


def test_sale_change_log(result_of):
    payloads = [
        payload(productPrice=-0.0),
        payload(productPrice=2.0, currency=None),
        None,
        None,
        payload(productPrice=1),
    ]
    messages = [
        make_message(offset, value, key="t1") for offset, value in enumerate(payloads)
    ]
    columns = [
        "offset",
        "change_number",
        "change_type",
        "changed_fields",
        "old_revenue",
        "new_revenue",
    ]
    change_log = result_of(
        "sale_change_log",
        *columns,
        stored=[sale(), sale(productPrice=0.0)],
        topic_messages=messages,
    )
    assert sorted(change_log) == [
        (1, 1, "update", "productPrice,currency", 0.0, 6.0),
        (2, 2, "delete", None, 6.0, None),
        (4, 3, "insert", None, None, 3.0),
    ]


def test_value_drift(result_of):
    baseline = [("a", 1.0), ("a", 2.0), ("b", 3.0), ("c", 4.0), (None, math.nan)]
    stored = [sale(productBrand=brand, productPrice=price) for brand, price in baseline]
    incoming = [("a", 3.5), ("d", 9.0), ("d", 9.0), ("d", "Infinity")]
    messages = [
        make_message(n, payload(productBrand=b, productPrice=p, currency=None))
        for n, (b, p) in enumerate(incoming)
    ]
    drift = {
        row[1]: row[2:]
        for row in result_of("value_drift", stored=stored, topic_messages=messages)
    }
    assert (drift.pop("productBrand"), drift.pop("productPrice")) == (
        (0, 0.2, 0.75),
        (0.25, 0.2, 0.75),
    )
    assert drift.pop("currency") == (1, 0, None)
    assert list(drift.values()) == [(0, 0, 0)] * 4


def test_standardize_transactions_normalizes_unicode_in_currency(result_of):
    stored = [sale(currency=variant) for variant in ("\xe9ur", "e\u0301ur", " \xc9UR")]
    assert (
        result_of("standardize_transactions", "currency", stored=stored)
        == [("\xc9UR",)] * 3
    )


@pytest.mark.parametrize(
    ("name", "column", "total"),
    [
        ("event_lateness", "over_7_days", 5),
        ("watermark_loss", "dropped", 30),
        ("daily_rollup_refresh", "added", 10),
        ("stream_hourly_revenue", "transactions", 10),
        ("stream_customer_sessions", "transactions", 10),
        ("stream_velocity_alerts", "recent_sales", 10),
        ("stream_trending_products", "units", 60),
    ],
)
def test_handles_min_and_max_timestamps(result_of, name, column, total):
    boundary_seconds = [2**63 // 10**6, -(2**63 // 10**6)] * 5
    messages = [
        make_message(n, payload(transactionId=f"t{n}", transactionDate=seconds))
        for n, seconds in enumerate(boundary_seconds)
    ]
    assert (
        sum(value for (value,) in result_of(name, column, topic_messages=messages))
        == total
    )
