"""Tests that stateful streams produce the same table regardless of arrival order, batch boundaries and restarts."""

import json
import random
import re
from itertools import count

import pytest

from tests.support import (
    assert_matches_sql,
    at,
    write_file_atomically,
    executed_plans,
    make_message,
    payload,
    read_table,
    make_receipt,
    sale,
    collect_sorted_tuples,
    with_ids,
    write_tables,
)
from tillstream.plans.ingest.queries import stream_deduplicate
from tillstream.plans.live import queries as live
from tillstream.schema import DOCUMENT_SCHEMA, MESSAGE_SCHEMA, RECEIPT_SCHEMA
from tillstream.session import scoped_settings
from tillstream.sources.folders import stream_parquet
from tillstream.sources.versioned import VersionedTable
from tillstream.streaming.receipts import receipt_matches
from tillstream.streaming.runner import await_termination
from tillstream.streaming.sessions import customer_sessions
from tillstream.streaming.velocity import velocity_alerts

STREAMING_QUERIES = [
    "ingest/quarantine_records",
    "ingest/stream_deduplicate",
    "live/stream_hourly_revenue",
    "live/stream_trending_products",
    "live/stream_customer_totals",
    "live/stream_customer_sessions",
    "live/stream_velocity_alerts",
    "live/stream_receipt_match",
    "live/stream_price_check",
]


@pytest.fixture
def after_sales(spark, tmp_path):
    """Provide a function that publishes more sales, restarts a query and returns its output table."""
    offsets = iter(range(1000))

    def run(query, *sale_overrides):
        write_file_atomically(
            tmp_path / "topic_messages.parquet",
            [
                make_message(next(offsets), payload(**overrides))
                for overrides in sale_overrides
            ],
        )
        return query(spark, str(tmp_path), str(tmp_path / "output"))

    return run


def make_sales_at_minutes(*minutes):
    return [
        {"transactionId": f"t{minute}", "transactionDate": at(minutes=minute)}
        for minute in minutes
    ]


def test_late_sale_merges_two_sessions(after_sales):
    def refresh_sessions(*minutes):
        sessions_df = after_sales(
            live.stream_customer_sessions, *make_sales_at_minutes(*minutes)
        )
        return collect_sorted_tuples(
            sessions_df, "first_sale", "last_sale", "transactions"
        )

    separate_session = (at(minutes=91), at(minutes=91), 1)
    assert refresh_sessions(0, 60, 91) == [
        (at(), at(), 1),
        (at(minutes=60), at(minutes=60), 1),
        separate_session,
    ]
    assert refresh_sessions(30) == [(at(), at(minutes=60), 3), separate_session]
    assert refresh_sessions() == [(at(), at(minutes=60), 3), separate_session]


def test_session_state_is_sharded_and_survives_shuffle_partition_changes(
    spark, tmp_path
):
    customers = [f"c{n}" for n in range(1500)]
    batches = [
        ("2", customers, (0, 60)),
        ("5", customers[::3], (30,)),
        ("1", customers[1::3], (90,)),
    ]
    offsets, topic_messages = count(), []
    for partitions, batch_customers, minutes in batches:
        sales = [
            payload(customerId=customer, **overrides)
            for overrides in make_sales_at_minutes(*minutes)
            for customer in batch_customers
        ]
        batch_messages = [make_message(next(offsets), value) for value in sales]
        write_file_atomically(tmp_path / "topic", batch_messages)
        topic_messages += batch_messages
        # A small Arrow batch size splits a shard's or customer's rows across batches.
        settings = {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
        with scoped_settings(spark, settings):
            sessions_df = customer_sessions(
                stream_parquet(spark, f"{tmp_path}/topic", MESSAGE_SCHEMA),
                str(tmp_path),
            ).refresh()
    assert_matches_sql(
        sessions_df,
        write_tables(tmp_path, topic_messages=topic_messages),
        "live/stream_customer_sessions",
    )
    last_write_df = spark.read.parquet(str(max(tmp_path.glob("table/[0-9]*"))))
    assert collect_sorted_tuples(last_write_df, "customerId") == sorted(
        zip(customers[1::3])
    )
    assert (
        spark.read.format("statestore").load(f"{tmp_path}/checkpoint").count()
        <= 2 * 256
    )


def test_sessions_with_edge_case_and_duplicate_sales_survive_restart(after_sales):
    # Synthetic customer IDs, including some that differ only in case, whitespace or Unicode normalization form.
    customer_ids = [
        "",
        " ",
        "ann",
        "Ann",
        "ann ",
        "ann\0",
        "\xe9",
        "e\u0301",
        "\U0001f6d2",
    ]
    invalid_sales = [{"customerId": None}, {"transactionDate": None}]
    assert after_sales(live.stream_customer_sessions, *invalid_sales).isEmpty()
    sales = [
        {"customerId": customer_id, "productQuantity": 2**31 - 1}
        for customer_id in customer_ids
    ]
    sales += [{"customerId": "bob", "productQuantity": None}, *invalid_sales]
    after_sales(live.stream_customer_sessions, *sales, *sales)
    sessions = collect_sorted_tuples(
        after_sales(live.stream_customer_sessions, *sales),
        "customerId",
        "transactions",
        "units",
    )
    assert sessions == sorted(
        [
            ("bob", 3, None),
            *((customer_id, 3, 3 * (2**31 - 1)) for customer_id in customer_ids),
        ]
    )


def test_rejects_existing_table_without_checkpoint(spark, after_sales, tmp_path):
    VersionedTable(spark, str(tmp_path / "output/sessions/table")).replace(
        spark.range(1)
    )
    with pytest.raises(ValueError, match="count messages twice"):
        after_sales(live.stream_customer_sessions, {})


def test_late_sale_triggers_and_updates_alerts(after_sales):
    def refresh_alerts(*minutes):
        return collect_sorted_tuples(
            after_sales(live.stream_velocity_alerts, *make_sales_at_minutes(*minutes)),
            "alert_time",
            "recent_sales",
        )

    assert refresh_alerts(2, 9, 10, 11, 12, 12) == []
    assert refresh_alerts(3, 12) == [(at(minutes=11), 5), (at(minutes=12), 5)]
    assert refresh_alerts(11.5) == [
        (at(minutes=11), 5),
        (at(minutes=11.5), 6),
        (at(minutes=12), 6),
    ]


def test_new_sales_update_trending_product_ranks(after_sales):
    def refresh_ranking(**units_by_product):
        sales = [
            {"productId": product, "productQuantity": quantity}
            for product, quantity in units_by_product.items()
        ]
        trending_df = after_sales(live.stream_trending_products, *sales)
        return "".join(
            product
            for _, product in sorted(
                set(collect_sorted_tuples(trending_df, "units_rank", "productId"))
            )
        )

    assert refresh_ranking(a=9, b=8, c=7, d=6, e=5, f=4) == "abcde"
    assert refresh_ranking(f=4) == "abfcd"


def test_drops_duplicates_but_keeps_corrections_and_sales_without_id(after_sales):
    sales = [{}, {}, {"productPrice": "NaN"}, {"transactionId": None}]
    assert after_sales(stream_deduplicate, *sales).count() == 3
    assert after_sales(stream_deduplicate, *sales).count() == 4
    assert after_sales(stream_deduplicate, {"currency": None}).count() == 5


def test_receipts_match_messages_regardless_of_arrival_order(spark, tmp_path):
    def refresh_delays(new_offsets, new_receipts):
        write_file_atomically(
            tmp_path / "topic_messages.parquet",
            [make_message(offset, None) for offset in new_offsets],
        )
        write_file_atomically(
            tmp_path / "delivery_receipts.parquet", new_receipts, RECEIPT_SCHEMA
        )
        matches_df = live.stream_receipt_match(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        return collect_sorted_tuples(matches_df, "offset", "delay_seconds")

    assert refresh_delays(
        [0],
        [make_receipt(1, at(seconds=600)), make_receipt(0, at(seconds=1), "timed out")],
    ) == [(0, None)]
    assert refresh_delays([1], [make_receipt(0, at(seconds=9))]) == [
        (0, 9.0),
        (1, 600.0),
    ]
    late_receipts = [
        make_receipt(0, at(seconds=30)),
        make_receipt(1, at(seconds=2)),
        make_receipt(1, at(seconds=-1)),
    ]
    assert refresh_delays([], late_receipts) == [(0, 9.0), (1, 2.0)]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (customer_sessions, "live/stream_customer_sessions"),
        (velocity_alerts, "live/stream_velocity_alerts"),
        (receipt_matches, "live/stream_receipt_match"),
    ],
)
def test_work_per_batch_does_not_grow_with_history(spark, tmp_path, job, statement):
    """Run 20 micro-batches, each containing sales from bursts spread across one week."""
    rng = random.Random(3)
    num_batches = 20
    batch_size = 30
    timestamps = [
        at(hours=-7 * rng.randrange(24), seconds=rng.randrange(2400))
        for _ in range(num_batches * batch_size)
    ]
    sales = [
        payload(transactionId=f"t{n}", customerId=f"c{n % 2}", transactionDate=t)
        for n, t in enumerate(timestamps)
    ]
    topic_messages = [
        make_message(offset, value, timestamp=timestamps[offset])
        for offset, value in enumerate(sales)
    ]
    receipts = [
        make_receipt(offset, timestamps[offset])
        for offset in rng.choices(range(len(topic_messages)), k=len(topic_messages))
    ]
    inputs = (
        [(topic_messages, MESSAGE_SCHEMA), (receipts, RECEIPT_SCHEMA)]
        if job is receipt_matches
        else [(topic_messages, MESSAGE_SCHEMA)]
    )
    for input_index, (rows, schema) in enumerate(inputs):
        for batch in range(num_batches):
            write_file_atomically(
                tmp_path / f"input{input_index}",
                rows[batch * batch_size : (batch + 1) * batch_size],
                schema,
            )

    streams = [
        stream_parquet(spark, f"{tmp_path}/input{n}", schema, 1)
        for n, (_, schema) in enumerate(inputs)
    ]
    live_table = job(*streams, str(tmp_path / "output"))
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with scoped_settings(spark, settings), executed_plans(spark) as plans:
        query = live_table.start(follow=False)
        await_termination(query)
    state_update_counts = [
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    ]
    assert (
        len(state_update_counts) == num_batches
        and max(state_update_counts) <= 3 * batch_size
    )
    # Table compaction is the only job that reads earlier output.
    assert sum(bool(re.search("Location: .*/output/", plan)) for plan in plans) == 1
    data_dir = write_tables(
        tmp_path, topic_messages=topic_messages, delivery_receipts=receipts
    )
    assert_matches_sql(live_table.table.read(), data_dir, statement)
    assert not live_table.table.read().isEmpty()


def test_velocity_alerts_shard_hot_key_state_and_count_all_sales(spark, tmp_path):
    seconds = random.Random(8).sample(range(1500), 300)
    for offsets, hot_customers in [(range(200), ["ann"]), (range(200, 400), [])]:
        sales = [
            payload(
                transactionId=f"t{n % 300}",
                transactionDate=at(seconds=seconds[n % 300]),
            )
            for n in offsets
        ]
        write_file_atomically(
            tmp_path / "topic",
            [make_message(offset, value) for offset, value in zip(offsets, sales)],
        )
        stream = stream_parquet(spark, str(tmp_path / "topic"), MESSAGE_SCHEMA)
        alerts_df = velocity_alerts(
            stream, str(tmp_path), min_sales=1, busy_customers=hot_customers
        ).refresh()
    expected = [
        (at(seconds=end), sum(end - 600 < second <= end for second in seconds))
        for end in sorted(seconds)
    ]
    assert collect_sorted_tuples(alerts_df, "alert_time", "recent_sales") == expected
    assert (
        spark.read.format("statestore").load(f"{tmp_path}/checkpoint").count() == 4 * 16
    )


def test_detects_hot_customer_keys_automatically(after_sales, tmp_path):
    customers = (
        ["ann"] * 60 + ["bob"] * 3 + [None] * 200 + [f"c{n}" for n in range(137)]
    )
    after_sales(
        live.stream_velocity_alerts,
        *[{"customerId": customer} for customer in customers],
    )
    assert json.loads(next(tmp_path.rglob("busy.json")).read_text()) == [
        "ann",
        "bob",
        "guest_checkout",
    ]


def test_baseline_prices_are_unchanged_on_restart_after_store_grows(
    after_sales, tmp_path
):
    for prices in ([10.0], [90.0, 90.0]):
        write_file_atomically(
            tmp_path / "stored_transactions.parquet",
            with_ids([sale(productPrice=p) for p in prices]),
            DOCUMENT_SCHEMA,
        )
        price_checks_df = after_sales(live.stream_price_check, {})
    assert collect_sorted_tuples(price_checks_df, "usual_price") == [(10.0,), (10.0,)]
