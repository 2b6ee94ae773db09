"""Test that sketch estimates stay within their error bounds relative to exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import avg, col, lit, md5

from tests.support import (
    NOON,
    write_file_atomically,
    delete_last_commit,
    make_message,
    read_table,
    collect_dicts,
    collect_sorted_tuples,
)
from tillstream.functions.money import has_revenue, revenue_cents, to_amount
from tillstream.operators import sketches
from tillstream.plans.estimates import queries as estimates
from tillstream.plans.ingest.queries import parse_json
from tillstream.sources.dataset import stored_transactions
from tillstream.sources.workspace import materialize


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_customers(spark, data_dir):
    exact = defaultdict(set)
    for row in read_table(data_dir, "stored_transactions"):
        if row["customerId"] is not None and row["transactionDate"]:
            day = row["transactionDate"].date()
            for period in [
                ("day", day),
                ("week", day - timedelta(days=day.weekday())),
                ("month", day.replace(day=1)),
            ]:
                exact[*period, row["productCategory"]].add(row["customerId"])
    actual = {
        row[:3]: row[3]
        for row in collect_sorted_tuples(
            estimates.approx_distinct_customers(spark, data_dir)
        )
    }
    assert actual == pytest.approx(
        {group: len(customers) for group, customers in exact.items()}, rel=0.02
    )


def test_customer_sketch_is_compact_and_accurate_at_high_cardinality(spark):
    sales_df = spark.range(500_000).select(
        col("id").cast("string").alias("customerId"),
        lit(NOON).alias("transactionDate"),
        lit("home").alias("productCategory"),
    )
    daily_sketches_df = sketches.daily_customer_sketches(sales_df)
    assert len(daily_sketches_df.first().sketch) < 33_000
    actual = [
        row.customers
        for row in sketches.estimate_customers(daily_sketches_df).collect()
    ]
    assert actual == pytest.approx([500_000] * 3, rel=0.02)


def test_revenue_quantiles(spark, data_dir):
    revenues = defaultdict(list)
    revenue_df = stored_transactions(spark, data_dir).filter(has_revenue())
    for currency, category, revenue in collect_sorted_tuples(
        revenue_df, "currency", "productCategory", to_amount(revenue_cents())
    ):
        revenues[currency, category].append(revenue)
    actual = collect_dicts(estimates.approx_revenue_quantiles(spark, data_dir))
    assert len(actual) == 5 * len(revenues)
    for row in actual:
        sorted_values = revenues[row["currency"], row["productCategory"]]
        min_rank = bisect_left(sorted_values, row["estimate"]) + 1
        max_rank = bisect_right(sorted_values, row["estimate"])
        tolerance = 0.001 * len(sorted_values) + 1
        assert row["transactions"] == len(sorted_values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(sorted_values) * row["quantile_pct"] / 100
            <= max_rank + tolerance
        )


def test_heavy_hitters_when_cardinality_far_exceeds_counters(spark, tmp_path):
    """A value frequent only in the first batch must be dropped, and one that becomes frequent later must be added."""
    batches = [
        ["early"] * 250 + ["hot"] * 3000,
        ["steady"] * 300 + [None] * 900,
        ["steady"] * 300 + [""] * 700,
    ]
    counts = Counter()
    for batch_index, frequent_ids in enumerate(batches):
        customers = frequent_ids + [f"rare{batch_index}-{i}" for i in range(18_000)]
        random.Random(batch_index).shuffle(customers)
        counts.update(customer for customer in customers if customer is not None)
        payloads = [
            "{}" if customer is None else f'{{"customerId": "{customer}"}}'
            for customer in customers
        ]
        messages = [
            make_message(offset, payload, partition=batch_index)
            for offset, payload in enumerate(payloads)
        ]
        write_file_atomically(tmp_path / "topic_messages.parquet", messages)
        actual = collect_dicts(
            estimates.approx_heavy_hitters(
                spark, str(tmp_path), str(tmp_path / "output")
            )
        )
        delete_last_commit(tmp_path / "output/heavy_hitters/checkpoint")
    assert {row["dimension_value"] for row in actual} == {"hot", "steady", ""}
    for row in actual:
        assert (row["dimension"], row["total"]) == ("customerId", counts.total())
        assert (
            0
            <= row["estimate"] - counts[row["dimension_value"]]
            <= 0.001 * counts.total()
        )


def test_seen_ids_have_no_false_negatives(spark, data_dir):
    stored_ids = {
        row["transactionId"] for row in read_table(data_dir, "stored_transactions")
    }
    flagged_df = estimates.approx_seen_ids(spark, data_dir)
    columns = flagged_df.columns[:-1]
    assert collect_sorted_tuples(flagged_df, *columns) == collect_sorted_tuples(
        parse_json(spark, data_dir).dropna(subset=["transactionId"]), *columns
    )
    membership_flags = set(
        collect_sorted_tuples(flagged_df, "transactionId", "maybe_stored")
    )
    assert all(
        maybe_stored
        for transaction_id, maybe_stored in membership_flags
        if transaction_id in stored_ids
    )
    unseen_flags = [
        maybe_stored
        for transaction_id, maybe_stored in membership_flags
        if transaction_id not in stored_ids
    ]
    assert sum(unseen_flags) <= 0.005 * len(unseen_flags) + 2


def test_bloom_table_is_compact_with_low_false_positive_rate(spark):
    ids_df = spark.range(400_000).withColumn("name", md5(col("id").cast("string")))
    bloom = sketches.BloomTable(
        materialize(sketches.BloomTable.of(ids_df.filter("id < 200000"), "name").blocks)
    )
    rates_df = (
        bloom.screen(ids_df, "name", "maybe")
        .groupBy(col("id") < 200_000)
        .agg(avg(col("maybe").cast("int")))
    )
    (_, false_positive_rate), (_, recall) = collect_sorted_tuples(rates_df)
    assert recall == 1 and false_positive_rate < 0.003
    assert bloom.blocks.count() <= 200_000 / 16 + 1
