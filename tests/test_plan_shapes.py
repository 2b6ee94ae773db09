"""Test the physical plan properties that jobs need to scale to large, skewed data."""

import re

import pytest
from pyspark.sql.functions import col, greatest, lit

from tests.support import (
    documents,
    executed_plans,
    create_df,
    sale,
    collect_sorted_tuples,
)
from tillstream.functions.offsets import partition_predicate
from tillstream.models.anomalies import anomaly_scores
from tillstream.operators.cleaning import with_copies
from tillstream.operators.codec import parse_sales
from tillstream.operators.graphs import large_star, small_star
from tillstream.operators.joins import look_up
from tillstream.plans.catalog import get_named_queries
from tillstream.schema import MESSAGE_SCHEMA, POSITION_COLUMNS
from tillstream.session import scoped_settings
from tillstream.sources.dataset import topic_messages


@pytest.fixture
def plan_of(capsys, spark):
    def explain(df):
        with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_parsing_reads_only_payload_without_shuffle_or_python_udf(
    spark, tiny_dir, plan_of
):
    plan = plan_of(parse_sales(topic_messages(spark, tiny_dir)))
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<value:binary>" in plan


def test_filters_on_parsed_fields_do_not_reparse_json(spark, tiny_dir, plan_of):
    sales_df = parse_sales(topic_messages(spark, tiny_dir), keep=["partition"])
    filtered_plan = plan_of(
        sales_df.filter("currency = 'USD' AND revenue > 5 AND partition = 3")
    )
    assert filtered_plan.count("from_json") == plan_of(sales_df).count("from_json")
    assert "EqualTo(partition,3)" in filtered_plan


def test_transaction_filters_are_pushed_down_to_scan(spark, tiny_dir, plan_of):
    plan = plan_of(get_named_queries()["filter_transactions"](spark, tiny_dir))
    for pushed_filter in (
        "GreaterThanOrEqual(transactionDate",
        "EqualTo(currency,USD)",
        "In(productCategory",
    ):
        assert pushed_filter in plan


@pytest.mark.parametrize(
    "name", ["delivery_report", "offset_gaps", "delivery_reconciliation"]
)
def test_offset_queries_prune_payload_column(spark, tiny_dir, plan_of, name):
    assert "value:binary" not in plan_of(get_named_queries()[name](spark, tiny_dir))


def test_revenue_bridge_scans_stored_amounts_once(spark, tiny_dir):
    with executed_plans(spark) as plans:
        get_named_queries()["revenue_bridge"](spark, tiny_dir).collect()
    store_scan_plans = [plan for plan in plans if "stored_transactions" in plan]
    assert sorted("productPrice" in plan for plan in store_scan_plans) == [False, True]


def test_top_k_applies_partial_limit_before_shuffle(spark, tiny_dir, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(get_named_queries()["top_k_revenue"](spark, tiny_dir)),
    )


@pytest.mark.usefixtures("like_big_data")
@pytest.mark.parametrize(
    "join",
    [
        lambda df: look_up(df, df.groupBy("key").count(), ["key"]),
        lambda df: large_star(df.toDF("node", "root")),
        lambda df: small_star(df.toDF("root", "node")),
    ],
    ids=["look_up", "large_star", "small_star"],
)
def test_uses_skew_join_when_aggregate_is_too_large_to_broadcast(spark, plan_of, join):
    skewed_key = greatest(col("id") % 1000 - 800, lit(0))
    skew_join_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with scoped_settings(spark, skew_join_settings):
        joined_df = join(
            spark.range(1000, 61_000, numPartitions=6).withColumn("key", skewed_key)
        )
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("step", [with_copies, anomaly_scores])
def test_sales_are_shuffled_once_when_keys_exceed_broadcast_threshold(
    spark, plan_of, step
):
    sales_df = documents(
        spark,
        [
            sale(transactionId=f"t{n // 2}", customerId=f"c{n // 2}")
            for n in range(10_000)
        ],
    )
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        plan = plan_of(step(sales_df))
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan


def test_partition_predicate_applies_per_partition_conditions(spark):
    positions = [
        (topic, partition, offset)
        for topic in "abc"
        for partition in range(-1, 9)
        for offset in range(9)
    ]
    start_offsets = {("a", 0): 3, ("a", 1): 5, ("a", 4): 8, ("a", 7): 1, ("b", 2): 2}
    messages_df = create_df(
        spark,
        [dict(zip(POSITION_COLUMNS, position)) for position in positions],
        MESSAGE_SCHEMA,
    )
    for default in (True, False):
        predicate = partition_predicate(
            {
                partition: col("offset") >= start
                for partition, start in start_offsets.items()
            },
            default,
        )
        expected = [
            row
            for row in positions
            if (
                row[2] >= start_offsets[row[:2]]
                if row[:2] in start_offsets
                else default
            )
        ]
        assert (
            collect_sorted_tuples(messages_df.filter(predicate), *POSITION_COLUMNS)
            == expected
        )
