"""Tests for per-key aggregates: correctness against a Python reference and row distribution across partitions."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from tests.support import assert_same_rows, collect_dicts
from tillstream.operators.joins import with_group_aggregates
from tillstream.session import scoped_settings


def max_task_size(df):
    counted_df = with_group_aggregates(
        df, "key", {(): {"rows": count("*")}}, spread_by="id"
    )
    partition_stats = (
        counted_df.groupBy(spark_partition_id())
        .agg(count("*").alias("size"), F.max("rows"))
        .collect()
    )
    assert sum(partition.size for partition in partition_stats) == df.count()
    return max(partition.size for partition in partition_stats)


@pytest.mark.parametrize(
    "keys",
    [[], [None] * 9, [None, *range(40)] * 3, [None, *range(40), *[7] * 30] * 3],
    ids=["empty", "no keys", "even", "one busy key"],
)
def test_aggregates_match_python_reference_with_nulls_and_duplicates(spark, keys):
    choose = random.Random(3).choice
    rows = [
        {"id": row_id, "key": key, "kind": choose([None, "a", "b"])}
        for row_id, key in enumerate(keys)
    ] * 2

    def aggregate_group(agg_func, row, *columns):
        matching_ids = [
            other["id"]
            for other in rows
            if all(other[column] == row[column] is not None for column in columns)
        ]
        return agg_func(matching_ids) if matching_ids else None

    aggregates = {("kind",): {"ids": F.sum("id")}, (): {"rows": count("*")}}
    actual_df = with_group_aggregates(
        spark.createDataFrame(rows, "id long, key long, kind string"),
        "key",
        aggregates,
        spread_by="id",
    )
    expected = [
        row
        | {
            "ids": aggregate_group(sum, row, "key", "kind"),
            "rows": aggregate_group(len, row, "key"),
        }
        for row in rows
    ]
    assert_same_rows(collect_dicts(actual_df), expected)


@pytest.mark.usefixtures("like_big_data")
@pytest.mark.parametrize("common", [0, None])
def test_hot_or_null_key_does_not_skew_partitions(spark, common):
    key = when(col("id") % 3 > 0, col("id")).otherwise(common)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert (
            max_task_size(spark.range(60_000, numPartitions=6).withColumn("key", key))
            < 10_000
        )


def test_task_size_stays_bounded_with_too_few_shuffle_partitions(spark):
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert (
            max_task_size(spark.range(1_000_000).withColumn("key", col("id") % 100_000))
            < 300_000
        )
