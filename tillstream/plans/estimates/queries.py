"""Sketch-based queries over a data directory's store and topic."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import sketches
from tillstream.operators.codec import parse_fields
from tillstream.schema import POSITION_COLUMNS
from tillstream.sources.dataset import (
    read_message_stream,
    stored_transactions,
    topic_messages,
)
from tillstream.sources.workspace import OutputFolder
from tillstream.streaming.aggregates import dominant_values


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a customer sketch per day and category, then estimate distinct customers by day, week and month."""
    daily_sketches = sketches.daily_customer_sketches(
        stored_transactions(spark, data_dir)
    )
    return sketches.estimate_customers(
        OutputFolder(spark, output).table("customer_sketches").replace(daily_sketches)
    )


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail quantiles of revenue per sale, by currency and category."""
    return sketches.revenue_quantiles(stored_transactions(spark, data_dir))


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate which customers and products each account for at least 1% of the stream."""
    return dominant_values(
        read_message_stream(spark, data_dir),
        OutputFolder(spark, output).path("heavy_hitters"),
    ).refresh()


def approx_seen_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a Bloom filter of stored transaction IDs and check the topic's messages against it."""
    table = OutputFolder(spark, output).table("stored_ids")
    bloom_blocks = table.replace(
        sketches.BloomTable.of(
            stored_transactions(spark, data_dir), "transactionId"
        ).blocks
    )
    incoming_ids = parse_fields(
        topic_messages(spark, data_dir), ["transactionId"], keep=POSITION_COLUMNS
    ).dropna()
    return sketches.BloomTable(bloom_blocks).screen(
        incoming_ids, "transactionId", "maybe_stored"
    )
