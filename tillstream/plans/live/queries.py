"""Live tables over a data directory's topic. Each call processes the available messages and returns the table."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.codec import parse_fields
from tillstream.sources.dataset import (
    read_message_stream,
    read_receipt_stream,
    stored_transactions,
    topic_messages,
)
from tillstream.sources.workspace import OutputFolder
from tillstream.streaming import aggregates
from tillstream.streaming.prices import price_checks
from tillstream.streaming.receipts import receipt_matches
from tillstream.streaming.sessions import customer_sessions
from tillstream.streaming.velocity import velocity_alerts


def stream_hourly_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate hourly revenue per currency and category, updating it for late-arriving sales."""
    path = OutputFolder(spark, output).path("hourly_revenue")
    return aggregates.hourly_revenue(
        read_message_stream(spark, data_dir), path
    ).refresh()


def stream_trending_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the five best-selling products per 24-hour sliding window."""
    path = OutputFolder(spark, output).path("trending_products")
    return aggregates.trending_products(
        read_message_stream(spark, data_dir), path
    ).refresh()


def stream_customer_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running aggregates for each customer."""
    path = OutputFolder(spark, output).path("customer_totals")
    return aggregates.customer_totals(
        read_message_stream(spark, data_dir), path
    ).refresh()


def stream_customer_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each customer's sales using a 30-minute inactivity gap."""
    path = OutputFolder(spark, output).path("sessions")
    return customer_sessions(read_message_stream(spark, data_dir), path).refresh()


def stream_velocity_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit alerts for customers with five or more sales within ten minutes."""
    path = OutputFolder(spark, output).path("velocity_alerts")
    customer_history = parse_fields(topic_messages(spark, data_dir), ["customerId"])
    return velocity_alerts(
        read_message_stream(spark, data_dir), path, history=customer_history
    ).refresh()


def stream_receipt_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each message to the delivery receipt that confirmed it within ten minutes, if any."""
    path = OutputFolder(spark, output).path("receipt_matches")
    return receipt_matches(
        read_message_stream(spark, data_dir), read_receipt_stream(spark, data_dir), path
    ).refresh()


def stream_price_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare each incoming sale's price with the product's median price in the store."""
    path = OutputFolder(spark, output).path("price_checks")
    return price_checks(
        read_message_stream(spark, data_dir), stored_transactions(spark, data_dir), path
    ).refresh()
