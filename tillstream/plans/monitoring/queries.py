"""Health checks on a data directory's topic, delivery receipts and progress log."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import delivery, drift, progress
from tillstream.sources.dataset import (
    checkpoint_offsets,
    delivery_receipts,
    stored_transactions,
    topic_messages,
)


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered message count and offset range per topic and partition."""
    return delivery.count_messages_per_partition(topic_messages(spark, data_dir))


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hourly message skew across the topic's partitions."""
    return delivery.partition_balance(topic_messages(spark, data_dir))


def delivery_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publisher's hourly failure rate and most frequent error."""
    return delivery.hourly_failures(delivery_receipts(spark, data_dir))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message key as delivered, lost, undelivered, repeated or unconfirmed."""
    return delivery.reconcile_receipts(
        delivery_receipts(spark, data_dir), topic_messages(spark, data_dir)
    )


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that messages are keyed by transaction ID and that each key maps to a single partition."""
    return delivery.audit_keys(topic_messages(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges within each partition."""
    return progress.offset_gaps(topic_messages(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ingestion job's consumer lag per partition."""
    return progress.consumer_lag(
        topic_messages(spark, data_dir), checkpoint_offsets(spark, data_dir)
    )


def batch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message volume and latency for each committed micro-batch."""
    return progress.batch_latency(
        topic_messages(spark, data_dir), checkpoint_offsets(spark, data_dir)
    )


def event_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay between event time and publish time, per publish date."""
    return progress.event_lateness(topic_messages(spark, data_dir))


def watermark_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales that each candidate watermark delay would drop."""
    return progress.watermark_loss(topic_messages(spark, data_dir))


def value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in field values against the stored history, per publish date."""
    return drift.value_drift(
        topic_messages(spark, data_dir), stored_transactions(spark, data_dir)
    )
