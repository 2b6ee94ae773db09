"""Readers for the five tables in a sales data directory, each a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.schema import (
    DOCUMENT_SCHEMA,
    PROGRESS_SCHEMA,
    RECEIPT_SCHEMA,
    TRANSACTION_SCHEMA,
)
from tillstream.sources.folders import stream_parquet
from tillstream.sources.topics import FolderTopic


def stored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents in the append-only store. `_id` increases with write order."""
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(
        f"{data_dir}/stored_transactions.parquet"
    )


def pending_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales waiting to be published."""
    return spark.read.schema(TRANSACTION_SCHEMA).parquet(
        f"{data_dir}/pending_transactions.parquet"
    )


def get_retained_topic(data_dir: str) -> FolderTopic:
    """Return the topic of retained messages, for batch or streaming reads."""
    return FolderTopic(f"{data_dir}/topic_messages.parquet")


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic's retained messages as a batch."""
    return get_retained_topic(data_dir).read(spark)


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic's retained messages as a stream."""
    return get_retained_topic(data_dir).stream(spark)


def delivery_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the publisher's delivery log, which records the outcome of each send attempt."""
    return spark.read.schema(RECEIPT_SCHEMA).parquet(
        f"{data_dir}/delivery_receipts.parquet"
    )


def read_receipt_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the publisher's delivery log as a stream."""
    return stream_parquet(
        spark, f"{data_dir}/delivery_receipts.parquet", RECEIPT_SCHEMA
    )


def checkpoint_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the progress log of an ingest job that consumed the topic."""
    return spark.read.schema(PROGRESS_SCHEMA).parquet(
        f"{data_dir}/checkpoint_offsets.parquet"
    )
