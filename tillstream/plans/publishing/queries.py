"""Queries that publish a data directory's pending sales or generate synthetic sales with matching row counts."""

import logging
import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object

from tillstream.batch.publish import (
    publish,
    publish_ingest_and_report,
    publish_with_receipts,
)
from tillstream.functions.times import timestamp_literal, format_wire_time
from tillstream.operators import codec
from tillstream.operators.delivery import audit_receipts
from tillstream.operators.synthetic import SalesGenerator
from tillstream.schema import POSITION_COLUMNS, RECEIPT_SCHEMA, SALE_SCHEMA
from tillstream.sources import dataset
from tillstream.sources.stores import FolderStore
from tillstream.sources.topics import FolderTopic
from tillstream.sources.workspace import OutputFolder
from tillstream.streaming.feed import publish_and_ingest, publish_synthetic_sales

logger = logging.getLogger(__name__)


def publish_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish pending sales as keyed JSON messages and return the topic's messages decoded as strings."""
    messages = codec.decode_messages(
        _publish_pending(spark, data_dir, output), keep=["topic"]
    )
    return messages.withColumn(
        "date_text", get_json_object("payload", "$.transactionDate")
    )


def sink_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish pending sales and return each message's key and parsed sale, as a consumer would read them."""
    messages = _publish_pending(spark, data_dir, output).withColumn(
        "message_key", col("key").cast("string")
    )
    return codec.parse_fields(messages, keep=["topic", "message_key"])


def publish_delivery_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish pending sales and join each successful delivery receipt to its sale on topic, partition and offset."""
    out = OutputFolder(spark, output)
    topic = FolderTopic(out.path("topic"))
    receipt_store = FolderStore(out.path("receipts"))
    publish_with_receipts(
        dataset.pending_transactions(spark, data_dir), topic, receipt_store
    )
    receipts = receipt_store.read(spark, RECEIPT_SCHEMA)
    messages = topic.read(spark)
    logger.info(
        "messages by their receipts: %s",
        audit_receipts(receipts, messages).first().asDict(),
    )
    fields = ["transactionId", "productId", "transactionDate"]
    published_sales = codec.parse_fields(messages, fields, keep=POSITION_COLUMNS)
    confirmed = receipts.filter(col("error").isNull()).join(
        published_sales, list(POSITION_COLUMNS), "left"
    )
    return confirmed.select("message_key", *POSITION_COLUMNS, "reported_at", *fields)


def publish_ingest_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run end to end: publish pending sales, ingest them, and report revenue per currency and category."""
    out = OutputFolder(spark, output)
    topic = FolderTopic(out.path("topic"))
    store = FolderStore(out.path("store"))
    pending_sales = dataset.pending_transactions(spark, data_dir)
    return publish_ingest_and_report(
        pending_sales, topic, store, out.path("checkpoint")
    )


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message key and payload for each pending sale without publishing it (dry run)."""
    return codec.decode_messages(
        codec.encode_messages(dataset.pending_transactions(spark, data_dir))
    )


def format_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending sale's event time in the wire format."""
    date_text = format_wire_time(col("transactionDate")).alias("date_text")
    return dataset.pending_transactions(spark, data_dir).select(
        "transactionId", "transactionDate", date_text
    )


def generate_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a deterministic table of synthetic sales with the same row count as the store."""
    sales = SalesGenerator().table(
        spark, dataset.stored_transactions(spark, data_dir).count()
    )
    return OutputFolder(spark, output).table("synthetic_sales").replace(sales)


def generate_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one synthetic sale per pending sale, sending a quarter of them per micro-batch."""
    out = OutputFolder(spark, output)
    topic = FolderTopic(out.path("topic"))
    num_rows = dataset.pending_transactions(spark, data_dir).count()
    publish_synthetic_sales(
        spark,
        topic,
        out.path("checkpoint"),
        num_rows,
        rate=_quarter_batch_size(num_rows),
        interval=timedelta(0),
    )
    return codec.decode_messages(
        spark.read.parquet(topic.path), keep=["row_id", "batch_index", "topic"]
    )


def live_feed_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Concurrently publish and ingest one synthetic sale per pending sale, with event times in the last week."""
    out = OutputFolder(spark, output)
    topic = FolderTopic(out.path("topic"))
    store = FolderStore(out.path("store"))
    num_rows = dataset.pending_transactions(spark, data_dir).count()
    run_start = publish_and_ingest(
        spark,
        topic,
        store,
        out.path("checkpoint"),
        num_rows,
        _quarter_batch_size(num_rows),
        interval=timedelta(0),
    )
    return store.read(spark, SALE_SCHEMA).withColumn(
        "run_start", timestamp_literal(run_start)
    )


def gen_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic transaction ID for each stored document."""
    return _build_masking_values(spark, data_dir, "transactionId")


def gen_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic product, currency and payment method for each stored document."""
    names = (
        "productId",
        "productName",
        "productCategory",
        "productBrand",
        "currency",
        "paymentMethod",
    )
    return _build_masking_values(spark, data_dir, *names)


def gen_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic price for each stored document."""
    return _build_masking_values(spark, data_dir, "productPrice")


def gen_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic quantity for each stored document."""
    return _build_masking_values(spark, data_dir, "productQuantity")


def gen_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic customer username for each stored document."""
    return _build_masking_values(spark, data_dir, "customerId")


def gen_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic event time for each stored document."""
    return _build_masking_values(spark, data_dir, "transactionDate")


def _quarter_batch_size(rows: int) -> int:
    return max(math.ceil(rows / 4), 1)


def _publish_pending(
    spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    topic = FolderTopic(OutputFolder(spark, output).path("topic"))
    delivered_count = publish(dataset.pending_transactions(spark, data_dir), topic)
    logger.info("delivered %d messages to %s", delivered_count, topic.name)
    return topic.read(spark)


def _build_masking_values(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Generate values for masking real data in a test copy of the store. They depend only on `_id`."""
    fields = SalesGenerator().fields(col("_id"))
    return dataset.stored_transactions(spark, data_dir).select(
        "_id", *[fields[name].alias(name) for name in names]
    )
