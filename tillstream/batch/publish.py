"""Publish sales to the topic, as a standalone job or as the first stage of the end-to-end pipeline."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from tillstream.operators.codec import encode_messages
from tillstream.operators.reports import revenue_by
from tillstream.schema import RECEIPT_SCHEMA, SALE_SCHEMA
from tillstream.sources import files
from tillstream.sources.stores import Store
from tillstream.sources.topics import FolderTopic, Topic
from tillstream.sources.workspace import materialize
from tillstream.streaming.ingest import start_ingest
from tillstream.streaming.runner import await_termination


def publish(transactions: DataFrame, topic: Topic) -> int:
    """Send each sale as a JSON message keyed by transaction id, and return the number delivered.

    Blocks until all messages are delivered and raises on failure. The input is read only once, so the
    count is accurate even if the source changes concurrently.
    """
    return topic.send(encode_messages(transactions)).count


def publish_idempotently(
    transactions: DataFrame, topic: Topic, checkpoint_dir: str
) -> None:
    """Publish sales idempotently, using start and completion marker files in `checkpoint_dir`.

    A retry after a crash between the two markers subtracts the messages added to the topic since the
    start, respecting duplicate counts. Only the remaining messages are sent, in no guaranteed order.
    """
    spark = transactions.sparkSession
    start_marker = f"{checkpoint_dir}/publishing"
    completion_marker = f"{checkpoint_dir}/published"
    if files.exists(spark, completion_marker):
        return
    messages = encode_messages(transactions)
    if started_at := files.read_text(spark, start_marker):
        messages = messages.exceptAll(
            topic.read_since(spark, datetime.fromisoformat(started_at)).select(
                "key", "value"
            )
        )
    else:
        files.create_text_atomically(spark, start_marker, datetime.now(UTC).isoformat())
    topic.send(messages)
    files.create_text_atomically(
        spark, completion_marker, datetime.now(UTC).isoformat()
    )


def publish_with_receipts(
    transactions: DataFrame, topic: FolderTopic, receipt_log: Store
) -> int:
    """Publish sales as in `publish`, and append a delivery receipt for each message to `receipt_log`.

    Successful deliveries are logged with their positions only after the write. A folder write is
    all-or-nothing: on failure, every message is logged with the error and a null position, and the error
    is re-raised. Kafka topics are rejected because the connector does not report partitions or offsets.
    """
    if not isinstance(topic, FolderTopic):
        raise ValueError("receipts can only be logged for a topic in a folder")
    messages = materialize(encode_messages(transactions))
    try:
        delivery = topic.send(messages)
    except Exception as exc:
        failed_messages = messages.withColumns(
            {"topic": lit(topic.name), "partition": lit(None), "offset": lit(None)}
        )
        error_summary = f"{type(exc).__name__}: {exc}".splitlines()[0]
        receipt_log.append(_build_receipts(failed_messages, lit(error_summary)))
        raise
    receipt_log.append(_build_receipts(delivery.messages, lit(None)))
    return delivery.count


def publish_ingest_and_report(
    transactions: DataFrame, topic: Topic, store: Store, checkpoint_dir: str
) -> DataFrame:
    """Publish sales, ingest the topic into the store, and report the store's revenue per currency and category.

    Rerunning with the same checkpoint never republishes a sale, regardless of where the previous run failed.
    """
    spark = transactions.sparkSession
    publish_idempotently(transactions, topic, checkpoint_dir)
    await_termination(start_ingest(topic.stream(spark), store, checkpoint_dir))
    return revenue_by(store.read(spark, SALE_SCHEMA), "productCategory")


def _build_receipts(messages: DataFrame, error: Column) -> DataFrame:
    receipts = messages.withColumns(
        {"message_key": col("key"), "error": error, "reported_at": current_timestamp()}
    )
    return receipts.select(
        *[col(field.name).cast(field.dataType) for field in RECEIPT_SCHEMA]
    )
