"""Ingestion jobs over a data directory's retained topic, plus individual steps for inspection."""

import math
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.batch.backfill import backfill
from tillstream.operators import codec
from tillstream.schema import (
    FIELDS,
    POSITION_COLUMNS,
    SALE_WITH_POSITION_SCHEMA,
    SALE_SCHEMA,
)
from tillstream.sources import dataset
from tillstream.sources.stores import FolderStore
from tillstream.sources.topics import FolderTopic
from tillstream.sources.workspace import OutputFolder
from tillstream.streaming import backlog, ingest
from tillstream.streaming.runner import await_termination, start


def stream_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the topic into the store, writing one sale with revenue per message, even if late or malformed."""
    out = OutputFolder(spark, output)
    store = FolderStore(out.path("store"))
    await_termination(
        ingest.start_ingest(
            dataset.read_message_stream(spark, data_dir), store, out.path("checkpoint")
        )
    )
    return store.read(spark, SALE_SCHEMA)


def stream_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume a stopped ingestion job from its last committed offsets and store the remaining messages."""
    out = OutputFolder(spark, output)
    store = FolderStore(out.path("store"))
    progress = dataset.checkpoint_offsets(spark, data_dir)
    await_termination(
        ingest.start_resumed_ingest(
            dataset.get_retained_topic(data_dir),
            progress,
            store,
            out.path("checkpoint"),
        )
    )
    return store.read(spark, SALE_WITH_POSITION_SCHEMA)


def stream_rate_limit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest in micro-batches capped at a quarter of the topic, tagging each sale with its batch ID."""
    out = OutputFolder(spark, output)
    topic = dataset.get_retained_topic(data_dir)
    store = out.table("store")
    checkpoint = out.path("checkpoint")
    max_batch_size = max(math.ceil(topic.read(spark).count() / 4), 1)
    messages = backlog.read_rate_limited_stream(
        spark, topic, max_batch_size, checkpoint
    )
    await_termination(
        backlog.start_rate_limited_ingest(
            messages, store, out.table("batches"), checkpoint
        )
    )
    return store.read(if_unwritten=backlog.SALE_WITH_BATCH_ID_SCHEMA)


def stream_idempotent_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert by topic, partition and offset, then replay with a new checkpoint to demonstrate idempotency."""
    out = OutputFolder(spark, output)
    store = out.table("store")
    for checkpoint in ("checkpoint", f"replays/{uuid.uuid4().hex}"):
        await_termination(
            ingest.start_upsert_ingest(
                dataset.read_message_stream(spark, data_dir),
                store,
                out.path(checkpoint),
            )
        )
    return store.read().drop(*POSITION_COLUMNS)


def stream_deduplicate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the topic, deduplicating resent sales while keeping corrections."""
    out = OutputFolder(spark, output)
    store = out.table("store")
    await_termination(
        ingest.start_deduplicated_ingest(
            dataset.read_message_stream(spark, data_dir), store, out.path("checkpoint")
        )
    )
    return store.read()


def batch_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: date = date(2024, 7, 2),
    end_day: date = date(2024, 7, 6),
) -> DataFrame:
    """Backfill a range of publish dates from the topic into a table partitioned by day."""
    target_path = OutputFolder(spark, output).path("by_day")
    return backfill(
        dataset.topic_messages(spark, data_dir), first_day, end_day, target_path
    )


def stream_source(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the topic's raw messages into an archive and return them decoded as strings."""
    out = OutputFolder(spark, output)
    archive_path = out.path("archive")
    checkpoint = out.path("checkpoint")
    await_termination(
        start(
            FolderStore(archive_path).sink(
                dataset.read_message_stream(spark, data_dir), checkpoint
            ),
            checkpoint,
        )
    )
    return codec.decode_messages(
        FolderTopic(archive_path).read(spark), keep=[*POSITION_COLUMNS, "timestamp"]
    )


def sink_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the topic into a JSON document store and read the documents back."""
    out = OutputFolder(spark, output)
    store = FolderStore(out.path("documents"), "json")
    await_termination(
        ingest.start_ingest(
            dataset.read_message_stream(spark, data_dir), store, out.path("checkpoint")
        )
    )
    return store.read(spark, SALE_SCHEMA)


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's key and payload as strings."""
    return codec.decode_messages(
        dataset.topic_messages(spark, data_dir), keep=[*POSITION_COLUMNS, "timestamp"]
    )


def parse_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each payload into typed columns and report the parse error for malformed payloads."""
    return codec.parse_fields(
        dataset.topic_messages(spark, data_dir), keep=POSITION_COLUMNS, diagnose=True
    )


def flatten_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten payloads into the eleven sale columns, dropping message metadata."""
    return codec.parse_fields(dataset.topic_messages(spark, data_dir), FIELDS)


def derive_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored documents with a derived revenue column."""
    return codec.with_revenue(dataset.stored_transactions(spark, data_dir))
