"""Fixed-rate publishing of synthetic sales to a topic, optionally with concurrent ingestion."""

import time
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, unix_millis

from tillstream.operators.codec import encode_messages
from tillstream.operators.synthetic import LOOKBACK, SalesGenerator, estimate_task_count
from tillstream.sources import files
from tillstream.sources.stores import Store
from tillstream.sources.topics import FolderTopic, Topic
from tillstream.streaming.ingest import start_ingest
from tillstream.streaming.runner import await_termination, start


def publish_synthetic_sales(
    spark: SparkSession,
    topic: Topic,
    checkpoint: str,
    rows: int,
    rate: int,
    generator: SalesGenerator = SalesGenerator(),
    interval: timedelta = timedelta(seconds=1),
) -> None:
    """Publish a micro-batch of `rate` sales every `interval`, blocking until `rows` sales are delivered.

    The sales match those from `generator.table`. An archived topic also stores each message's `row_id`
    and `batch_index`. A restart with the same arguments resumes from the next unpublished row.
    """
    if rate < 1:
        raise ValueError("the rate must be at least one sale per micro-batch")
    checkpoint = _resolve_checkpoint_path(spark, checkpoint, rows, rate)
    # This source's timestamp starts at 0 and advances 1 ms per batch, so it serves as the batch index.
    reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=rate,
        numPartitions=min(rate, estimate_task_count(spark, rate)),
        advanceMillisPerBatch=1,
    )
    row_ids = reader.load().select(
        col("value").alias("row_id"), unix_millis("timestamp").alias("batch_index")
    )
    messages = encode_messages(
        generator.sales_for(row_ids.filter(col("row_id") < rows)), keep=row_ids.columns
    )
    writer = topic.sink(messages, checkpoint, sequence="row_id")
    next_trigger_time = time.monotonic()
    # The source is unbounded but has only one batch available at a time. Each query run publishes that
    # batch and terminates, so no batch past the row limit is started or interrupted.
    while _count_committed_batches(spark, checkpoint) * rate < max(rows, 1):
        time.sleep(max(0.0, next_trigger_time - time.monotonic()))
        next_trigger_time = time.monotonic() + interval.total_seconds()
        await_termination(start(writer, checkpoint))


def create_recent_sales_generator(
    spark: SparkSession, checkpoint: str, seed: int, look_back: timedelta
) -> SalesGenerator:
    """Create a sales generator for the `look_back` period ending at the first call for this checkpoint."""
    end = datetime.fromisoformat(
        files.get_or_create_text(
            spark, f"{checkpoint}/run_start", datetime.now(UTC).isoformat()
        )
    )
    return SalesGenerator(seed, end - look_back, end)


def publish_and_ingest(
    spark: SparkSession,
    topic: Topic,
    store: Store,
    checkpoint: str,
    rows: int,
    rate: int,
    seed: int = SalesGenerator.seed,
    look_back: timedelta = LOOKBACK,
    interval: timedelta = timedelta(seconds=1),
) -> datetime:
    """Publish recent sales to the topic and ingest them concurrently until all `rows` sales are stored.

    Returns the run's original start time, which is also the end of the sales period and is preserved across restarts.
    """
    generator = create_recent_sales_generator(spark, checkpoint, seed, look_back)
    if isinstance(topic, FolderTopic):
        files.make_folder(spark, topic.path)
    ingest_query = start_ingest(
        topic.stream(spark), store, f"{checkpoint}/ingest", follow=True
    )
    try:
        publish_synthetic_sales(
            spark, topic, f"{checkpoint}/feed", rows, rate, generator, interval
        )
        # The first call may return based on a poll made before the last batch was published; the second cannot.
        ingest_query.processAllAvailable()
        ingest_query.processAllAvailable()
    finally:
        ingest_query.stop()
    return generator.end


def _count_committed_batches(spark: SparkSession, checkpoint: str) -> int:
    commit_paths = files.find(spark, checkpoint, "commits/[0-9]*")
    return max((int(path.rpartition("/")[2]) + 1 for path in commit_paths), default=0)


def _resolve_checkpoint_path(
    spark: SparkSession, checkpoint: str, rows: int, rate: int
) -> str:
    """Return a checkpoint subdirectory named for `rows` and `rate`, as resuming with other values would skip rows."""
    name = f"{rows}_rows_at_{rate}"
    conflicting_paths = [
        path
        for path in files.find(spark, checkpoint, "*_rows_at_*")
        if not path.endswith(f"/{name}")
    ]
    if conflicting_paths:
        raise ValueError(
            f"{conflicting_paths[0]} belongs to a feed with another bound or rate; use a new checkpoint"
        )
    return f"{checkpoint}/{name}"
