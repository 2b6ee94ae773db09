"""Rate-limited backlog processing, using bounded micro-batches instead of one oversized initial batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tillstream.functions.offsets import partition_predicate, within_ranges
from tillstream.functions.times import floor_div
from tillstream.operators.codec import parse_sales
from tillstream.operators.joins import look_up
from tillstream.operators.ordered import BLOCK_COLUMN, with_prefix_sums
from tillstream.schema import (
    POSITION_COLUMNS,
    SALE_WITH_POSITION_SCHEMA,
    TOPIC_PARTITION_COLUMNS,
    build_struct_type,
)
from tillstream.sources import files
from tillstream.sources.folders import stream_parquet
from tillstream.sources.topics import KafkaTopic, Topic
from tillstream.sources.versioned import VersionedTable
from tillstream.sources.workspace import materialize
from tillstream.streaming.ingest import BatchTarget, write_batch_idempotently
from tillstream.streaming.runner import batch_label, start_foreach_batch

SALE_WITH_BATCH_ID_SCHEMA = StructType(
    [*SALE_WITH_POSITION_SCHEMA, StructField("batch_id", LongType())]
)

_OFFSET_BUCKETS_PER_BATCH = 1024
_PROGRESS_BLOCKS = 4096


@dataclass(frozen=True)
class PlannedBacklog:
    """Archived `messages`, a `plan` of offset ranges per batch, and a `ticks` stream that triggers each batch."""

    messages: DataFrame
    plan: DataFrame
    ticks: DataFrame

    def batch(self, batch_id: int) -> DataFrame:
        """Return a batch's messages. Its offset ranges, at most one per partition, are pushed down to the scan."""
        ranges = self.plan.filter(col("batch_id") == batch_id).select(
            *TOPIC_PARTITION_COLUMNS, "first", "last"
        )
        return self.messages.filter(within_ranges(ranges.collect()))


def read_rate_limited_stream(
    spark: SparkSession, topic: Topic, messages_per_batch: int, checkpoint: str
) -> DataFrame | PlannedBacklog:
    """Read a topic in offset order, in micro-batches of at most `messages_per_batch` messages.

    The Kafka source supports this natively. The file source cannot limit by row count, so messages
    archived since the last call are planned as offset ranges, using only their position columns.
    The plan is stored with the checkpoint, so a new limit applies only to messages not yet planned.
    """
    if messages_per_batch < 1:
        raise ValueError("a micro-batch must be allowed at least one message")
    if isinstance(topic, KafkaTopic):
        return topic.limited_to(messages_per_batch).stream(spark)

    messages = topic.read(spark)
    plan = VersionedTable(spark, f"{checkpoint}/plan")
    planned = (
        plan.read().groupBy(*TOPIC_PARTITION_COLUMNS).max("last", "batch_id").collect()
        if plan.exists()
        else []
    )
    is_unplanned = {
        (name, partition): col("offset") > last_offset
        for name, partition, last_offset, _ in planned
    }
    next_batch_id = max((batch_id + 1 for *_, batch_id in planned), default=0)
    plan.append(
        _plan_offset_ranges(
            messages.filter(partition_predicate(is_unplanned, others=True)),
            messages_per_batch,
            next_batch_id,
        )
    )
    num_batches = plan.read().agg(zeroifnull(F.max("batch_id") + 1)).first()[0]
    return PlannedBacklog(
        messages,
        plan.read(),
        _create_tick_stream(spark, f"{checkpoint}/ticks", num_batches),
    )


def start_rate_limited_ingest(
    source: DataFrame | PlannedBacklog,
    target: BatchTarget,
    batch_log: VersionedTable,
    checkpoint: str,
) -> StreamingQuery:
    """Start a query that ingests all available messages from a `read_rate_limited_stream` source.

    Sales are written with their position and `batch_id`. Each batch's message count is appended to `batch_log`.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_id_col = lit(batch_id).cast("long").alias("batch_id")
        write_batch_idempotently(
            target,
            parse_sales(batch_df, keep=POSITION_COLUMNS).select("*", batch_id_col),
            batch_id,
        )
        batch_log.append(
            batch_df.agg(batch_id_col, count("*").alias("messages")),
            batch_label(batch_df, batch_id),
        )

    if isinstance(source, PlannedBacklog):
        return start_foreach_batch(
            source.ticks,
            lambda _, batch_id: write_batch(source.batch(batch_id), batch_id),
            checkpoint,
        )
    return start_foreach_batch(
        source.select(*POSITION_COLUMNS, "value"), write_batch, checkpoint
    )


def _plan_offset_ranges(
    messages: DataFrame, messages_per_batch: int, first_batch_id: int
) -> DataFrame:
    """Compute the `first` and `last` offset that each `batch_id` reads from each partition.

    Messages are counted in small offset buckets, which are ordered by relative position within their partition
    and packed into batches. All partitions therefore advance together, as they did when the files were written.
    """
    width = messages_per_batch // _OFFSET_BUCKETS_PER_BATCH + 1
    bucket = col("strip")
    offset_bounds = [F.min("offset").alias("first"), F.max("offset").alias("last")]
    buckets = messages.groupBy(
        *TOPIC_PARTITION_COLUMNS, floor_div(col("offset"), width).alias("strip")
    )
    buckets = materialize(buckets.agg(count("*").alias("count"), *offset_bounds))
    partition_bounds = buckets.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        F.min(bucket).alias("low"), F.max(bucket).alias("high")
    )
    progress = (bucket - col("low")) / (col("high") - col("low") + 1)
    with_progress = look_up(
        buckets, partition_bounds, TOPIC_PARTITION_COLUMNS
    ).withColumn("progress", progress)
    with_blocks = with_progress.withColumn(
        BLOCK_COLUMN, floor(col("progress") * _PROGRESS_BLOCKS)
    )
    prefix_sums = with_prefix_sums(
        with_blocks, [], ["progress", *TOPIC_PARTITION_COLUMNS, "strip"], ["count"]
    )
    # A bucket is assigned to the batch it starts in, so leave headroom for a full final bucket.
    batch_id = (
        floor_div(col("count_before"), messages_per_batch - width + 1) + first_batch_id
    ).alias("batch_id")
    return prefix_sums.groupBy(batch_id, *TOPIC_PARTITION_COLUMNS).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )


def _create_tick_stream(spark: SparkSession, path: str, num_batches: int) -> DataFrame:
    """Create a stream that emits `num_batches` single-row micro-batches."""
    files.make_folder(spark, path)
    if num_missing := num_batches - len(files.find(spark, path, "*.parquet")):
        spark.range(0, num_missing, numPartitions=1).write.option(
            "maxRecordsPerFile", 1
        ).mode("append").parquet(path)
    return stream_parquet(
        spark, path, build_struct_type(id=LongType()), files_per_batch=1
    )
