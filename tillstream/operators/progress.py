"""Consumer monitoring metrics: offset gaps, consumer lag, batch latency and late-arriving sales."""

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    max_by,
    octet_length,
    struct,
    when,
)

from tillstream.functions.times import (
    DAY,
    HOUR,
    micros,
    micros_between,
    to_seconds,
    utc_date,
)
from tillstream.operators.codec import parse_fields
from tillstream.operators.ordered import (
    compute_distribution,
    assign_counter_blocks,
    quantile,
    with_preceding_max,
)
from tillstream.schema import POSITION_COLUMNS, TOPIC_PARTITION_COLUMNS
from tillstream.sources.workspace import materialize

# Maximum expected delay between a sale's event time and its message timestamp.
EXPECTED_LATENESS: timedelta = 7 * DAY


def get_committed_offsets(progress: DataFrame) -> DataFrame:
    """Return the end offset of each partition's last committed batch in a progress log as `committed_offset`."""
    committed_batch_id = when(col("committed_at").isNotNull(), col("batch_id"))
    return progress.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        max_by("end_offset", committed_batch_id).alias("committed_offset")
    )


def is_unread() -> Column:
    """Return a predicate for messages not yet ingested. Requires a prior join to `get_committed_offsets`."""
    return col("committed_offset").isNull() | (col("offset") >= col("committed_offset"))


def consumer_lag(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """Count the messages and bytes at or beyond the committed offset, for each partition in either input."""
    committed_offsets = materialize(get_committed_offsets(progress))
    backlog = (
        messages.select(
            *POSITION_COLUMNS, "timestamp", octet_length("value").alias("bytes")
        )
        .join(committed_offsets, list(TOPIC_PARTITION_COLUMNS), "left")
        .groupBy(*TOPIC_PARTITION_COLUMNS)
        .agg(
            (F.max("offset") + 1).alias("next_offset"),
            count_if(is_unread()).alias("unread_messages"),
            F.sum(when(is_unread(), col("bytes"))).alias("unread_bytes"),
            F.min(when(is_unread(), col("timestamp"))).alias("oldest_unread"),
        )
    )
    return committed_offsets.join(
        backlog, list(TOPIC_PARTITION_COLUMNS), "full"
    ).fillna(0, ["unread_messages", "unread_bytes"])


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges in each partition, with the timestamps of the messages on either side."""
    blocked_df = assign_counter_blocks(
        messages.select(*POSITION_COLUMNS, "timestamp"), "offset"
    )
    lagged_df = with_preceding_max(
        blocked_df,
        TOPIC_PARTITION_COLUMNS,
        ["offset"],
        struct("offset", "timestamp"),
        "previous",
    )
    offset = col("offset")
    previous_offset = col("previous.offset")
    return lagged_df.filter(offset - previous_offset > 1).select(
        *TOPIC_PARTITION_COLUMNS,
        (previous_offset + 1).alias("gap_start"),
        (offset - 1).alias("gap_end"),
        (offset - previous_offset - 1).alias("missing"),
        col("previous.timestamp").alias("before_time"),
        col("timestamp").alias("after_time"),
    )


def batch_latency(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """Return the volume and publish-to-commit latency, in seconds, of each committed micro-batch.

    A message belongs to the earliest batch whose end offset exceeds its offset. End offsets and messages are
    unioned and scanned in descending offset order, which avoids joining each message to every batch.
    """
    committed = progress.filter(col("committed_at").isNotNull())
    # Negate the ID so that `max` selects the earliest batch.
    batch = struct((-col("batch_id")).alias("negated_id"), "committed_at")
    batch_ends = committed.groupBy(
        *TOPIC_PARTITION_COLUMNS, col("end_offset").alias("offset")
    ).agg(F.max(batch).alias("ending"))
    offsets_df = messages.select(
        *POSITION_COLUMNS, "timestamp", octet_length("value").alias("bytes")
    )
    offsets_df = assign_counter_blocks(
        offsets_df.unionByName(batch_ends, allowMissingColumns=True), -col("offset")
    )
    # End offsets are exclusive, so at equal offsets the message sorts before the batch end.
    order = [desc("offset"), col("ending").isNotNull()]
    latencies = (
        with_preceding_max(
            offsets_df, TOPIC_PARTITION_COLUMNS, order, col("ending"), "batch"
        )
        .filter(col("ending").isNull() & col("batch").isNotNull())
        .select(
            (-col("batch.negated_id")).alias("batch_id"),
            micros_between("timestamp", "batch.committed_at").alias("wait"),
            "bytes",
        )
    )
    metrics = (
        compute_distribution(
            latencies, ["batch_id"], "wait", F.sum("bytes").alias("bytes")
        )
        .groupBy("batch_id")
        .agg(
            F.sum("weight").alias("messages"),
            F.sum("bytes").alias("payload_bytes"),
            to_seconds(quantile("wait", Fraction(1, 2))).alias("median_wait"),
            to_seconds(quantile("wait", Fraction(95, 100))).alias("p95_wait"),
            to_seconds(F.max("wait")).alias("max_wait"),
        )
    )
    batches = committed.select("batch_id").distinct()
    return batches.join(metrics, "batch_id", "left").fillna(
        0, ["messages", "payload_bytes"]
    )


def event_lateness(messages: DataFrame) -> DataFrame:
    """Summarize the delay from event time to publish time, in seconds, per topic and publish day."""
    keys = ["topic", "publish_day"]
    delays = parse_fields(
        messages, ["transactionDate"], keep=["topic", "timestamp"]
    ).select(
        "topic",
        utc_date("timestamp").alias("publish_day"),
        micros_between("transactionDate", "timestamp").alias("delay"),
    )
    delay = col("delay")
    conditions = {
        "undated": delay.isNull(),
        "future_dated": delay < 0,
        "over_7_days": delay > micros(EXPECTED_LATENESS),
    }
    return (
        compute_distribution(delays, keys, "delay", count("*").alias("messages"))
        .groupBy(*keys)
        .agg(
            F.sum("messages").alias("messages"),
            *[
                F.sum(when(condition, col("messages")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ],
            to_seconds(quantile("delay", Fraction(1, 2))).alias("median_delay"),
            to_seconds(quantile("delay", Fraction(99, 100))).alias("p99_delay"),
            to_seconds(F.max(delay)).alias("max_delay"),
        )
    )


def watermark_loss(
    messages: DataFrame,
    allowed_lateness_hours: Sequence[int] = (1, 6, 24, 72, 168, 336),
) -> DataFrame:
    """Count the timestamped sales a watermark would drop, per topic and allowed lateness.

    A sale is dropped if its event time trails the maximum event time at lower offsets of its
    partition by more than the allowed lateness.
    """
    # The rows are read twice below; materialize them to avoid parsing every payload twice.
    events = materialize(
        parse_fields(messages, ["transactionDate"], keep=POSITION_COLUMNS).dropna(
            subset=["transactionDate"]
        )
    )
    events_with_max_time = with_preceding_max(
        assign_counter_blocks(events, "offset"),
        TOPIC_PARTITION_COLUMNS,
        ["offset"],
        col("transactionDate"),
        "high_mark",
    )
    lateness = micros_between("transactionDate", "high_mark")
    drop_counts = [
        struct(
            lit(hours).alias("allowance_hours"),
            count_if(lateness > micros(hours * HOUR)).alias("dropped"),
        )
        for hours in allowed_lateness_hours
    ]
    return (
        events_with_max_time.groupBy("topic")
        .agg(count("*").alias("dated_messages"), array(*drop_counts).alias("losses"))
        .select("topic", "dated_messages", inline("losses"))
        .withColumn("dropped_share", col("dropped") / col("dated_messages"))
        .select(
            "topic", "allowance_hours", "dated_messages", "dropped", "dropped_share"
        )
    )
