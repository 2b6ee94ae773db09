"""Producer-side topic metrics: deliveries, failures and message key audits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from tillstream.functions.text import decode_utf8
from tillstream.functions.times import period_start
from tillstream.operators.codec import parse_fields
from tillstream.schema import POSITION_COLUMNS, TOPIC_PARTITION_COLUMNS


def count_messages_per_partition(messages: DataFrame) -> DataFrame:
    """Return the message count and offset range for each topic partition."""
    return messages.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        count("*").alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


def partition_balance(messages: DataFrame) -> DataFrame:
    """Measure partition skew per topic and publish hour, across the partitions seen up to that hour.

    `imbalance` is the busiest partition's load divided by the mean load. A micro-batch waits for its
    slowest partition, so this is also the factor by which skew slows ingestion.
    """
    message_count = col("held")
    hour_start = col("hour_start")
    partition_loads = (
        messages.groupBy(
            *TOPIC_PARTITION_COLUMNS,
            period_start("timestamp", "hour").alias("hour_start")
        )
        .agg(count("*").alias("held"), F.sum(octet_length("value")).alias("bytes"))
        .withColumn(
            "is_new",
            hour_start
            == F.min(hour_start).over(Window.partitionBy(*TOPIC_PARTITION_COLUMNS)),
        )
    )
    hourly_stats = partition_loads.groupBy("topic", "hour_start").agg(
        F.sum(message_count).alias("messages"),
        zeroifnull(F.sum("bytes")).alias("payload_bytes"),
        count_if("is_new").alias("new"),
        count("*").alias("busy"),
        F.min(struct(-message_count, "partition"))["partition"].alias(
            "busiest_partition"
        ),
        F.max(message_count).alias("most"),
    )
    partition_count = F.sum("new").over(Window.partitionBy("topic").orderBy(hour_start))
    return hourly_stats.select(
        "topic",
        "hour_start",
        "messages",
        "payload_bytes",
        partition_count.alias("partitions"),
        (partition_count - col("busy")).alias("idle_partitions"),
        "busiest_partition",
        (col("most") * partition_count / col("messages")).alias("imbalance"),
    )


def hourly_failures(receipts: DataFrame) -> DataFrame:
    """Return attempts, failures and the most frequent error per topic and hour, after deduplicating receipts."""
    is_failed = col("error").isNotNull()
    return (
        receipts.distinct()
        .groupBy(
            "topic", period_start("reported_at", "hour").alias("hour_start"), "error"
        )
        .agg(count("*").alias("receipts"))
        .groupBy("topic", "hour_start")
        .agg(
            F.sum("receipts").alias("attempts"),
            F.sum(when(is_failed, col("receipts")).otherwise(0)).alias("failures"),
            F.min(when(is_failed, struct(-col("receipts"), "error")))["error"].alias(
                "top_error"
            ),
        )
        .withColumn("failure_rate", col("failures") / col("attempts"))
        .select(
            "topic", "hour_start", "attempts", "failures", "failure_rate", "top_error"
        )
    )


def reconcile_receipts(receipts: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile producer receipts with published messages, per topic and message key.

    `status` is the first that applies: "lost" (acknowledged but missing from that position),
    "undelivered" (no message), "repeated", "unconfirmed" (never acknowledged) or "delivered".
    """
    group_keys = ["topic", "message_key"]
    position = ["partition", "offset"]
    is_failed = col("error").isNotNull()
    published = messages.withColumn("message_key", decode_utf8(col("key")))
    has_position = col("partition").isNotNull() & col("offset").isNotNull()
    # Union and aggregate instead of joining, so duplicate keys cannot cause join fan-out.
    events = (
        published.select(*group_keys, *position, lit("held").alias("event"))
        .union(
            receipts.filter(is_failed)
            .distinct()
            .select(*group_keys, *position, lit("failed"))
        )
        .union(
            receipts.filter(~is_failed).select(
                *group_keys, *position, when(has_position, "acknowledged")
            )
        )
        .filter(col("message_key").isNotNull())
    )
    position_counts = events.groupBy(*group_keys, *position).agg(
        *[
            count_if(col("event") == event).alias(event)
            for event in ("held", "failed", "acknowledged")
        ]
    )
    is_acknowledged = col("acknowledged") > 0
    key_counts = position_counts.groupBy(*group_keys).agg(
        F.sum("held").alias("messages"),
        F.sum("failed").alias("failures"),
        count_if(is_acknowledged).alias("acknowledged"),
        count_if(is_acknowledged & (col("held") == 0)).alias("missing"),
    )
    status = (
        when(col("missing") > 0, "lost")
        .when(col("messages") == 0, "undelivered")
        .when(col("messages") > 1, "repeated")
        .when(col("acknowledged") == 0, "unconfirmed")
        .otherwise("delivered")
    )
    return key_counts.withColumn("status", status)


def audit_receipts(receipts: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row of position counts: `confirmed`, `lost` (acknowledged only) and `unconfirmed` (topic only).

    A receipt is confirmed only if the message at its position has the same key (null-safe comparison).
    """
    published = messages.select(
        *POSITION_COLUMNS,
        decode_utf8(col("key")).alias("message_key"),
        lit(True).alias("is_held")
    )
    acknowledged = receipts.filter(col("error").isNull()).select(
        *POSITION_COLUMNS, "message_key", lit(False)
    )
    presence_flags = [
        F.max("is_held").alias("held"),
        F.max(~col("is_held")).alias("acknowledged"),
    ]
    return (
        published.union(acknowledged)
        .groupBy(*POSITION_COLUMNS, "message_key")
        .agg(*presence_flags)
        .agg(
            count_if(col("held") & col("acknowledged")).alias("confirmed"),
            count_if(~col("held")).alias("lost"),
            count_if(~col("acknowledged")).alias("unconfirmed"),
        )
    )


def audit_keys(messages: DataFrame) -> DataFrame:
    """Count messages per partition by whether the key is missing, matches the payload's transaction id or differs.

    `split_key_messages` counts messages whose key also occurs in another partition of the topic,
    in which case the ordering of that sale's versions is not guaranteed.
    """
    key = col("key")
    transaction_id = col("transactionId")
    key_status = (
        when(key.isNull(), "no_key")
        .when(transaction_id.isNull(), "no_id")
        .when(key == transaction_id.cast("binary"), "match")
        .otherwise("mismatch")
    )
    key_counts = (
        parse_fields(
            messages, ["transactionId"], keep=[*TOPIC_PARTITION_COLUMNS, "key"]
        )
        .groupBy(*TOPIC_PARTITION_COLUMNS, "key", key_status.alias("key_status"))
        .agg(count("*").alias("messages"))
    )
    # After aggregation a key has at most three rows per partition, so hot keys do not skew this window.
    key_window = Window.partitionBy("topic", "key")
    spans_partitions = key.isNotNull() & (
        F.min("partition").over(key_window) != F.max("partition").over(key_window)
    )
    return (
        key_counts.withColumn(
            "split", when(spans_partitions, col("messages")).otherwise(0)
        )
        .groupBy(*TOPIC_PARTITION_COLUMNS, "key_status")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("split").alias("split_key_messages"),
        )
    )
