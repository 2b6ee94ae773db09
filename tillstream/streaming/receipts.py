"""Streaming reconciliation of messages with the publisher's delivery receipts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    explode,
    sequence,
    unix_micros,
)

from tillstream.functions.times import (
    floor_div,
    micros,
    micros_between,
    time_bucket,
    to_seconds,
)
from tillstream.schema import POSITION_COLUMNS
from tillstream.streaming.live import LiveTable

_DEADLINES_PER_SLOT = 6


def receipt_matches(
    messages: DataFrame,
    receipts: DataFrame,
    folder: str,
    deadline: timedelta = timedelta(minutes=10),
) -> LiveTable:
    """Match each message to the first successful receipt for its position within `deadline` of publishing.

    A message is emitted immediately as unconfirmed and updated once it has a receipt; either may
    arrive first. A stream-stream outer join cannot do this: it requires a watermark, which drops
    late data and delays the newest messages. Instead, both streams are unioned into a stateful
    aggregation, and each micro-batch emits only the positions it updates.

    The grouping key includes the time slot in which a message was, or could have been, published. This
    reduces skew when a faulty publisher reports the same position repeatedly.
    """
    slot_duration = deadline * _DEADLINES_PER_SLOT
    published = messages.select(
        *POSITION_COLUMNS,
        time_bucket("timestamp", slot_duration).alias("slot"),
        "timestamp"
    )
    earliest_slot = floor_div(
        unix_micros("reported_at") - micros(deadline), micros(slot_duration)
    )
    candidate_slots = explode(
        sequence(earliest_slot, time_bucket("reported_at", slot_duration))
    ).alias("slot")
    successful_receipts = receipts.filter(col("error").isNull()).dropna(
        subset=list(POSITION_COLUMNS)
    )

    on_time_reports = F.filter(
        "reports",
        lambda reported_at: micros_between("published_at", reported_at).between(
            0, micros(deadline)
        ),
    )
    matches = (
        published.unionByName(
            successful_receipts.select(
                *POSITION_COLUMNS, candidate_slots, "reported_at"
            ),
            allowMissingColumns=True,
        )
        .groupBy(*POSITION_COLUMNS, "slot")
        .agg(
            F.min("timestamp").alias("published_at"),
            collect_set("reported_at").alias("reports"),
        )
        .filter(col("published_at").isNotNull())
        .select(
            *POSITION_COLUMNS,
            "published_at",
            array_min(on_time_reports).alias("confirmed_at")
        )
        .withColumn(
            "delay_seconds", to_seconds(micros_between("published_at", "confirmed_at"))
        )
    )
    return LiveTable(matches, folder, POSITION_COLUMNS)
