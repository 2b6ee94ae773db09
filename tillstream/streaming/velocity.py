"""Velocity alerts for customers with unusually many purchases in a short sliding window."""

import json
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    unix_micros,
    when,
)

from tillstream.functions.times import floor_div, micros, time_bucket
from tillstream.operators.codec import parse_fields
from tillstream.shop import SHARED_ACCOUNTS
from tillstream.sources import files
from tillstream.sources.versioned import VersionedTable
from tillstream.streaming.live import LiveTable

_SLOT_PART_KEYS = ["customerId", "slot", "part"]
_HOT_KEY_PARTS = 16


def velocity_alerts(
    messages: DataFrame,
    folder: str,
    min_sales: int = 5,
    within: timedelta = timedelta(minutes=10),
    busy_customers: Sequence[str] = SHARED_ACCOUNTS,
    history: DataFrame | None = None,
) -> LiveTable:
    """Alert at each sale time when a customer has at least `min_sales` distinct sales in the trailing `within` window.

    The state store holds the sales of a time slot and the previous one, per customer and slot of length `within`.
    Each micro-batch recounts only the slots it updates, regardless of how late a sale is or how long
    the history is. Counts never decrease, so alerts are never retracted.

    To reduce skew, a hot customer's slots are split into parts that separate tasks store and count. A sale
    updates every part of its slots, and results are unaffected. Hot customers are the `busy_customers` plus
    anyone with over 1% of the sales in `history`. The list is saved on the first run and reused.
    """
    spark = messages.sparkSession
    hot_customers_path = f"{folder}/busy.json"
    if not files.exists(spark, hot_customers_path):
        detected_customers = [] if history is None else find_hot_customers(history)
        files.create_text_atomically(
            spark,
            hot_customers_path,
            json.dumps(sorted({*busy_customers, *detected_customers})),
        )
    hot_customers = json.loads(files.read_text(spark, hot_customers_path))
    num_parts = when(col("customerId").isin(hot_customers), _HOT_KEY_PARTS).otherwise(1)
    slot = time_bucket("transactionDate", within)
    is_in_part = col("part") == floor_div(
        _offset_in_slot(col("transactionDate"), within) * num_parts, micros(within)
    )
    updated_parts = (
        parse_fields(messages, ["customerId", "transactionId", "transactionDate"])
        .dropna()
        .withColumn("slot", explode(array(slot, slot + 1)))
        .withColumn("part", explode(sequence(lit(0), num_parts - 1)))
        .groupBy(*_SLOT_PART_KEYS, num_parts.alias("parts"))
        .agg(
            collect_set(
                when(is_in_part, struct("transactionDate", "transactionId"))
            ).alias("sales")
        )
    )

    def upsert_alerts(table: VersionedTable, batch: DataFrame, label: str) -> None:
        table.upsert(
            _count_sales_in_window(batch, within)
            .filter(col("recent_sales") >= min_sales)
            .distinct(),
            label,
        )

    return LiveTable(updated_parts, folder, ["customerId", "alert_time"], upsert_alerts)


def find_hot_customers(sales: DataFrame, share_denominator: int = 100) -> list[str]:
    """Return the customers with more than `1 / share_denominator` of the sales that have a customer ID.

    There are always fewer than `share_denominator` such customers.
    """
    counts = sales.filter(col("customerId").isNotNull()).rollup("customerId").count()
    top_counts = dict(
        counts.orderBy(desc("count"), "customerId").take(share_denominator)
    )
    total = top_counts.pop(None, 0)
    return [
        customer
        for customer, count in top_counts.items()
        if count * share_denominator > total
    ]


def _count_sales_in_window(slot_parts: DataFrame, within: timedelta) -> DataFrame:
    """For each sale in the given slots, count the sales in the trailing window ending at its time (`alert_time`).

    A sale enters the window in its own slot and expires at the same offset (`phase`) in the next, so the count
    at any offset is the slot's entries so far plus its pending expirations. Each part emits its contribution
    to the initial count of every part in its slot. A running sum within each part then gives the count.
    """

    def is_entry(timestamp: Column) -> Column:
        return time_bucket(timestamp, within) == col("slot")

    def build_event(
        part: Column, offset: Column, delta: Column, alert_time: Column
    ) -> Column:
        return struct(
            part.alias("part"),
            offset.alias("phase"),
            delta.alias("change"),
            alert_time.alias("alert_time"),
        )

    def build_sale_event(timestamp: Column) -> Column:
        return build_event(
            current_part,
            _offset_in_slot(timestamp, within),
            when(is_entry(timestamp), 1).otherwise(-1),
            when(is_entry(timestamp), timestamp),
        )

    def build_initial_event(part: Column) -> Column:
        return build_event(
            part,
            lit(-1),
            when(part > current_part, entry_count).otherwise(
                size(sale_times) - entry_count
            ),
            lit(None),
        )

    current_part = col("part")
    sale_times = col("sales.transactionDate")
    entry_count = size(F.filter(sale_times, is_entry))
    events = concat(
        transform(sale_times, build_sale_event),
        transform(sequence(lit(0), col("parts") - 1), build_initial_event),
    )
    return (
        slot_parts.select("customerId", "slot", inline(events))
        .withColumn(
            "recent_sales",
            F.sum("change").over(Window.partitionBy(*_SLOT_PART_KEYS).orderBy("phase")),
        )
        .filter(col("alert_time").isNotNull())
        .select("customerId", "alert_time", "recent_sales")
    )


def _offset_in_slot(timestamp: Column, within: timedelta) -> Column:
    return pmod(unix_micros(timestamp), lit(micros(within)))
