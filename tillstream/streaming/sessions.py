"""Customer sessionization that extends and merges sessions as late sales arrive."""

import json
from collections import defaultdict
from collections.abc import Iterator
from datetime import timedelta
from itertools import islice
from operator import add

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillstream.functions.times import micros, time_bucket
from tillstream.operators.codec import parse_fields
from tillstream.sources import files
from tillstream.sources.versioned import VersionedTable
from tillstream.streaming.live import LiveTable

# Maps each measure of a full or partial session to its (source column, aggregation). Times are in microseconds.
_MEASURES = {
    "first": ("moment", "min"),
    "last": ("moment", "max"),
    "transactions": ("moment", "count"),
    "units": ("units", "sum"),
    "quantities": ("productQuantity", "count"),
}
_BATCHES_PER_CHUNK = 100
# Spark spends about 1 ms on each state key it passes to Python, so this many shards add little overhead per task.
_SHARDS_PER_PARTITION = 256

# The values of `_MEASURES`, in order.
_Session = list[int]


def customer_sessions(
    messages: DataFrame, folder: str, gap: timedelta = timedelta(minutes=30)
) -> LiveTable:
    """Group each customer's sales into sessions, split on inactivity longer than `gap`. Open sessions are included.

    Spark's built-in session windows emit nothing until a watermark closes them. Instead, the state store holds
    each customer's sessions, at most one per `gap` interval regardless of sales volume.
    Merged sessions replace the sessions they supersede in a single table write.

    Customers are hashed into shards with one state key each, and a micro-batch reads and rewrites only the
    shards of its own customers. The shard count is derived from `spark.sql.shuffle.partitions` on the first
    run and then fixed, so size that setting for the total number of customers expected.
    """
    sales = parse_fields(messages, ["customerId", "productQuantity", "transactionDate"])
    partial_sessions = _build_partial_sessions(
        sales.dropna(subset=["customerId", "transactionDate"]), gap
    )
    changes = _compute_session_changes(
        partial_sessions,
        micros(gap),
        _get_or_init_shard_count(messages.sparkSession, folder),
    )
    start_micros, end_micros, transactions, units, quantity_count, delete_flag = (
        col("change")[i] for i in range(len(_MEASURES) + 1)
    )
    sessions = changes.select(
        "customerId",
        timestamp_micros(start_micros).alias("first_sale"),
        timestamp_micros(end_micros).alias("last_sale"),
        transactions.alias("transactions"),
        when(quantity_count > 0, units).alias("units"),
        (delete_flag == 1).alias("gone"),
    )

    def apply_changes(table: VersionedTable, batch: DataFrame, label: str) -> None:
        table.upsert(batch, label, delete_when="gone")

    return LiveTable(sessions, folder, ["customerId", "first_sale"], apply_changes)


def _build_partial_sessions(sales: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each chunk of sales into one partial session (`piece`) per customer and time slot.

    Slots are `gap` long, so a customer's sales in one slot always belong to the same session.
    The stream cannot have a second aggregation, so this map-side step reduces hot keys before the shuffle.
    A task holds one chunk in memory at a time, regardless of partition size.
    """

    def aggregate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            grouped = pa.Table.from_batches(chunk).group_by(
                ["customerId", "slot"], use_threads=False
            )
            aggregates = grouped.aggregate(list(_MEASURES.values()))
            columns = {
                name: aggregates["_".join(measure)]
                for name, measure in _MEASURES.items()
            }
            yield from pa.table(
                {"customerId": aggregates["customerId"], **columns}
            ).to_batches()

    bucketed_sales = sales.select(
        "customerId",
        "productQuantity",
        time_bucket("transactionDate", gap).alias("slot"),
        unix_micros("transactionDate").alias("moment"),
        zeroifnull("productQuantity").alias("units"),
    )
    partial_sessions = bucketed_sales.mapInArrow(
        aggregate_chunks,
        ", ".join(["customerId string", *(f"{name} long" for name in _MEASURES)]),
    )
    return partial_sessions.select("customerId", array(*_MEASURES).alias("piece"))


def _get_or_init_shard_count(spark: SparkSession, folder: str) -> int:
    """Return the shard count, saving it on the first run. Changing it would map customers to the wrong state keys."""
    default_count = _SHARDS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return int(files.get_or_create_text(spark, f"{folder}/shards", str(default_count)))


def _compute_session_changes(
    partial_sessions: DataFrame, gap_micros: int, num_shards: int
) -> DataFrame:
    """Emit a `change` array for each new, updated or superseded session: its measures, then a delete flag.

    Each customer's sessions are stored in the shard as JSON, so customers with no new sales skip deserialization.
    """

    def update_shard_state(
        shard_key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored_sessions = state.get[0] if state.exists else {}
        old_sessions, new_sessions = {}, {}
        for batch in batches:
            partials_by_customer = defaultdict(list)
            for customer, partial_session, _ in batch.to_numpy():
                partials_by_customer[customer].append(partial_session.tolist())
            for customer, partials in partials_by_customer.items():
                if customer not in old_sessions:
                    old_sessions[customer] = new_sessions[customer] = json.loads(
                        stored_sessions.get(customer, "[]")
                    )
                new_sessions[customer] = _merge_sessions(
                    new_sessions[customer] + partials, gap_micros
                )
        state.update(
            (
                stored_sessions
                | {
                    customer: json.dumps(sessions)
                    for customer, sessions in new_sessions.items()
                },
            )
        )
        rows = [
            (customer, change)
            for customer in new_sessions
            for change in _diff_sessions(old_sessions[customer], new_sessions[customer])
        ]
        yield pd.DataFrame(rows, columns=["customerId", "change"], dtype=object)

    # A string key needs fewer conversions than a numeric key when passed to pandas.
    sharded = partial_sessions.withColumn(
        "shard", pmod(xxhash64("customerId"), lit(num_shards)).cast("string")
    )
    schemas = "customerId string, change array<long>", "sessions map<string, string>"
    return sharded.groupBy("shard").applyInPandasWithState(
        update_shard_state, *schemas, "update", GroupStateTimeout.NoTimeout
    )


def _merge_sessions(sessions: list[_Session], gap_micros: int) -> list[_Session]:
    """Merge one customer's full or partial sessions that overlap or are at most `gap_micros` apart."""
    merged = []
    for session in sorted(sessions):
        if merged and session[0] - merged[-1][1] <= gap_micros:
            start, end, *totals = merged.pop()
            session = [start, max(end, session[1]), *map(add, totals, session[2:])]
        merged.append(session)
    return merged


def _diff_sessions(
    old_sessions: list[_Session], new_sessions: list[_Session]
) -> list[list[int]]:
    """Return one customer's changed sessions with a delete flag appended: 0 if new or updated, 1 if superseded."""
    unmatched_by_start = {session[0]: session for session in old_sessions}
    upserts = [
        [*session, 0]
        for session in new_sessions
        if unmatched_by_start.pop(session[0], None) != session
    ]
    return upserts + [[*session, 1] for session in unmatched_by_start.values()]
