"""Streaming ingestion from a topic to a store: the basic append job and its variants.

No job uses a watermark, since a sale may be published weeks after its event time and must still be stored.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, sha2, to_json, unhex, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.offsets import partition_predicate, within_ranges
from tillstream.operators.codec import (
    parse_fields,
    parse_sales,
    position_id,
    with_revenue,
)
from tillstream.operators.payloads import ACCEPTED, validate
from tillstream.operators.progress import get_committed_offsets
from tillstream.schema import FIELDS, POSITION_COLUMNS, TOPIC_PARTITION_COLUMNS
from tillstream.sources.stores import DocumentCollection, Store
from tillstream.sources.topics import KafkaTopic, Topic
from tillstream.sources.versioned import VersionedTable
from tillstream.streaming.runner import batch_label, cached, start, start_foreach_batch

BatchTarget = VersionedTable | DocumentCollection


def start_ingest(
    messages: DataFrame,
    store: Store,
    checkpoint: str,
    follow: bool = False,
    keep: Sequence[str] = (),
) -> StreamingQuery:
    """Append one row per message to the store, with the message columns in `keep`, the sale fields and revenue.

    Late, duplicate and malformed messages are all stored. The job is stateless and has no shuffle.
    """
    return start(
        store.sink(parse_sales(messages, keep), checkpoint), checkpoint, follow
    )


def start_resumed_ingest(
    topic: Topic,
    progress: DataFrame,
    store: Store,
    checkpoint: str,
    follow: bool = False,
) -> StreamingQuery:
    """Resume a stopped ingest from its progress log, storing each sale with its message position.

    Each partition resumes from the end offset of the last committed batch, or from the beginning if there is none.
    These offsets are saved with the checkpoint, so later restarts do not depend on the log.
    """
    spark = progress.sparkSession
    offsets_table = VersionedTable(spark, f"{checkpoint}/resume_points")
    offsets_df = (
        offsets_table.read()
        if offsets_table.exists()
        else offsets_table.replace(get_committed_offsets(progress))
    )
    start_offsets = {
        (name, partition): offset
        for name, partition, offset in offsets_df.dropna().collect()
    }
    if isinstance(topic, KafkaTopic) and topic.partitions:
        topic = topic.starting_at(
            {
                partition: offset
                for (name, partition), offset in start_offsets.items()
                if name == topic.name
            }
        )
    # Kafka sources seek to these offsets, and file sources skip files that contain only earlier offsets.
    is_unread = partition_predicate(
        {
            partition: col("offset") >= offset
            for partition, offset in start_offsets.items()
        },
        others=True,
    )
    return start_ingest(
        topic.stream(spark).filter(is_unread),
        store,
        checkpoint,
        follow,
        keep=POSITION_COLUMNS,
    )


def start_upsert_ingest(
    messages: DataFrame, target: BatchTarget, checkpoint: str, follow: bool = False
) -> StreamingQuery:
    """Upsert each sale with its message position, keyed by an `_id` derived from that position.

    Writes are idempotent across batch retries and checkpoint loss. Messages are immutable, so a table
    target only inserts missing positions. The lookup is limited to the batch's offset ranges, and
    replayed messages are neither parsed nor written.
    """

    def to_documents(batch: DataFrame) -> DataFrame:
        return parse_sales(
            batch.withColumn("_id", position_id()), keep=["_id", *POSITION_COLUMNS]
        )

    def insert_missing(batch: DataFrame, _: int) -> None:
        table = replace(target, keys=())
        if table.exists():
            offset_ranges = (
                batch.groupBy(*TOPIC_PARTITION_COLUMNS)
                .agg(F.min("offset"), F.max("offset"))
                .collect()
            )
            batch = batch.join(
                table.read().filter(within_ranges(offset_ranges)),
                list(POSITION_COLUMNS),
                "left_anti",
            )
        table.append(to_documents(batch))

    messages = messages.select(*POSITION_COLUMNS, "value")
    if isinstance(target, DocumentCollection):
        return start_foreach_batch(
            to_documents(messages),
            lambda batch, _: target.upsert(batch),
            checkpoint,
            follow,
        )
    return start_foreach_batch(messages, insert_missing, checkpoint, follow)


def start_validated_ingest(
    messages: DataFrame,
    accepted: BatchTarget,
    quarantine: BatchTarget,
    checkpoint: str,
    follow: bool = False,
) -> StreamingQuery:
    """Write valid sales to `accepted`, and rejected messages with their raw payload and `reason` to `quarantine`."""
    is_accepted = col("outcome") == ACCEPTED
    # Only rejected messages need their raw bytes. Nulling them for accepted rows halves a batch's memory usage.
    raw_columns = {name: when(~is_accepted, col(name)) for name in ("key", "value")}
    validated = validate(
        messages, keep=[*POSITION_COLUMNS, "timestamp", *raw_columns]
    ).withColumns(raw_columns)

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            rejected = batch.filter(~is_accepted).withColumnRenamed("outcome", "reason")
            write_batch_idempotently(
                accepted,
                batch.filter(is_accepted).select(*POSITION_COLUMNS, *FIELDS, "revenue"),
                batch_id,
            )
            write_batch_idempotently(
                quarantine,
                rejected.select(
                    *POSITION_COLUMNS,
                    "timestamp",
                    *raw_columns,
                    "transactionId",
                    "reason",
                ),
                batch_id,
            )

    return start_foreach_batch(validated, route_batch, checkpoint, follow)


def start_deduplicated_ingest(
    messages: DataFrame, table: VersionedTable, checkpoint: str, follow: bool = False
) -> StreamingQuery:
    """Append each sale in the micro-batch where it first appears, and drop duplicates however late they arrive.

    Duplicates must match on all eleven fields, so corrections are kept. The state holds one SHA-256 digest
    per distinct sale. Messages without a transaction ID bypass deduplication and are always kept.
    """
    sales = (
        parse_fields(messages)
        .filter(col("transactionId").isNotNull())
        .withColumn("digest", _hash_sale_fields())
    )
    new_sales = _deduplicate_locally(sales).dropDuplicates(["digest"]).drop("digest")
    messages_without_id = parse_fields(
        messages, ["transactionId"], keep=["value"]
    ).filter(col("transactionId").isNull())

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        label = batch_label(batch, batch_id)
        if table.last_label() == label:
            # The rows were committed before a failure, but the state store only advances if the batch is fully evaluated.
            batch.write.format("noop").mode("append").save()
        else:
            table.append(batch, label)

    return start_foreach_batch(
        with_revenue(new_sales.union(parse_fields(messages_without_id))),
        append_batch,
        checkpoint,
        follow,
    )


def write_batch_idempotently(
    target: BatchTarget, batch: DataFrame, batch_id: int
) -> None:
    """Write a micro-batch so that retries create no duplicates. The batch must include the position columns."""
    if isinstance(target, DocumentCollection):
        target.upsert(batch.withColumn("_id", position_id()))
    else:
        target.append(batch, batch_label(batch, batch_id))


def _hash_sale_fields() -> Column:
    """Return a SHA-256 digest of all sale fields. Adding zero normalizes a price of -0.0 to 0.0."""
    normalized_columns = {
        "transactionDate": unix_micros("transactionDate"),
        "productPrice": col("productPrice") + 0.0,
    }
    string_columns = [
        normalized_columns.get(name, col(name)).cast("string") for name in FIELDS
    ]
    return unhex(sha2(to_json(array(*string_columns)), 256))


def _deduplicate_locally(sales: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch, so that a heavily duplicated sale does not skew the shuffle."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))

    return sales.mapInArrow(deduplicate_batches, sales.schema)
