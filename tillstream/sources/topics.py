"""Topics of keyed messages, backed by Kafka or by a Parquet archive with the same schema."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
)
from pyspark.sql.streaming import DataStreamWriter

from tillstream.functions.times import as_utc, floor_div
from tillstream.operators.ordered import assign_counter_blocks, with_prefix_sums
from tillstream.schema import DEFAULT_TOPIC, MESSAGE_SCHEMA
from tillstream.sources import files
from tillstream.sources.folders import (
    build_append_writer,
    build_file_sink,
    ensure_not_stream_output,
    stream_parquet,
)
from tillstream.sources.workspace import materialize

CONNECTOR = "kafka"

# Sentinel in `startingOffsets` for a partition's earliest retained offset.
_EARLIEST_OFFSET = -2
_MESSAGES_PER_CORE = 5_000_000


class DeliveryResult(NamedTuple):
    """The delivered messages and their count. Includes partitions and offsets if the topic reports them."""

    count: int
    messages: DataFrame


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    `options` are passed through to the connector, for example `minPartitions` or `kafka.sasl.*`.
    `partitions` is the topic's partition count, required only by `starting_at`.
    """

    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    partitions: int | None = None

    def read_options(self) -> dict[str, str]:
        """Return connector options that subscribe to the topic from the earliest offsets."""
        subscribe_options = {"subscribe": self.name, "startingOffsets": "earliest"}
        return {
            "kafka.bootstrap.servers": self.servers,
            **subscribe_options,
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return connector options for idempotent writes acknowledged by all in-sync replicas."""
        producer_options = {
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
        }
        return {
            "kafka.bootstrap.servers": self.servers,
            **producer_options,
            **self.options,
        }

    def limited_to(self, messages_per_batch: int) -> "KafkaTopic":
        """Return a copy that streams at most `messages_per_batch` messages per micro-batch."""
        return replace(
            self,
            options={**self.options, "maxOffsetsPerTrigger": str(messages_per_batch)},
        )

    def starting_at(self, offsets: Mapping[int, int]) -> "KafkaTopic":
        """Return a copy that reads from per-partition `offsets`. Unlisted partitions start at the earliest offset."""
        if self.partitions is None:
            raise ValueError(
                "starting offsets must cover every partition, so give the topic's partition count"
            )
        start_offsets = {
            partition: offsets.get(partition, _EARLIEST_OFFSET)
            for partition in range(self.partitions)
        }
        return replace(
            self,
            options={
                **self.options,
                "startingOffsets": json.dumps({self.name: start_offsets}),
            },
        )

    def published_since(self, start_time: date | datetime) -> "KafkaTopic":
        """Return a copy that reads each partition from its first message at or after `start_time`."""
        start_millis = int(as_utc(start_time).timestamp() * 1000)
        seek_options = {
            "startingTimestamp": str(start_millis),
            "startingOffsetsByTimestampStrategy": "latest",
        }
        return replace(self, options={**self.options, **seek_options})

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the retained messages as a batch."""
        return spark.read.format(CONNECTOR).options(**self.read_options()).load()

    def read_since(self, spark: SparkSession, start_time: datetime) -> DataFrame:
        """Batch-read messages published at or after `start_time`, based on producer timestamps."""
        return self.published_since(start_time).read(spark)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream retained and new messages. Micro-batches are sized to the cluster unless a limit is set."""
        max_offsets = _MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = spark.readStream.format(CONNECTOR).option(
            "maxOffsetsPerTrigger", max_offsets
        )
        return reader.options(**self.read_options()).load()

    def send(self, messages: DataFrame) -> DeliveryResult:
        """Publish a batch of `key`/`value` messages. Blocks until all are acknowledged, or raises."""
        # The connector reports no count, so materialize the messages to write and count the same rows.
        materialized = materialize(messages.select("key", "value"))
        materialized.write.format(CONNECTOR).options(**self.write_options()).mode(
            "append"
        ).save()
        return DeliveryResult(materialized.count(), materialized)

    def sink(
        self, messages: DataFrame, checkpoint: str, sequence: str
    ) -> DataStreamWriter:
        """Build an at-least-once streaming writer for `key`/`value` messages. Brokers assign the offsets."""
        return (
            messages.select("key", "value")
            .writeStream.format(CONNECTOR)
            .options(**self.write_options())
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic archived as a Parquet file or directory. Reads return every message in the archive.

    Published messages use `name` as their topic. Messages with the same key share a partition, and each
    partition's offsets are contiguous from 0. Concurrent publishers are not supported.
    """

    path: str
    name: str = DEFAULT_TOPIC
    partitions: int = 8
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the archived messages as a batch."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def read_since(self, spark: SparkSession, start_time: datetime) -> DataFrame:
        """Batch-read messages published at or after `start_time`. Returns no rows if the archive does not exist."""
        if not files.exists(spark, self.path):
            return spark.createDataFrame([], MESSAGE_SCHEMA)
        return self.read(spark).filter(col("timestamp") >= as_utc(start_time))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from existing and newly arriving archive files."""
        return stream_parquet(spark, self.path, MESSAGE_SCHEMA, self.files_per_batch)

    def send(self, messages: DataFrame) -> DeliveryResult:
        """Append a batch of `key`/`value` messages in input order, continuing from the existing offsets."""
        spark = messages.sparkSession
        ensure_not_stream_output(spark, self.path)
        partition = pmod(F.hash("key"), lit(self.partitions)).alias("partition")
        staged = materialize(
            messages.select(
                "key", "value", partition, monotonically_increasing_id().alias("turn")
            )
        )
        # Number the rows in blocks so that no task has to hold an entire topic partition.
        with_blocks = assign_counter_blocks(staged, "turn").withColumn("sent", lit(1))
        numbered = with_prefix_sums(with_blocks, ["partition"], ["turn"], ["sent"])
        offset = lit(self._next_offsets(spark))[col("partition")] + col("sent_before")
        records = self._addressed(numbered, col("partition"), offset).select(
            *MESSAGE_SCHEMA.fieldNames()
        )
        write_metrics = Observation()
        build_append_writer(
            records.observe(write_metrics, F.count("*").alias("messages"))
        ).parquet(self.path)
        return DeliveryResult(write_metrics.get["messages"], records)

    def sink(
        self, messages: DataFrame, checkpoint: str, sequence: str
    ) -> DataStreamWriter:
        """Build an exactly-once streaming writer for messages with distinct keys.

        `sequence` names a zero-based sequence number column, used to assign partitions round-robin.
        """
        position = pmod(sequence, lit(self.partitions)).cast("int"), floor_div(
            col(sequence), self.partitions
        )
        return build_file_sink(
            self._addressed(messages, *position), self.path, "parquet", checkpoint
        )

    def _next_offsets(self, spark: SparkSession) -> list[int]:
        last_offsets = {}
        if files.exists(spark, self.path):
            topic_messages = self.read(spark).filter(col("topic") == self.name)
            last_offsets = dict(
                topic_messages.groupBy("partition").max("offset").collect()
            )
        return [
            last_offsets.get(partition, -1) + 1 for partition in range(self.partitions)
        ]

    def _addressed(
        self, messages: DataFrame, partition: Column, offset: Column
    ) -> DataFrame:
        return messages.withColumns(
            {
                "topic": lit(self.name),
                "partition": partition,
                "offset": offset,
                "timestamp": current_timestamp(),
                "timestampType": lit(0),
            }
        )


Topic = KafkaTopic | FolderTopic
