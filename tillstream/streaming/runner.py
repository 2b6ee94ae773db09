"""Helpers for starting and stopping streaming queries.

By default, a job processes all available data and then stops. With `follow`, it keeps processing new
data until it is stopped. In both modes, restarting with the same checkpoint resumes where it left off.
"""

import signal
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Thread

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream.session import scoped_settings

# State grows with the data, so store it in RocksDB rather than on the heap, unless the session overrides this.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    writer: DataStreamWriter, checkpoint: str, follow: bool = False
) -> StreamingQuery:
    """Start a streaming query with the given checkpoint location."""
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer if follow else writer.trigger(availableNow=True)).start()


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    follow: bool = False,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and its batch ID.

    The last batch is retried after a failure, so `process_batch` must be idempotent.
    """
    spark = stream.sparkSession
    default_settings = {
        name: value
        for name, value in _STATE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    with scoped_settings(spark, default_settings):
        return start(
            stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
            checkpoint,
            follow,
        )


def await_termination(
    query: StreamingQuery, timeout_seconds: float | None = None
) -> None:
    """Wait for a query to terminate and raise its exception, if any. Stop the query on timeout."""
    try:
        query.awaitTermination(timeout_seconds)
    finally:
        query.stop()


def stop_on_signals(spark: SparkSession) -> None:
    """Stop the session's active queries on SIGINT or SIGTERM, so that `await_termination` returns normally."""

    def stop_queries() -> None:
        for query in spark.streams.active:
            query.stop()

    for signum in (signal.SIGINT, signal.SIGTERM):
        # Use a new thread: the interrupted one is blocked in a JVM call and cannot make another.
        signal.signal(signum, lambda *_: Thread(target=stop_queries).start())


def batch_label(batch: DataFrame, batch_id: int) -> str:
    """Return a micro-batch label that is stable across retries and unique across checkpoints."""
    return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block. Lost partitions are recomputed from the source."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
