"""Streaming reads and appends on plain directories, with guards against silent data loss."""

import secrets

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillstream.sources import files

# Spark's file sink logs the files of committed batches here. Readers ignore unlisted files.
_SINK_METADATA_DIR = "_spark_metadata"
_BYTES_PER_CORE = 512 * 2**20


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or the existing and newly arriving files in a directory.

    Unless `files_per_batch` is set, micro-batches are sized to the cluster, so a failure reprocesses
    one batch rather than the whole backlog.
    """
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so wrap the file name in a single-alternative glob.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    # By default, Spark ignores new files that are over a week older than the latest file it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return reader.option(
        "maxBytesPerTrigger", _BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    ).parquet(path)


def is_new_checkpoint(spark: SparkSession, checkpoint: str) -> bool:
    """Return True if no micro-batch has been started under this checkpoint."""
    return not files.find(spark, checkpoint, "offsets/[0-9]*")


def build_file_sink(
    df: DataFrame, path: str, file_format: str, checkpoint: str
) -> DataStreamWriter:
    """Build an exactly-once file sink that appends to a directory.

    Rejects a new checkpoint on existing sink output: the sink skips batch IDs already committed to
    the directory, so it would silently drop the first batches.
    """
    spark = df.sparkSession
    if files.find(spark, path, f"{_SINK_METADATA_DIR}/[0-9]*") and is_new_checkpoint(
        spark, checkpoint
    ):
        raise ValueError(
            f"{path} was written under a checkpoint other than {checkpoint}; use that or a new folder"
        )
    if files.exists(spark, f"{path}/_SUCCESS"):
        raise ValueError(
            f"{path} holds batch output, which a stream would hide from readers; use a new folder"
        )
    return df.writeStream.format(file_format).outputMode("append").option("path", path)


def build_append_writer(df: DataFrame) -> DataFrameWriter:
    """Build a batch writer that appends `df` without committing leftover files from failed jobs.

    Hadoop stages committed task output under the application attempt ID, which Spark leaves at 0.
    A plain append would therefore also commit any files staged by an earlier job that was killed.
    """
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
    )


def ensure_not_stream_output(spark: SparkSession, path: str) -> None:
    """Raise if `path` is a streaming sink's output, where batch-written files would be invisible to readers."""
    if files.exists(spark, f"{path}/{_SINK_METADATA_DIR}"):
        raise ValueError(
            f"{path} is the output of a stream and cannot take batch writes"
        )
