"""Append-only sales stores, backed by a MongoDB collection or a directory of Parquet or JSON Lines files."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillstream.functions.times import WIRE_TIME_OPTIONS
from tillstream.sources.folders import (
    build_append_writer,
    build_file_sink,
    ensure_not_stream_output,
)

CONNECTOR = "mongodb"


@dataclass(frozen=True)
class DocumentCollection:
    """A MongoDB collection. Requires the MongoDB Spark connector (10 or later) on the classpath."""

    uri: str = field(repr=False)
    database: str
    collection: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def connector_options(self) -> dict[str, str]:
        """Return the connector options for this collection."""
        return {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": self.collection,
            **self.options,
        }

    def upsert_options(self) -> dict[str, str]:
        """Return the connector options for upserting whole documents by `_id`."""
        return {
            **self.connector_options(),
            "operationType": "replace",
            "idFieldList": "_id",
            "upsertDocument": "true",
        }

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read all documents with an explicit schema, which avoids sampling for schema inference."""
        return (
            spark.read.format(CONNECTOR)
            .options(**self.connector_options())
            .schema(schema)
            .load()
        )

    def append(self, df: DataFrame) -> None:
        """Write each row as a document."""
        df.write.format(CONNECTOR).options(**self.connector_options()).mode(
            "append"
        ).save()

    def upsert(self, df: DataFrame) -> None:
        """Upsert each row by `_id`, replacing any matching document."""
        df.write.format(CONNECTOR).options(**self.upsert_options()).mode(
            "append"
        ).save()

    def sink(self, df: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Build a streaming writer that appends at least once. A retried batch is written again."""
        return (
            df.writeStream.format(CONNECTOR)
            .options(**self.connector_options())
            .outputMode("append")
        )


@dataclass(frozen=True)
class FolderStore:
    """A directory of "parquet" or "json" files, partitioned by the `partition_by` columns."""

    path: str
    file_format: str = "parquet"
    partition_by: tuple[str, ...] = ()

    def _options(self) -> Mapping[str, str]:
        # By default, the JSON writer truncates timestamps to milliseconds.
        return WIRE_TIME_OPTIONS if self.file_format == "json" else {}

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read all rows, with columns in `schema` order."""
        reader = (
            spark.read.format(self.file_format)
            .options(**self._options())
            .schema(schema)
        )
        return reader.load(self.path).select(*schema.fieldNames())

    def append(self, df: DataFrame) -> None:
        """Append a batch of rows."""
        ensure_not_stream_output(df.sparkSession, self.path)
        writer = (
            build_append_writer(df).format(self.file_format).options(**self._options())
        )
        writer.partitionBy(*self.partition_by).save(self.path)

    def sink(self, df: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Build a streaming writer that appends exactly once, provided its checkpoint is retained."""
        writer = build_file_sink(df, self.path, self.file_format, checkpoint)
        return writer.options(**self._options()).partitionBy(*self.partition_by)


Store = DocumentCollection | FolderStore
