"""A current-state table with one row per sale, maintained by merging updates and deletes from the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from tillstream.operators.cleaning import (
    PUBLISH_ORDER,
    get_latest_changes,
    get_latest_documents,
)
from tillstream.operators.codec import with_revenue
from tillstream.schema import FIELDS, MESSAGE_SCHEMA
from tillstream.sources.versioned import VersionedTable


class CurrentSales:
    """Sales keyed by transaction id.

    Each row stores the timestamp and position of its last applied message in `published`, and deleted
    sales are retained as tombstones. This makes merges idempotent and independent of message order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, keys=["transactionId"])

    def load(self, documents: DataFrame) -> None:
        """Overwrite the table with the latest stored document for each transaction."""
        null_published = lit(None).cast(
            StructType([MESSAGE_SCHEMA[name] for name in PUBLISH_ORDER])
        )
        metadata_columns = {
            "origin": lit("kept"),
            "withdrawn": lit(False),
            "published": null_published,
        }
        self.table.replace(
            with_revenue(get_latest_documents(documents).select(*FIELDS)).withColumns(
                metadata_columns
            )
        )

    def merge(self, messages: DataFrame) -> None:
        """Atomically upsert each id's latest message if it is newer than the stored row. Writes only changed rows."""
        existing_df = self.table.read().select(
            "transactionId", "origin", col("published").alias("applied")
        )
        changes = with_revenue(get_latest_changes(messages)).join(
            existing_df, "transactionId", "left"
        )
        newer_changes = changes.filter(
            col("applied").isNull() | (col("published") > col("applied"))
        ).drop("applied")
        origin = when(col("origin") != "inserted", "updated").otherwise("inserted")
        self.table.upsert(newer_changes.withColumn("origin", origin))

    def read(self) -> DataFrame:
        """Return the current sales. `origin` is "kept" (unchanged since the load), "updated" or "inserted"."""
        return (
            self.table.read()
            .filter(~col("withdrawn"))
            .select(*FIELDS, "revenue", "origin")
        )
