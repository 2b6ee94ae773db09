"""A daily revenue rollup, updated incrementally from new messages without rescanning the store."""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillstream.functions.money import merged_totals, reported_totals, sales_totals
from tillstream.functions.offsets import partition_predicate, within_ranges
from tillstream.functions.times import utc_date
from tillstream.operators.codec import parse_fields
from tillstream.schema import TOPIC_PARTITION_COLUMNS
from tillstream.sources import files
from tillstream.sources.versioned import VersionedTable

_GROUP_KEYS = ("sale_day", "currency", "productCategory")
_INPUT_COLUMNS = (
    "currency",
    "productCategory",
    "productPrice",
    "productQuantity",
    "transactionDate",
)


class DailyRollup:
    """Totals per UTC sale date, currency and category, stored in exact cents under `base_dir`.

    Each table version's label references a file of the offsets it includes. Totals and offsets are
    therefore committed atomically, so each message is counted exactly once even after a failure.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.folder = base_dir
        self.table = VersionedTable(spark, f"{base_dir}/totals")

    def load(self, sales: DataFrame) -> None:
        """Rebuild the totals from the stored sales and reset the applied offsets."""
        self.table.replace(
            _aggregate_daily_totals(sales).withColumn("added", lit(0).cast("long"))
        )

    def refresh(self, messages: DataFrame) -> None:
        """Add messages past the applied offsets to the totals for their sale dates, however late they arrive.

        The offset filter is pushed down to the scan, so files of already processed messages are skipped.
        """
        applied_offsets = self._applied_offsets()
        is_unapplied = partition_predicate(
            {
                key: col("offset") > last_offset
                for key, last_offset in applied_offsets.items()
            },
            others=True,
        )
        # Capture the end offsets first to exclude messages that arrive during the aggregation.
        offset_ranges = (
            messages.filter(is_unapplied)
            .groupBy(*TOPIC_PARTITION_COLUMNS)
            .agg(F.min("offset"), F.max("offset"))
            .collect()
        )
        if not offset_ranges:
            return
        label = uuid.uuid4().hex
        applied_offsets |= {
            (topic, partition): last_offset
            for topic, partition, _, last_offset in offset_ranges
        }
        files.create_text_atomically(
            self.table.spark,
            self._record(label),
            json.dumps(list(applied_offsets.items())),
        )
        new_messages = messages.filter(within_ranges(offset_ranges))
        incremental_totals = _aggregate_daily_totals(
            parse_fields(new_messages, _INPUT_COLUMNS)
        ).withColumn("added", col("transactions"))
        combined_totals = self.table.read().unionByName(incremental_totals)
        self.table.replace(
            combined_totals.groupBy(*_GROUP_KEYS).agg(
                *merged_totals(), F.sum("added").alias("added")
            ),
            label,
        )

    def read(self) -> DataFrame:
        """Return the totals, with `added` counting the transactions from incremental refreshes."""
        return self.table.read().select(*_GROUP_KEYS, *reported_totals(), "added")

    def _record(self, label: str) -> str:
        return f"{self.folder}/offsets/{label}.json"

    def _applied_offsets(self) -> dict[tuple[str, int], int]:
        """Return the last offset included in the totals for each topic partition."""
        label = self.table.last_label()
        saved_offsets = (
            json.loads(files.read_text(self.table.spark, self._record(label)))
            if label
            else []
        )
        return {
            tuple(topic_partition): last_offset
            for topic_partition, last_offset in saved_offsets
        }


def _aggregate_daily_totals(sales: DataFrame) -> DataFrame:
    return (
        sales.withColumn("sale_day", utc_date("transactionDate"))
        .groupBy(*_GROUP_KEYS)
        .agg(*sales_totals())
    )
