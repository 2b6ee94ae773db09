"""A Parquet table partitioned by day that supports overwriting a date range."""

import uuid
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, sequence
from pyspark.sql.types import StringType, StructField, StructType

from tillstream.sources import files
from tillstream.sources.versioned import VersionedTable

_LOAD_COLUMN = "load"


@dataclass(frozen=True)
class DailyTable:
    """A table partitioned as `<day_column>=<date>/load=<id>`, with a small index of each day's current load ID.

    A reload writes its data before updating the index, so the whole range is replaced atomically.
    Days with no new rows become empty, and a failed reload leaves the table unchanged.
    """

    spark: SparkSession
    path: str
    day_column: str

    def replace_days(self, df: DataFrame, first_day: date, end_day: date) -> None:
        """Overwrite the partitions from `first_day` (inclusive) to `end_day` (exclusive) with `df`."""
        if end_day <= first_day:
            raise ValueError("the range of days is empty")
        load_id = lit(f"id{uuid.uuid4().hex}")
        df.withColumn(_LOAD_COLUMN, load_id).write.mode("append").partitionBy(
            self.day_column, _LOAD_COLUMN
        ).parquet(self.path)
        days = sequence(lit(first_day), lit(end_day - timedelta(days=1)))
        self._index().upsert(
            self.spark.tvf.explode(days)
            .toDF(self.day_column)
            .withColumn(_LOAD_COLUMN, load_id)
        )

    def read(self, schema: StructType) -> DataFrame:
        """Read each day's current rows. Partition pruning skips superseded loads."""
        current_partitions = [
            f"{day}/{load_id}" for day, load_id in self._current_loads()
        ]
        storage_schema = StructType(
            [*schema.fields, StructField(_LOAD_COLUMN, StringType())]
        )
        partition_key = concat_ws(
            "/", col(self.day_column).cast("string"), _LOAD_COLUMN
        )
        all_loads = self.spark.read.schema(storage_schema).parquet(self.path)
        return all_loads.filter(partition_key.isin(current_partitions)).select(
            *schema.fieldNames()
        )

    def superseded_folders(self) -> list[str]:
        """List directories of superseded and failed loads. A retention job may delete them only while no reload runs."""
        current_suffixes = tuple(
            f"={day}/{_LOAD_COLUMN}={load_id}" for day, load_id in self._current_loads()
        )
        load_paths = files.find(
            self.spark, self.path, f"{self.day_column}=*/{_LOAD_COLUMN}=*"
        )
        return [path for path in load_paths if not path.endswith(current_suffixes)]

    def _index(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.path}/_current_loads", keys=[self.day_column]
        )

    def _current_loads(self) -> list[Row]:
        # Safe to collect: the index has only one row per calendar day.
        return self._index().read().collect()
