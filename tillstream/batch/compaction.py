"""Compact the small files written by micro-batches into larger files sorted by sale time."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, input_file_name, substring_index, xxhash64

from tillstream.session import scoped_settings
from tillstream.sources.versioned import VersionedTable


class FileCounts(NamedTuple):
    """The number of data files in a table before and after compaction."""

    before: int
    after: int


def compact_by_sale_time(table: VersionedTable, rows_per_file: int) -> FileCounts:
    """Compact a document table into files of about `rows_per_file` rows, capped at twice that number.

    Each file holds a contiguous range sorted by `transactionDate` (nulls first) and `_id`, so time-range
    queries can skip files using their statistics. The new files are committed only if their row count and
    checksum match the original data. On a mismatch or any other failure, the table is unchanged.
    """
    if rows_per_file < 1:
        raise ValueError("a file must be allowed at least one row")
    documents = table.read()
    sort_columns = ["transactionDate", "_id"]
    expected_checksum = _checksum(documents)

    def verify_checksum(written_df: DataFrame) -> None:
        if _checksum(written_df) != expected_checksum:
            raise RuntimeError(
                f"the compacted files of {table.path} differ from the table, so they are not used"
            )

    sorted_df = documents.repartitionByRange(
        max(1, expected_checksum["rows"] // rows_per_file), *sort_columns
    ).sortWithinPartitions(*sort_columns)
    # Range boundaries are sampled, so cap the rows per file to split any oversized partition.
    with scoped_settings(
        table.spark, {"spark.sql.files.maxRecordsPerFile": str(2 * rows_per_file)}
    ):
        compacted_df = table.replace(
            sorted_df, table.last_label(), check=verify_checksum
        )
    return FileCounts(
        *(
            with_data_file(df).select("data_file").distinct().count()
            for df in (documents, compacted_df)
        )
    )


def with_data_file(df: DataFrame) -> DataFrame:
    """Add a `data_file` column with each row's source file name."""
    return df.withColumn("data_file", substring_index(input_file_name(), "/", -1))


def _checksum(df: DataFrame) -> Row:
    """Return the row count and sum of row hashes, used to detect missing, duplicated or modified rows."""
    return df.agg(
        count("*").alias("rows"), F.sum(xxhash64(*df.columns).cast("decimal(28,0)"))
    ).first()
