"""Backfill a date range from the topic."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstream.functions.times import timestamp_literal, utc_date
from tillstream.operators.codec import parse_sales
from tillstream.schema import POSITION_COLUMNS
from tillstream.sources.daily import DailyTable


def backfill(
    messages: DataFrame, start_date: date, end_date: date, target_path: str
) -> DataFrame:
    """Overwrite the partitions for publish dates in [`start_date`, `end_date`) in the daily table at `target_path`.

    Rows match the streaming ingest's output, plus the message position and UTC `publish_day`. Other
    partitions are unchanged. Returns the backfilled partitions as read back from the table.
    """
    publish_time = col("timestamp")
    messages_in_range = messages.filter(
        (publish_time >= timestamp_literal(start_date))
        & (publish_time < timestamp_literal(end_date))
    )
    sales = parse_sales(
        messages_in_range.withColumn("publish_day", utc_date(publish_time)),
        keep=[*POSITION_COLUMNS, "publish_day"],
    )
    table = DailyTable(messages.sparkSession, target_path, "publish_day")
    table.replace_days(sales, start_date, end_date)
    return table.read(sales.schema).filter(
        (col("publish_day") >= start_date) & (col("publish_day") < end_date)
    )
