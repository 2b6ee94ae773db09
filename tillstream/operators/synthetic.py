"""Synthetic sales data for load tests. Each row is deterministic given the seed and its row ID."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream import shop
from tillstream.functions.draws import RowRandomGenerator

# Lookback window for event times generated by a live feed.
LOOKBACK = timedelta(days=7)

_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class SalesGenerator:
    """Generates synthetic sales with event times between `start` and `end`, inclusive."""

    seed: int = 42
    start: datetime = datetime(2024, 7, 1, tzinfo=UTC)
    end: datetime = datetime(2024, 7, 8, tzinfo=UTC)

    def fields(self, row_id: Column) -> dict[str, Column]:
        """Return the eleven sale columns for a numeric or string row ID. Each is sampled independently."""
        rng = RowRandomGenerator(row_id, self.seed)
        return {
            "transactionId": rng.uuid("transactionId"),
            "productId": rng.choice("productId", shop.PRODUCT_IDS),
            "productName": rng.choice("productName", shop.PRODUCT_NAMES),
            "productCategory": rng.choice("productCategory", shop.CATEGORIES),
            "productPrice": rng.amount("productPrice", *shop.PRICE_RANGE),
            "productQuantity": rng.integer(
                "productQuantity", *shop.QUANTITY_RANGE
            ).cast("int"),
            "productBrand": rng.choice("productBrand", shop.BRANDS),
            "currency": rng.choice("currency", shop.CURRENCIES),
            "customerId": rng.user_name("customerId"),
            "transactionDate": rng.moment("transactionDate", self.start, self.end),
            "paymentMethod": rng.choice("paymentMethod", shop.PAYMENT_METHODS),
        }

    def sales_for(self, df: DataFrame) -> DataFrame:
        """Add synthetic sale columns to a batch or streaming DataFrame that has a `row_id` column."""
        return df.withColumns(self.fields(col("row_id")))

    def table(self, spark: SparkSession, num_rows: int) -> DataFrame:
        """Generate sales with `row_id` from 0 to `num_rows` - 1."""
        return self.sales_for(
            spark.range(
                0, num_rows, numPartitions=estimate_task_count(spark, num_rows)
            ).toDF("row_id")
        )


def estimate_task_count(spark: SparkSession, num_rows: int) -> int:
    """Return a task count that uses every core and keeps output files moderately sized."""
    return max(spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK)
