"""Stateful streaming aggregations over the topic, published to live tables.

Late sales are always counted, so there is no watermark and state is never evicted. Each job
pre-aggregates within tasks before shuffling and writes only the rows that a micro-batch updated.
"""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    try_multiply,
    unix_micros,
)

from tillstream.functions.money import reported_totals, sales_totals
from tillstream.functions.times import DAY, HOUR, micros, period_start, time_bucket
from tillstream.operators.codec import parse_fields
from tillstream.operators.ordered import top_k_per_group
from tillstream.operators.reports import revenue_by
from tillstream.operators.sketches import heavy_hitters
from tillstream.schema import POSITION_COLUMNS
from tillstream.sources.versioned import VersionedTable
from tillstream.streaming.live import LiveTable
from tillstream.streaming.runner import cached

_AMOUNT_FIELDS = ("currency", "productPrice", "productQuantity", "transactionDate")


def hourly_revenue(messages: DataFrame, folder: str) -> LiveTable:
    """Aggregate transactions, units and revenue by UTC hour of sale, currency and category."""
    sales = parse_fields(messages, [*_AMOUNT_FIELDS, "productCategory"]).dropna(
        subset=["transactionDate"]
    )
    sales = sales.withColumn("hour_start", period_start("transactionDate", "hour"))
    totals = revenue_by(sales, "hour_start", "productCategory")
    keys = ["hour_start", "currency", "productCategory"]
    return LiveTable(
        totals.select(*keys, "transactions", "units", "total_revenue"), folder, keys
    )


def customer_totals(messages: DataFrame, folder: str) -> LiveTable:
    """Track totals, first and last sale times, and the last product purchased per customer and currency."""
    keys = ["customerId", "currency"]
    latest_sale = F.max(struct("transactionDate", *POSITION_COLUMNS, "productId"))
    profiles = (
        parse_fields(
            messages,
            [*_AMOUNT_FIELDS, "customerId", "productId"],
            keep=POSITION_COLUMNS,
        )
        .dropna(subset=["customerId", "transactionDate"])
        .groupBy(*keys)
        .agg(
            *sales_totals(),
            F.min("transactionDate").alias("first_sale"),
            latest_sale["transactionDate"].alias("last_sale"),
            latest_sale["productId"].alias("last_product"),
        )
        .select(*keys, *reported_totals(), "first_sale", "last_sale", "last_product")
    )
    return LiveTable(profiles, folder, keys)


def trending_products(
    messages: DataFrame,
    folder: str,
    k: int = 5,
    length: timedelta = DAY,
    slide: timedelta = 6 * HOUR,
) -> LiveTable:
    """Track the top `k` products by units sold in each sliding window, breaking ties by product ID."""
    offset = pmod(unix_micros("transactionDate"), lit(micros(slide)))
    slides_back = explode(sequence(lit(0), lit(math.ceil(length / slide) - 1)))
    # Spark's built-in time windows overflow on extreme timestamps, which would fail the stream permanently.
    start_us = try_multiply(
        time_bucket("transactionDate", slide) - col("slides_back"), lit(micros(slide))
    )
    units_sold = (
        parse_fields(messages, ["productId", "productQuantity", "transactionDate"])
        .filter(col("productId").isNotNull() & (col("productQuantity") > 0))
        .withColumn("slides_back", slides_back)
        .filter(
            start_us.isNotNull()
            & (
                offset + col("slides_back").cast("long") * micros(slide)
                < micros(length)
            )
        )
        .withColumn("window_start", timestamp_micros(start_us))
        .groupBy("window_start", "productId")
        .agg(F.sum("productQuantity").alias("units"))
    )

    def upsert_top_k(table: VersionedTable, updates: DataFrame, label: str) -> None:
        # Totals only increase, so a window's new top k must come from its previous top k or the updated products.
        with cached(updates):
            candidates = updates
            if table.exists():
                previous_top_k = table.read().join(
                    updates.select("window_start").distinct(), "window_start"
                )
                candidates = updates.unionByName(
                    previous_top_k.drop("units_rank")
                ).groupBy("window_start", "productId")
                candidates = candidates.agg(F.max("units").alias("units"))
            ranked = top_k_per_group(
                candidates,
                ["window_start"],
                [desc("units"), "productId"],
                k,
                "units_rank",
            )
            table.upsert(
                ranked.select("window_start", "units_rank", "productId", "units"), label
            )

    return LiveTable(units_sold, folder, ["window_start", "units_rank"], upsert_top_k)


def dominant_values(
    messages: DataFrame,
    folder: str,
    dimensions: Sequence[str] = ("customerId", "productId"),
    min_share: float = 0.01,
) -> LiveTable:
    """Track heavy hitters with at least `min_share` of a dimension. State size does not grow with cardinality."""
    frequent_values = heavy_hitters(
        parse_fields(messages, dimensions), dimensions, min_share
    )
    return LiveTable(
        frequent_values, folder, apply=VersionedTable.replace, output_mode="complete"
    )
