"""Revenue reports on a data directory's stored sales."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstream.batch.export import export_by_month
from tillstream.operators import dashboard, reports
from tillstream.operators.codec import with_revenue
from tillstream.sources.dataset import stored_transactions
from tillstream.sources.stores import FolderStore
from tillstream.sources.workspace import OutputFolder


def scan_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Dump the store as JSON documents and convert the dump to a columnar table partitioned by month."""
    out = OutputFolder(spark, output)
    dump = FolderStore(out.path(f"dumps/{uuid.uuid4().hex}"), "json")
    dump.append(stored_transactions(spark, data_dir))
    return export_by_month(dump, out.table("by_month"))


def filter_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return electronics and home goods sales paid by card in USD during March and April 2024."""
    return reports.filter_sales(
        with_revenue(stored_transactions(spark, data_dir)),
        start=date(2024, 3, 1),
        end=date(2024, 5, 1),
        currency="USD",
        productCategory=["electronic", "home"],
        paymentMethod=["credit_card", "debit_card"],
    )


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline totals per currency."""
    return reports.summarize_sales(stored_transactions(spark, data_dir))


def revenue_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales per currency by category, brand, product, customer and payment method."""
    return reports.revenue_by_each_dimension(stored_transactions(spark, data_dir))


def revenue_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales per currency by hour, day, week and month."""
    return reports.revenue_by_period(stored_transactions(spark, data_dir))


def top_k_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten values of each dimension by revenue, per currency."""
    return reports.top_by_revenue(stored_transactions(spark, data_dir))


def revenue_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a cube of subtotals by category, brand and payment method for dashboard drill-down."""
    return (
        OutputFolder(spark, output)
        .table("cube")
        .replace(reports.cube(stored_transactions(spark, data_dir)))
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per currency, pivoted by payment method."""
    return reports.payment_mix(stored_transactions(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per currency with a running total and a 7-day moving average."""
    return reports.daily_trend(stored_transactions(spark, data_dir))


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's monthly revenue, rank and growth."""
    return reports.category_growth(stored_transactions(spark, data_dir))


def price_volume_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose month-over-month revenue change into price, volume, and product entry and exit effects."""
    return reports.price_volume_effects(stored_transactions(spark, data_dir))


def dashboard_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all cards of the sales overview dashboard in a single scan of the store."""
    return dashboard.compute_dashboard(stored_transactions(spark, data_dir))
