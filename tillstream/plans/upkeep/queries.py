"""Maintenance queries that clean a data directory's store and sync it with the topic."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.batch.current import CurrentSales
from tillstream.batch.rollup import DailyRollup
from tillstream.operators import cleaning, products
from tillstream.operators.changes import change_log
from tillstream.sources.dataset import stored_transactions, topic_messages
from tillstream.sources.workspace import OutputFolder


def store_deduplicate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each transaction's latest document to a deduplicated table and superseded ones to a separate table."""
    out = OutputFolder(spark, output)
    latest_sales, duplicates = cleaning.split_duplicates(
        stored_transactions(spark, data_dir)
    )
    out.table("removed").replace(duplicates)
    return out.table("deduplicated").replace(latest_sales)


def store_merge_latest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the topic's inserts, updates and deletes with the stored sales, keeping one current row per sale."""
    current_sales = CurrentSales(
        spark, OutputFolder(spark, output).path("current_sales")
    )
    if not current_sales.table.exists():
        current_sales.load(stored_transactions(spark, data_dir))
    current_sales.merge(topic_messages(spark, data_dir))
    return current_sales.read()


def sale_change_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a change log of inserts, updates and deletes per sale, with revenue before and after each change."""
    changes = change_log(
        stored_transactions(spark, data_dir), topic_messages(spark, data_dir)
    )
    return OutputFolder(spark, output).table("change_log").replace(changes)


def topic_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the store, reporting topic-only, store-only, matching and mismatched sales."""
    return cleaning.reconcile_with_topic(
        stored_transactions(spark, data_dir), topic_messages(spark, data_dir)
    )


def daily_rollup_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the daily revenue rollup from the topic. The store is read only for the initial load."""
    rollup = DailyRollup(spark, OutputFolder(spark, output).path("rollup"))
    if not rollup.table.exists():
        rollup.load(stored_transactions(spark, data_dir))
    rollup.refresh(topic_messages(spark, data_dir))
    return rollup.read()


def standardize_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the store with spelling variants of dimension values normalized."""
    standardized = cleaning.standardize(stored_transactions(spark, data_dir))
    return OutputFolder(spark, output).table("standardized").replace(standardized)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality, skew, length and range for every stored column."""
    return cleaning.profile(stored_transactions(spark, data_dir))


def product_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each product's most common name, category and brand, with a count of conflicting sales."""
    return (
        OutputFolder(spark, output)
        .table("catalog")
        .replace(products.catalog(stored_transactions(spark, data_dir)))
    )


def price_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the history of each product's typical price as validity intervals."""
    history = products.price_history(stored_transactions(spark, data_dir))
    return OutputFolder(spark, output).table("price_history").replace(history)
