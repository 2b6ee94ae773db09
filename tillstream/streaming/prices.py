"""Streaming checks of incoming sale prices against historical prices."""

from pyspark.sql import DataFrame

from tillstream.operators.codec import parse_fields
from tillstream.operators.products import check_prices, usual_prices
from tillstream.schema import POSITION_COLUMNS
from tillstream.sources.versioned import VersionedTable
from tillstream.streaming.live import LiveTable


def price_checks(messages: DataFrame, history: DataFrame, folder: str) -> LiveTable:
    """Check each message's price against median prices from `history`, which are saved on the first run and reused."""
    baseline_table = VersionedTable(messages.sparkSession, f"{folder}/usual_prices")
    baseline_prices = (
        baseline_table.read()
        if baseline_table.exists()
        else baseline_table.replace(usual_prices(history))
    )
    sales = parse_fields(
        messages,
        ["transactionId", "productId", "currency", "productPrice"],
        keep=POSITION_COLUMNS,
    )
    checked_sales = check_prices(sales, baseline_prices)
    verdicts = checked_sales.select(
        *POSITION_COLUMNS, "transactionId", "price", "usual_price", "verdict"
    )
    return LiveTable(
        verdicts, folder, apply=VersionedTable.append, output_mode="append"
    )
