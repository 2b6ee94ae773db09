"""Revenue expressions: a double stored with each sale, and exact cents for aggregation.

Floating-point sums depend on summation order, and therefore on how the data is partitioned.
Reports instead sum integer cents and convert only the final total to a double.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, rint, when

# Prices above this magnitude are treated as feed errors and excluded from totals.
MAX_PRICE = 1e9

TOTAL_COLUMNS = ("transactions", "units", "revenue_cents")


def revenue() -> Column:
    """Return price times quantity, unrounded and possibly negative, or null if either is null."""
    return (col("productPrice") * col("productQuantity")).alias("revenue")


def price_cents() -> Column:
    """Return the price in cents using decimal half-up rounding (1.005 gives 101), or null if NaN or out of range."""
    price = col("productPrice")
    rounded_cents = rint(price * 100)
    # Nearly every price is already a whole number of cents and can skip the slow decimal cast.
    decimal_cents = (price.try_cast("decimal(12,2)") * 100).cast("long")
    cents = when(
        rounded_cents / 100 == price, rounded_cents.try_cast("long")
    ).otherwise(decimal_cents)
    return when(price.between(-MAX_PRICE, MAX_PRICE), cents)


def positive_price_cents() -> Column:
    """Return `price_cents` for positive prices, which reflect what a product costs, and null otherwise."""
    return when(col("productPrice") > 0, price_cents())


def revenue_cents() -> Column:
    """Return exact revenue in cents as a decimal, since price times quantity can overflow 64 bits."""
    return price_cents().cast("decimal(12,0)") * col("productQuantity")


def has_revenue() -> Column:
    """Check that `revenue_cents` is non-null, in a form that supports predicate pushdown."""
    return (
        col("productPrice").between(-MAX_PRICE, MAX_PRICE)
        & col("productQuantity").isNotNull()
    )


def to_amount(cents: Column | str) -> Column:
    """Convert cents to a double in major currency units."""
    cents = col(cents) if isinstance(cents, str) else cents
    return (cents.cast("decimal(35,0)") * lit(Decimal("0.01"))).cast("double")


def sales_totals() -> list[Column]:
    """Return the aggregate expressions that compute `TOTAL_COLUMNS` from individual sales."""
    return [
        count("*").alias("transactions"),
        F.sum("productQuantity").alias("units"),
        F.sum(revenue_cents()).alias("revenue_cents"),
    ]


def merged_totals() -> list[Column]:
    """Return the aggregate expressions that compute `TOTAL_COLUMNS` from partial totals."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def reported_totals() -> list[Column]:
    """Return `TOTAL_COLUMNS` for report output, with revenue in currency units."""
    return [
        col("transactions"),
        col("units"),
        to_amount("revenue_cents").alias("total_revenue"),
    ]
