"""Product analytics derived from sales: canonical attributes, prices and revenue share."""

from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    isnan,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
    when,
)

from tillstream.functions.money import (
    MAX_PRICE,
    has_revenue,
    price_cents,
    revenue_cents,
    to_amount,
    positive_price_cents,
)
from tillstream.functions.times import utc_date
from tillstream.operators.joins import look_up
from tillstream.operators.ordered import (
    compute_distribution,
    assign_range_blocks,
    quantile,
    with_prefix_sums,
)
from tillstream.shop import PRICE_RANGE
from tillstream.sources.workspace import materialize

_ATTRIBUTES = ("productName", "productCategory", "productBrand")
_PRODUCT_CURRENCY_KEYS = ["productId", "currency"]


def catalog(sales: DataFrame) -> DataFrame:
    """Return each product's most frequent name, category and brand, and the number of conflicting sales.

    Each attribute's mode is computed independently over non-null values; ties resolve to the smallest value.
    """
    event_time = col("transactionDate")
    variants = materialize(
        sales.filter(col("productId").isNotNull())
        .groupBy("productId", *_ATTRIBUTES)
        .agg(
            count("*").alias("sales"),
            F.min(event_time).alias("first"),
            F.max(event_time).alias("last"),
        )
    )
    value_counts = (
        variants.unpivot(
            ["productId", "sales"], list(_ATTRIBUTES), "attribute", "value"
        )
        .filter(col("value").isNotNull())
        .groupBy("productId", "attribute", "value")
        .agg(F.sum("sales").alias("sales"))
    )
    sort_key = struct(-col("sales"), "value")
    modes = value_counts.groupBy("productId").agg(
        *[
            F.min(when(col("attribute") == name, sort_key))["value"].alias(
                f"usual_{name}"
            )
            for name in _ATTRIBUTES
        ]
    )
    has_conflict = reduce(
        or_, [col(name) != col(f"usual_{name}") for name in _ATTRIBUTES]
    )
    return (
        look_up(variants, modes, ["productId"])
        .groupBy(
            "productId", *[col(f"usual_{name}").alias(name) for name in _ATTRIBUTES]
        )
        .agg(
            F.sum("sales").alias("transactions"),
            F.sum(when(has_conflict, col("sales")).otherwise(0)).alias("conflicting"),
            F.min("first").alias("first_sold"),
            F.max("last").alias("last_sold"),
        )
    )


def price_history(sales: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per product and currency; the latest validity period is open-ended.

    The daily price is the mode, with ties resolved to the highest. Days without sales do not close a period.
    """
    daily_prices = (
        _filter_valid_prices(sales.filter(col("transactionDate").isNotNull()))
        .groupBy(
            *_PRODUCT_CURRENCY_KEYS, utc_date("transactionDate").alias("day"), "cents"
        )
        .agg(count("*").alias("sales"))
        .groupBy(*_PRODUCT_CURRENCY_KEYS, "day")
        .agg(F.max(struct("sales", "cents"))["cents"].alias("cents"))
    )
    # Each window partition has at most one row per day, regardless of sales volume.
    product_window = Window.partitionBy(*_PRODUCT_CURRENCY_KEYS)
    day_window = product_window.orderBy("day")
    price_changes = daily_prices.select(
        "*",
        row_number().over(day_window).alias("day_number"),
        count("*").over(product_window).alias("days"),
        lag("cents").over(day_window).alias("previous_cents"),
    ).filter(~col("cents").eqNullSafe(col("previous_cents")))
    next_change = coalesce(lead("day_number").over(day_window), col("days") + 1)
    return price_changes.select(
        *_PRODUCT_CURRENCY_KEYS,
        col("day").alias("valid_from"),
        lead("day").over(day_window).alias("valid_to"),
        to_amount("cents").alias("price"),
        (next_change - col("day_number")).alias("selling_days"),
    )


def price_histogram(
    sales: DataFrame, bin_width: int = 10, price_range: tuple[int, int] = PRICE_RANGE
) -> DataFrame:
    """Count sales per currency, category and price bin, with the cumulative share at each bin.

    Bins are numbered from 1 across `price_range`, and the last includes the upper bound. Prices
    below the range go to bin 0, and prices above it to an extra overflow bin.
    """
    low, high = price_range
    last_bin = -((low - high) // bin_width)
    price = col("productPrice")
    in_range_bin = least(floor((floor(price) - low) / bin_width) + 1, lit(last_bin))
    price_bin = (
        when(price < low, 0)
        .when(price > high, last_bin + 1)
        .otherwise(in_range_bin)
        .cast("int")
    )
    bin_counts = (
        sales.filter(price.isNotNull() & ~isnan(price))
        .groupBy("currency", "productCategory", price_bin.alias("price_bin"))
        .agg(count("*").alias("transactions"))
    )
    window = Window.partitionBy("currency", "productCategory")
    return bin_counts.withColumn(
        "cumulative_share",
        F.sum("transactions").over(window.orderBy("price_bin"))
        / F.sum("transactions").over(window),
    )


def abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue per currency and assign ABC classes by cumulative revenue share.

    A product is in class "A" if higher-ranked products account for less than `a_percent` of revenue,
    in "B" if less than `b_percent`, and otherwise in "C".
    """
    totals = (
        sales.filter(has_revenue())
        .dropna(subset=_PRODUCT_CURRENCY_KEYS)
        .groupBy("currency", "productId")
        .agg(F.sum(revenue_cents()).alias("cents"), lit(1).alias("products"))
        .filter(col("cents") > 0)
    )
    order = [desc("cents"), "productId"]
    ranked = with_prefix_sums(
        assign_range_blocks(totals, "currency", *order),
        ["currency"],
        order,
        ["cents", "products"],
    )
    prefix_sum = col("cents_before")
    total = col("cents_total")
    abc_class = (
        when(prefix_sum * 100 < total * a_percent, "A")
        .when(prefix_sum * 100 < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "currency",
        "productId",
        to_amount("cents").alias("total_revenue"),
        (col("products_before") + 1).alias("revenue_rank"),
        ((prefix_sum + col("cents")).cast("double") / total.cast("double")).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def price_outliers(
    documents: DataFrame, min_sales: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Return documents priced more than `iqr_multiplier` interquartile ranges outside their product's quartiles.

    Quartiles are computed per product and currency. Groups with fewer than `min_sales` valid prices are skipped.
    """
    prices = _filter_valid_prices(documents)
    quartiles = (
        compute_distribution(prices, _PRODUCT_CURRENCY_KEYS, "cents")
        .filter(col("weight_total") >= min_sales)
        .groupBy(*_PRODUCT_CURRENCY_KEYS)
        .agg(
            quantile("cents", Fraction(1, 4)).alias("lower"),
            quantile("cents", Fraction(3, 4)).alias("upper"),
        )
    )
    q1, q3 = col("lower"), col("upper")
    margin = (q3 - q1) * iqr_multiplier
    return (
        look_up(prices, quartiles, _PRODUCT_CURRENCY_KEYS, "inner")
        .filter(~col("cents").between(q1 - margin, q3 + margin))
        .select(
            "_id",
            *_PRODUCT_CURRENCY_KEYS,
            to_amount("cents").alias("price"),
            to_amount(q1).alias("lower_quartile"),
            to_amount(q3).alias("upper_quartile"),
        )
    )


def usual_prices(sales: DataFrame) -> DataFrame:
    """Return the exact median price per product and currency as `usual_cents` (the lower median for even counts)."""
    distribution = compute_distribution(
        _filter_valid_prices(sales), _PRODUCT_CURRENCY_KEYS, "cents"
    )
    return distribution.groupBy(*_PRODUCT_CURRENCY_KEYS).agg(
        quantile("cents", Fraction(1, 2)).alias("usual_cents")
    )


def check_prices(
    sales: DataFrame, median_prices: DataFrame, factor: int = 2
) -> DataFrame:
    """Append `price`, `usual_price` and `verdict` to batch or streaming sales, given the output of `usual_prices`.

    `verdict` is "no_price", "no_history", "low" or "high" (off from the median by more than `factor` times), or "usual".
    """
    cents = col("cents")
    median_cents = col("usual_cents")
    price_status = (
        when(cents.isNull(), "no_price")
        .when(median_cents.isNull(), "no_history")
        .when(cents * factor < median_cents, "low")
        .when(cents > median_cents * factor, "high")
        .otherwise("usual")
    )
    return (
        look_up(
            sales.withColumn("cents", positive_price_cents()),
            median_prices,
            _PRODUCT_CURRENCY_KEYS,
        )
        .withColumns(
            {
                "price": to_amount(cents),
                "usual_price": to_amount(median_cents),
                "verdict": price_status,
            }
        )
        .drop("cents", "usual_cents")
    )


def _filter_valid_prices(sales: DataFrame) -> DataFrame:
    price = col("productPrice")
    valid_sales = sales.filter((price > 0) & (price <= MAX_PRICE)).dropna(
        subset=_PRODUCT_CURRENCY_KEYS
    )
    return valid_sales.withColumn("cents", price_cents())
