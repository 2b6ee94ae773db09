"""Revenue reports over stored sales.

Currencies are never converted, so every total is per currency. Sales are not deduplicated,
strings are compared exactly, and nulls form their own group unless a report says it skips them.
Each report pre-aggregates before shuffling, and its windows run over totals rather than individual sales.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    grouping_id,
    lag,
    last_day,
    lit,
    rank,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tillstream.functions.money import (
    TOTAL_COLUMNS,
    has_revenue,
    merged_totals,
    reported_totals,
    revenue_cents,
    sales_totals,
    to_amount,
)
from tillstream.functions.times import (
    GRAINS,
    first_day,
    timestamp_literal,
    period_start,
    utc_date,
)
from tillstream.operators.ordered import top_k_per_group
from tillstream.shop import PAYMENT_METHODS
from tillstream.sources.workspace import materialize

DIMENSIONS = (
    "productCategory",
    "productBrand",
    "productId",
    "customerId",
    "paymentMethod",
)
CUBE_DIMENSIONS = ("productCategory", "productBrand", "paymentMethod")

_MIN_EFFECT_SIZE = 1e-6


def filter_sales(
    sales: DataFrame,
    start: date | datetime | None = None,
    end: date | datetime | None = None,
    **allowed_values: str | Sequence[str],
) -> DataFrame:
    """Filter sales to the interval [`start`, `end`) and to the allowed values of each named column."""
    if start is not None:
        sales = sales.filter(col("transactionDate") >= timestamp_literal(start))
    if end is not None:
        sales = sales.filter(col("transactionDate") < timestamp_literal(end))
    for column, values in allowed_values.items():
        sales = sales.filter(
            col(column).isin([values] if isinstance(values, str) else list(values))
        )
    return sales


def with_sale_month(sales: DataFrame) -> DataFrame:
    """Append `sale_month`, the first day of the sale's UTC month."""
    return sales.withColumn(
        "sale_month", first_day(utc_date("transactionDate"), "month")
    )


def summarize_sales(sales: DataFrame) -> DataFrame:
    """Return transactions, distinct customers, units, and total and mean revenue per currency."""
    priced_count = count_if(has_revenue()).alias("priced")
    customer_totals = sales.groupBy("currency", "customerId").agg(
        *sales_totals(), priced_count
    )
    totals = customer_totals.groupBy("currency").agg(
        *merged_totals(),
        count("customerId").alias("customers"),
        F.sum("priced").alias("priced"),
    )
    total_revenue = to_amount("revenue_cents")
    return totals.select(
        "currency",
        "transactions",
        "customers",
        "units",
        total_revenue.alias("total_revenue"),
        try_divide(total_revenue, "priced").alias("mean_revenue"),
    )


def revenue_by(sales: DataFrame, *columns: str) -> DataFrame:
    """Aggregate transactions, units and revenue by currency and `columns`."""
    return (
        sales.groupBy("currency", *columns)
        .agg(*sales_totals())
        .select("currency", *columns, *reported_totals())
    )


def revenue_by_each_dimension(
    sales: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Aggregate transactions, units and revenue by currency and each dimension separately, in one scan."""
    return _dimension_totals(sales, dimensions).select(
        "dimension", "currency", "dimension_value", *reported_totals()
    )


def top_by_revenue(
    sales: DataFrame, dimensions: Sequence[str] = DIMENSIONS, k: int = 10
) -> DataFrame:
    """Return the top `k` non-null values by revenue per dimension and currency, breaking ties by name."""
    totals = _dimension_totals(sales.filter(has_revenue()), dimensions).filter(
        col("dimension_value").isNotNull()
    )
    top_k = top_k_per_group(
        totals,
        ["dimension", "currency"],
        [desc("revenue_cents"), "dimension_value"],
        k,
        "revenue_rank",
    )
    return top_k.select(
        "dimension",
        "currency",
        "revenue_rank",
        "dimension_value",
        to_amount("revenue_cents").alias("total_revenue"),
    )


def revenue_by_period(sales: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Aggregate transactions, units and revenue by currency and UTC period, rolling up from hourly totals."""
    hourly = sales.groupBy(
        "currency", period_start("transactionDate", "hour").alias("hour")
    ).agg(*sales_totals())
    periods = hourly.unpivot(
        ["currency", *TOTAL_COLUMNS],
        [period_start("hour", grain).alias(grain) for grain in grains],
        "grain",
        "period_start",
    )
    keys = ["grain", "currency", "period_start"]
    return (
        periods.groupBy(*keys).agg(*merged_totals()).select(*keys, *reported_totals())
    )


def cube(sales: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS) -> DataFrame:
    """Compute totals per currency for every subset of the dimensions.

    `rolled_up` is a bitmask of the aggregated dimensions, with the first dimension as the most
    significant bit. It distinguishes a subtotal from a group whose value is actually null.
    """
    base_totals = sales.groupBy("currency", *dimensions).agg(*sales_totals())
    grouping_sets = [
        ["currency", *[name for bit, name in enumerate(dimensions) if mask >> bit & 1]]
        for mask in range(2 ** len(dimensions))
    ]
    subtotals = base_totals.groupingSets(grouping_sets, "currency", *dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"), *merged_totals()
    )
    return subtotals.select("currency", "rolled_up", *dimensions, *reported_totals())


def payment_mix(
    sales: DataFrame, methods: Sequence[str] = PAYMENT_METHODS
) -> DataFrame:
    """Return monthly revenue per currency, pivoted by payment method. Sales without a date are skipped."""
    method = col("paymentMethod")
    dated_sales = with_sale_month(
        sales.filter(has_revenue() & col("transactionDate").isNotNull())
    )
    method_totals = dated_sales.groupBy(
        "currency",
        "sale_month",
        when(method.isin(*methods), method).otherwise("other_methods").alias("method"),
    ).agg(F.sum(revenue_cents()).alias("cents"))
    return method_totals.groupBy("currency", "sale_month").agg(
        *[
            to_amount(
                F.sum(when(col("method") == name, col("cents")).otherwise(0))
            ).alias(name)
            for name in (*methods, "other_methods")
        ],
        to_amount(F.sum("cents")).alias("total_revenue"),
    )


def daily_trend(sales: DataFrame) -> DataFrame:
    """Return daily revenue per non-null currency, with a running total and a 7-day moving average.

    The date spine covers every day of each month that has sales, so an outlier date adds one
    month rather than potentially decades of empty days.
    """
    daily = materialize(
        sales.filter(has_revenue())
        .dropna(subset=["currency", "transactionDate"])
        .groupBy("currency", utc_date("transactionDate").alias("sale_day"))
        .agg(F.sum(revenue_cents()).alias("cents"))
    )
    months = daily.agg(collect_set(first_day(col("sale_day"), "month"))).scalar()
    date_spine = (
        daily.select("currency")
        .distinct()
        .withColumn("months", months)
        .select("currency", explode("months").alias("month"))
        .select(
            "currency",
            explode(sequence(unix_date("month"), unix_date(last_day("month")))).alias(
                "day"
            ),
        )
        .withColumn("sale_day", date_from_unix_date("day"))
    )
    cents = zeroifnull("cents")
    day_window = Window.partitionBy("currency").orderBy("day")
    return date_spine.join(daily, ["currency", "sale_day"], "left").select(
        "currency",
        "sale_day",
        to_amount(cents).alias("day_revenue"),
        to_amount(F.sum(cents).over(day_window)).alias("running_revenue"),
        (to_amount(F.sum(cents).over(day_window.rangeBetween(-6, 0))) / 7).alias(
            "mean_7_days"
        ),
    )


def category_growth(sales: DataFrame) -> DataFrame:
    """Return each category's monthly revenue, rank within the month and month-over-month growth.

    Sales without a currency, category or date are skipped. Growth is null unless the previous
    calendar month had positive revenue.
    """
    monthly = (
        with_sale_month(
            sales.filter(has_revenue()).dropna(
                subset=["currency", "productCategory", "transactionDate"]
            )
        )
        .groupBy("currency", "productCategory", "sale_month")
        .agg(F.sum(revenue_cents()).alias("cents"))
    )
    month_window = Window.partitionBy("currency", "productCategory").orderBy(
        "sale_month"
    )
    is_consecutive = lag("sale_month").over(month_window) == add_months(
        "sale_month", -1
    )
    lagged_df = monthly.withColumn(
        "previous", when(is_consecutive, lag("cents").over(month_window))
    )
    cents = col("cents")
    prev_cents = col("previous")
    return lagged_df.select(
        "currency",
        "productCategory",
        "sale_month",
        to_amount(cents).alias("total_revenue"),
        to_amount(prev_cents).alias("previous_revenue"),
        when(
            prev_cents > 0,
            (cents - prev_cents).cast("double") / prev_cents.cast("double"),
        ).alias("growth"),
        rank()
        .over(Window.partitionBy("currency", "sale_month").orderBy(cents.desc()))
        .alias("month_rank"),
    )


def price_volume_effects(sales: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in purchase revenue into price and volume effects, per currency.

    For products sold in both months, `volume_effect` is the change in units at the previous month's mean price,
    and `price_effect` is the remaining change. `gained_revenue` and `lost_revenue` cover products sold only in
    the current or previous month, respectively. A month is included only if both months have purchases.
    """
    keys = ["currency", "sale_month"]
    purchases = with_sale_month(
        sales.filter(has_revenue() & (col("productQuantity") > 0))
    )
    monthly = (
        purchases.dropna(subset=[*keys, "productId"])
        .groupBy(*keys, "productId")
        .agg(*sales_totals())
    )
    # Emit each month's totals twice, for that month and as the next month's baseline, to avoid a self-join.
    totals = struct("units", col("revenue_cents").alias("cents"))
    month_pairs = (
        monthly.withColumn("ahead", explode(lit([0, 1])))
        .groupBy(
            "currency",
            add_months("sale_month", "ahead").alias("sale_month"),
            "productId",
        )
        .agg(
            *[
                F.max(when(col("ahead") == offset, totals)).alias(name)
                for offset, name in enumerate(["new", "old"])
            ]
        )
    )
    cents = col("new.cents")
    prev_cents = col("old.cents")
    prev_units = col("old.units")
    # Sum whole cents exactly; only each product's fractional cent is summed as a double.
    scaled_volume = (col("new.units") - prev_units) * prev_cents
    remainder = scaled_volume % prev_units
    volume_cents = (scaled_volume - remainder) / prev_units
    volume_fraction = remainder.cast("double") / prev_units

    def sum_effect(whole_cents: Column, fractional_cents: Column) -> Column:
        amount = (F.sum(whole_cents).cast("double") + F.sum(fractional_cents)) / 100
        return when(F.abs(amount) >= _MIN_EFFECT_SIZE, amount).otherwise(0.0)

    return (
        month_pairs.groupBy(*keys)
        .agg(
            to_amount(F.sum(prev_cents)).alias("previous_revenue"),
            sum_effect(cents - prev_cents - volume_cents, -volume_fraction).alias(
                "price_effect"
            ),
            sum_effect(volume_cents, volume_fraction).alias("volume_effect"),
            to_amount(F.sum(when(prev_cents.isNull(), cents).otherwise(0))).alias(
                "gained_revenue"
            ),
            to_amount(F.sum(when(cents.isNull(), prev_cents).otherwise(0))).alias(
                "lost_revenue"
            ),
            to_amount(F.sum(cents)).alias("total_revenue"),
        )
        .dropna(subset=["previous_revenue", "total_revenue"])
    )


def _dimension_totals(sales: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    # Compute revenue once per sale, before the unpivot repeats the row for each dimension.
    sale_metrics = sales.select(
        "currency",
        *dimensions,
        lit(1).alias("transactions"),
        col("productQuantity").alias("units"),
        revenue_cents().alias("revenue_cents"),
    )
    return (
        sale_metrics.unpivot(
            ["currency", *TOTAL_COLUMNS],
            list(dimensions),
            "dimension",
            "dimension_value",
        )
        .groupBy("dimension", "currency", "dimension_value")
        .agg(*merged_totals())
    )
