"""Customer value, retention, activity and brand loyalty."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    explode,
    first,
    lag,
    lead,
    least,
    lit,
    sequence,
    unix_micros,
    when,
)

from tillstream.functions.money import has_revenue, revenue_cents, to_amount
from tillstream.functions.times import first_day, utc_date
from tillstream.operators.graphs import propagate_shares
from tillstream.operators.joins import look_up
from tillstream.operators.ordered import (
    compute_distribution,
    quantile,
    with_previous_row,
)
from tillstream.sources.workspace import materialize


def rfm_scores(sales: DataFrame, num_bins: int = 5) -> DataFrame:
    """Score each customer's recency, frequency and monetary value from 1 to `num_bins`, per currency.

    With n customers, of whom w have a smaller value, the score is 1 + floor(num_bins * w / n). That
    equals 1 plus the number of exact quantiles below the value, which avoids ranking customers.
    """
    customers = materialize(
        sales.filter(has_revenue())
        .dropna(subset=["currency", "customerId", "transactionDate"])
        .groupBy("currency", "customerId")
        .agg(
            F.max("transactionDate").alias("last_sale"),
            count("*").alias("transactions"),
            F.sum(revenue_cents()).alias("cents"),
        )
    )
    measures = {
        "recency": unix_micros("last_sale"),
        "frequency": col("transactions"),
        "monetary": col("cents"),
    }
    unpivoted = customers.unpivot(
        "currency",
        [value.alias(name) for name, value in measures.items()],
        "measure",
        "value",
    )
    thresholds = compute_distribution(
        unpivoted, ["currency", "measure"], "value"
    ).groupBy("currency", "measure")
    thresholds = thresholds.agg(
        array(
            *[quantile("value", Fraction(i, num_bins)) for i in range(1, num_bins)]
        ).alias("cuts")
    )
    thresholds = thresholds.groupBy("currency").agg(
        *[
            F.max(when(col("measure") == name, col("cuts"))).alias(f"{name}_cuts")
            for name in measures
        ]
    )

    def compute_score(name: str) -> Column:
        exceeds_threshold = [
            (measures[name] > col(f"{name}_cuts")[i]).cast("int")
            for i in range(num_bins - 1)
        ]
        return sum(exceeds_threshold, lit(1))

    scores = [compute_score(name).alias(f"{name}_score") for name in measures]
    return look_up(customers, thresholds, ["currency"]).select(
        "currency",
        "customerId",
        "last_sale",
        "transactions",
        to_amount("cents").alias("total_revenue"),
        *scores,
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by the week of their first sale."""
    active_weeks = _get_active_periods(sales, "week")
    cohorts = active_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("customerId"))
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    cohort_window = Window.partitionBy("cohort_week").orderBy("weeks_since")
    return (
        cohorts.groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", first("active_customers").over(cohort_window))
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def active_customers(
    sales: DataFrame, lookback_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute exact daily active, rolling active and new customer counts for each day with sales.

    Each visit covers the days until that customer's next visit. A customer therefore counts only
    once per day, so visits can be summed without a distinct count for each lookback window.
    """
    max_lookback = max(lookback_days)
    customer_window = Window.partitionBy("customerId").orderBy("day")
    visits = (
        _get_active_periods(sales, "day")
        .select(
            "day",
            least(
                datediff(lead("day").over(customer_window), "day"), lit(max_lookback)
            ).alias("days_covered"),
            lag("day").over(customer_window).isNull().alias("is_first"),
        )
        .groupBy("day", "days_covered", "is_first")
        .agg(count("*").alias("customers"))
    )
    days_since_visit = col("age")
    count_conditions = {
        "active_1_day": days_since_visit == 0,
        **{f"active_{days}_days": days_since_visit < days for days in lookback_days},
        "new_customers": (days_since_visit == 0) & col("is_first"),
    }
    return (
        visits.withColumn("age", explode(sequence(lit(0), col("days_covered") - 1)))
        .groupBy(date_add("day", days_since_visit).alias("sale_day"))
        .agg(
            *[
                F.sum(when(condition, col("customers")).otherwise(0)).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        .filter(col("active_1_day") > 0)
    )


def brand_switching(documents: DataFrame, steps: int = 20) -> DataFrame:
    """Compute each brand's current purchase share, loyalty and projected share after `steps` more purchases.

    A customer's consecutive purchases are transitions in a Markov chain. Each step redistributes a brand's
    share in proportion to its outgoing transitions; a brand with none retains its share.
    """
    order_by = ["transactionDate", "_id"]
    purchases = (
        documents.filter(col("productQuantity") > 0)
        .select("customerId", *order_by, "productBrand")
        .dropna(subset=["customerId", "transactionDate", "productBrand"])
    )
    sequenced = with_previous_row(purchases, ["customerId"], order_by, ["productBrand"])
    # A customer's first purchase has no source, but still counts toward its brand's share.
    edges = materialize(
        sequenced.groupBy(
            col("previous.productBrand").alias("source"),
            col("productBrand").alias("target"),
        ).agg(count("*").alias("weight"))
    )
    total_purchases = edges.agg(F.sum("weight")).scalar()
    current_shares = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("purchases")
    )
    current_shares = current_shares.select(
        "node", (col("purchases") / total_purchases).alias("share")
    )
    transitions = edges.filter(col("source").isNotNull())
    same_brand_count = F.sum(
        when(col("source") == col("target"), col("weight")).otherwise(0)
    )
    loyalty = transitions.groupBy(col("source").alias("node")).agg(
        (same_brand_count / F.sum("weight")).alias("loyalty")
    )
    return (
        current_shares.withColumnRenamed("share", "current_share")
        .join(loyalty, "node", "left")
        .join(propagate_shares(current_shares, transitions, steps), "node")
        .withColumnsRenamed({"node": "productBrand", "share": "projected_share"})
    )


def _get_active_periods(sales: DataFrame, grain: str) -> DataFrame:
    """Return one row per customer and period with a sale, which bounds the size of per-customer window partitions."""
    valid_sales = sales.dropna(subset=["customerId", "transactionDate"])
    return valid_sales.select(
        "customerId", first_day(utc_date("transactionDate"), grain).alias(grain)
    ).distinct()
