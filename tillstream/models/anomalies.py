"""Per-customer anomaly scoring of sales, as a starting point for fraud detection.

Each sale is compared with leave-one-out customer statistics, so it does not bias its own baseline. These
are smoothed toward a global prior, which is the only baseline for new or unknown customers. Each of the
four score components is around 1 or less for a typical sale, and 0 when its input fields are null.
"""

import math
import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    pmod,
    signum,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillstream.functions.money import revenue
from tillstream.functions.times import DAY, time_bucket
from tillstream.operators.joins import look_up, with_group_aggregates
from tillstream.sources.workspace import materialize

SCORE_COMPONENTS = ("amount", "time", "product", "payment")

# Low-cardinality features describing customer behaviour.
_CATEGORICAL_FEATURES = ("day_part", "category", "paymentMethod")
_DAY_PARTS = 8
# Weight of the global prior, as an equivalent number of customer sales.
_PRIOR_WEIGHT = 5
# Pseudocount that gives a product with no other sales a nonzero probability.
_UNSEEN_PSEUDOCOUNT = 0.5
# Variance floor for log amounts, equivalent to a standard deviation of 0.1.
_MIN_VARIANCE = 0.01


def anomaly_scores(documents: DataFrame) -> DataFrame:
    """Return each document's component scores, their sum `anomaly_score`, and the top component `main_reason`.

    The amount score is a squared z-score per currency, computed on a log scale that preserves the
    price's sign. Zero, negative and very large prices therefore score high, while returns do not.
    NaN and infinite amounts are scored as the maximum float value. Time of day, product and payment
    method are scored by their surprisal, normalized by the entropy of the feature's distribution
    over all sales.
    """
    amount = col("productPrice") * F.abs(col("productQuantity").cast("long"))
    has_product = coalesce("productId", "productCategory").isNotNull()
    features = {
        "unit": coalesce("currency", lit("")),
        "is_finite": F.abs(amount) < math.inf,
        "log_amount": when(
            F.abs(amount) < math.inf, signum(amount) * log1p(F.abs(amount))
        ),
        "day_part": pmod(
            time_bucket("transactionDate", DAY / _DAY_PARTS), lit(_DAY_PARTS)
        ).cast("string"),
        "category": when(has_product, coalesce("productCategory", lit(""))),
        "product": when(has_product, coalesce("productId", lit(""))),
    }
    output_columns = [
        "_id",
        "transactionId",
        "customerId",
        "transactionDate",
        "currency",
        "revenue",
    ]
    sales = documents.withColumns({**features, "revenue": revenue()})
    sales = materialize(sales.select(*output_columns, "paymentMethod", *features))

    # Join the global statistics last to keep them out of the shuffle by customer.
    scored = _with_global_stats(_with_customer_stats(sales), sales)
    scored = _with_product_score(scored, sales).withColumn(
        "amount_score", _amount_score()
    )
    scores = [col(f"{component}_score") for component in SCORE_COMPONENTS]
    reasons = [
        struct(score.alias("score"), lit(component).alias("aspect"))
        for score, component in zip(scores, SCORE_COMPONENTS)
    ]
    main_reason = when(sum(scores) > 0, greatest(*reasons)["aspect"])
    return scored.select(
        *output_columns,
        *scores,
        sum(scores).alias("anomaly_score"),
        main_reason.alias("main_reason"),
    )


def _amount_aggregates() -> dict[str, Column]:
    amount = col("log_amount")
    return {
        "amounts": count(amount),
        "total": F.sum(amount),
        "squares": F.sum(amount * amount),
    }


def _with_customer_stats(sales: DataFrame) -> DataFrame:
    """Add per-customer feature value counts and amount aggregates to each sale."""
    customer_aggregates = {
        ("unit",): _amount_aggregates(),
        ("product",): {"bought": count("*")},
        **{
            (column,): {f"{column}_alike": count("*")}
            for column in _CATEGORICAL_FEATURES
        },
        (): {f"{column}_stated": count(column) for column in _CATEGORICAL_FEATURES},
    }
    return with_group_aggregates(
        sales, "customerId", customer_aggregates, spread_by="_id"
    )


def _with_global_stats(scored: DataFrame, sales: DataFrame) -> DataFrame:
    """Add each categorical feature's smoothed probability and score, and the global amount priors."""
    amount_aggregates = [
        aggregate.alias(name) for name, aggregate in _amount_aggregates().items()
    ]
    global_stats = materialize(
        sales.groupBy("unit", *_CATEGORICAL_FEATURES).agg(
            count("*").alias("sales"), *amount_aggregates
        )
    )
    distributions = _global_feature_distributions(global_stats)
    for column in _CATEGORICAL_FEATURES:
        probability = _smoothed_mean(
            col(f"{column}_alike") - 1, col(f"{column}_stated") - 1, col("share")
        )
        shares = distributions.filter(col("column") == column).select(
            col("value").alias(column), "share", "entropy"
        )
        score_columns = {
            f"{column}_chance": probability,
            f"{column}_score": _normalized_surprisal(probability, col("entropy")),
        }
        scored = (
            scored.join(shares, column, "left")
            .withColumns(score_columns)
            .drop("share", "entropy")
        )
    scored = scored.withColumnsRenamed(
        {"day_part_score": "time_score", "paymentMethod_score": "payment_score"}
    )
    priors = [
        try_divide(F.sum(name), F.sum("amounts")).alias(f"prior_{name}")
        for name in ("total", "squares")
    ]
    return look_up(scored, global_stats.groupBy("unit").agg(*priors), ["unit"])


def _global_feature_distributions(global_stats: DataFrame) -> DataFrame:
    """Return the global `share` of sales for each feature `column` and `value`, with the column's `entropy`."""
    counts = (
        global_stats.unpivot("sales", list(_CATEGORICAL_FEATURES), "column", "value")
        .dropna()
        .groupBy("column", "value")
        .agg(F.sum("sales").alias("sales"))
    )
    share = col("share")
    feature_window = Window.partitionBy("column")
    shares = counts.withColumn(
        "share", col("sales") / F.sum("sales").over(feature_window)
    )
    return materialize(
        shares.withColumn("entropy", F.sum(-share * log(share)).over(feature_window))
    )


def _with_product_score(scored: DataFrame, sales: DataFrame) -> DataFrame:
    """Add `product_score`, estimating the product's probability from the customer's other purchases.

    The estimate backs off to their category probability times the product's leave-one-out share of that category.
    """
    sale_count = col("sold")
    product_sales = sales.filter(col("product").isNotNull())
    products = materialize(
        product_sales.groupBy("category", "product").agg(count("*").alias("sold"))
    )
    entropy = products.agg(
        log(F.sum(sale_count)) - F.sum(sale_count * log(sale_count)) / F.sum(sale_count)
    ).first()[0]
    categories = products.groupBy("category").agg(
        F.sum(sale_count).alias("category_sold")
    )

    share = (sale_count - 1 + _UNSEEN_PSEUDOCOUNT) / (
        col("category_sold") - 1 + _UNSEEN_PSEUDOCOUNT
    )
    probability = _smoothed_mean(
        col("bought") - 1, col("category_stated") - 1, col("category_chance") * share
    )
    scored = look_up(
        scored.join(products, ["category", "product"], "left"), categories, ["category"]
    )
    return scored.withColumn(
        "product_score", _normalized_surprisal(probability, lit(entropy).cast("double"))
    )


def _amount_score() -> Column:
    current_amount = zeroifnull("log_amount")
    other_count = col("amounts") - col("is_finite").cast("int")
    mean = _smoothed_mean(
        col("total") - current_amount, other_count, zeroifnull("prior_total")
    )
    mean_square = _smoothed_mean(
        col("squares") - current_amount * current_amount,
        other_count,
        zeroifnull("prior_squares"),
    )
    amount = when(~col("is_finite"), math.log(sys.float_info.max)).otherwise(
        col("log_amount")
    )
    return zeroifnull(
        (amount - mean) ** 2 / greatest(mean_square - mean * mean, lit(_MIN_VARIANCE))
    )


def _normalized_surprisal(probability: Column, entropy: Column) -> Column:
    return greatest(try_divide(-log(probability), entropy), lit(0.0))


def _smoothed_mean(
    customer_sum: Column, customer_count: Column, prior_mean: Column
) -> Column:
    """Return the mean over the customer's other sales, if any, smoothed toward the global prior."""
    return (zeroifnull(customer_sum) + _PRIOR_WEIGHT * prior_mean) / (
        zeroifnull(customer_count) + _PRIOR_WEIGHT
    )
