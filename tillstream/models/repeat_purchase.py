"""Repeat purchase propensity model."""

import math
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    exp,
    log1p,
    try_divide,
    unix_micros,
    when,
)

from tillstream.functions.times import (
    DAY,
    timestamp_literal,
    micros,
    micros_between,
    time_bucket,
)
from tillstream.models.saving import SingleRowPersistenceMixin
from tillstream.operators.ordered import assign_range_blocks, with_prefix_sums
from tillstream.sources.workspace import materialize

HORIZON = timedelta(days=30)


def build_purchase_histories(
    sales: DataFrame, cutoff: datetime, horizon: timedelta = HORIZON
) -> DataFrame:
    """Aggregate each customer's purchases before `cutoff` and label whether they `bought_again` within `horizon`."""
    sale_time = col("transactionDate")
    pre_cutoff_time = when(sale_time < timestamp_literal(cutoff), sale_time)
    return (
        sales.filter((col("productQuantity") > 0) & col("customerId").isNotNull())
        .filter(sale_time < timestamp_literal(cutoff + horizon))
        .groupBy("customerId", time_bucket(pre_cutoff_time, DAY).alias("day"))
        .agg(
            count(pre_cutoff_time).alias("purchases"),
            F.min(pre_cutoff_time).alias("first"),
            F.max(pre_cutoff_time).alias("last"),
        )
        .groupBy("customerId")
        .agg(
            F.sum("purchases").alias("purchases"),
            count("day").alias("shopping_days"),
            F.min("first").alias("first_purchase"),
            F.max("last").alias("last_purchase"),
            bool_or(col("day").isNull()).alias("bought_again"),
        )
        .filter(col("purchases") > 0)
    )


@dataclass(frozen=True)
class RepeatPurchaseModel(SingleRowPersistenceMixin):
    """Logistic regression on customer recency, tenure and purchase frequency."""

    intercept: float
    weights: list[float]

    @classmethod
    def fit(
        cls, sales: DataFrame, cutoff: datetime, horizon: timedelta = HORIZON
    ) -> "RepeatPurchaseModel":
        """Fit only on sales before `cutoff`, using the last `horizon` for labels and earlier sales for features."""
        features = _build_features(cutoff - horizon)
        training_data = materialize(
            build_purchase_histories(sales, cutoff - horizon, horizon).select(
                array(*features).alias("features"),
                col("bought_again").cast("double").alias("label"),
            )
        )
        num_customers, num_positives = training_data.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if num_positives in (0, num_customers):
            # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
            return cls(
                math.log((num_positives + 1) / (num_customers - num_positives + 1)),
                [0.0] * len(features),
            )
        estimator = LogisticRegression(regParam=1e-3, maxIter=40, tol=1e-4)
        model = estimator.fit(
            training_data.withColumn("features", array_to_vector("features"))
        )
        return cls(model.intercept, model.coefficients.toArray().tolist())

    def predict(self, histories: DataFrame, cutoff: datetime) -> DataFrame:
        """Add a `probability` column to the output of `build_purchase_histories` for the same `cutoff`."""
        log_odds = (
            sum(
                feature * weight
                for feature, weight in zip(_build_features(cutoff), self.weights)
            )
            + self.intercept
        )
        return histories.withColumn("probability", 1 / (1 + exp(-log_odds)))


def quality(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC and mean squared error (Brier score) for the model and two baselines.

    "recency" ranks customers by their last purchase, and "constant" predicts the observed base rate.
    """
    label = col("bought_again").cast("int")
    scores = {
        "model": col("probability"),
        "recency": unix_micros("last_purchase").cast("double"),
        "constant": predictions.agg(avg(label)).scalar(),
    }
    counts_by_score = (
        predictions.withColumns(scores)
        .unpivot("bought_again", list(scores), "predictor", "score")
        .groupBy("predictor", "score")
        .agg(F.sum(label).alias("returned"), F.sum(1 - label).alias("left"))
    )
    ranked = with_prefix_sums(
        assign_range_blocks(counts_by_score, "predictor", "score"),
        ["predictor"],
        ["score"],
        ["left"],
    )
    score = col("score")
    positives = col("returned")
    negatives = col("left")
    concordant_pairs = F.sum(positives * (col("left_before") + negatives / 2))
    mse = F.sum(positives * (1 - score) ** 2 + negatives * score**2) / F.sum(
        positives + negatives
    )
    return ranked.groupBy("predictor").agg(
        F.sum(positives + negatives).alias("customers"),
        try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("area_under_roc"),
        when(col("predictor") != "recency", mse).alias("mean_squared_error"),
    )


def _build_features(cutoff: datetime) -> list[Column]:
    recency_days = micros_between("last_purchase", timestamp_literal(cutoff)) / micros(
        DAY
    )
    tenure_days = micros_between("first_purchase", timestamp_literal(cutoff)) / micros(
        DAY
    )
    visits = col("shopping_days")
    # Expected visits since the last purchase at the customer's historical rate. The active period
    # is padded by 30 days so that a single active day does not imply daily visits.
    missed_visits = recency_days * visits / (tenure_days - recency_days + 30)
    return [
        log1p(recency_days),
        log1p(tenure_days),
        log1p(visits),
        log1p(missed_visits),
    ]
