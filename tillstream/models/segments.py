"""Customer segmentation by recency, frequency and volume."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    when,
    zeroifnull,
)

from tillstream.functions.times import utc_date
from tillstream.models.clustering import fit_kmeans
from tillstream.models.saving import SingleRowPersistenceMixin
from tillstream.sources.workspace import materialize

FEATURES = ("idle_days", "transactions", "units")


def compute_customer_activity(sales: DataFrame, as_of: date) -> DataFrame:
    """Aggregate dated sales per customer into days inactive at `as_of`, transaction count and units bought."""
    return (
        sales.dropna(subset=["customerId", "transactionDate"])
        .groupBy("customerId")
        .agg(
            greatest(
                datediff(lit(as_of), utc_date(F.max("transactionDate"))), lit(0)
            ).alias("idle_days"),
            count("*").alias("transactions"),
            F.sum(greatest("productQuantity", lit(0))).alias("units"),
        )
    )


@dataclass(frozen=True)
class SegmentModel(SingleRowPersistenceMixin):
    """K-means `centres` over log(1 + feature), standardized by `means` and `scales`.

    Segments are numbered from most to least recently active.
    """

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, activity: DataFrame, num_segments: int = 5, seed: int = 42
    ) -> "SegmentModel":
        """Fit on the output of `compute_customer_activity`.

        Customers with identical features are aggregated into one weighted point.
        """
        points = materialize(
            activity.groupBy(*FEATURES).agg(count("*").alias("weight"))
        )
        weight = col("weight")

        def weighted_mean(value: Column) -> Column:
            return zeroifnull(F.sum(value * weight) / F.sum(weight))

        def inverse_stddev(value: Column) -> Column:
            return when(
                F.min(value) < F.max(value),
                (weighted_mean(value * value) - weighted_mean(value) ** 2) ** -0.5,
            ).otherwise(0.0)

        log_features = [log1p(name) for name in FEATURES]
        means, scales = points.agg(
            array(*map(weighted_mean, log_features)),
            array(*map(inverse_stddev, log_features)),
        ).first()
        vectors = points.withColumn(
            "features", array_to_vector(array(*_standardize_features(means, scales)))
        )
        model = fit_kmeans(
            vectors, FEATURES, num_segments, seed=seed, maxIter=60, tol=2e-3
        )
        if model is None:
            return cls(means, scales, [[0.0] * len(FEATURES)])
        return cls(
            means, scales, sorted(centre.tolist() for centre in model.clusterCenters())
        )

    def assign(self, activity: DataFrame) -> DataFrame:
        """Add `segment`, the index of the nearest cluster centre. Also works for customers unseen in training."""
        features = _standardize_features(self.means, self.scales)
        distances = array(
            *[
                sum(
                    (value - coord) * (value - coord)
                    for value, coord in zip(features, centre)
                )
                for centre in self.centres
            ]
        )
        return activity.withColumn(
            "segment", array_position(distances, array_min(distances)).cast("int") - 1
        )


def _standardize_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (log1p(name) - mean) * scale
        for name, mean, scale in zip(FEATURES, means, scales)
    ]
