"""Models over a data directory's stored sales. Models with a `cutoff` are evaluated on the sales after it."""

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.functions.times import timestamp_literal
from tillstream.models import categories, repeat_purchase
from tillstream.models.anomalies import anomaly_scores
from tillstream.models.forecast import backtest, forecast_revenue
from tillstream.models.recommendations import Recommender
from tillstream.models.repeat_purchase import RepeatPurchaseModel
from tillstream.models.segments import SegmentModel, compute_customer_activity
from tillstream.operators.cleaning import split_duplicates
from tillstream.operators.reports import filter_sales
from tillstream.sources.dataset import stored_transactions
from tillstream.sources.workspace import OutputFolder, materialize

logger = logging.getLogger(__name__)

# Default as-of date for the store. The preceding month is the default holdout period.
AS_OF = date(2024, 7, 1)
CUTOFF = datetime(2024, 6, 1, tzinfo=UTC)


def customer_segments(
    spark: SparkSession, data_dir: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Fit and save a five-segment model, then assign each customer to a segment."""
    model_table = OutputFolder(spark, output).table("model")
    activity = materialize(
        compute_customer_activity(stored_transactions(spark, data_dir), as_of)
    )
    SegmentModel.fit(activity).save(model_table)
    return SegmentModel.load(model_table).assign(activity)


def revenue_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast two weeks of daily revenue per currency and category from the previous 26 weeks."""
    return forecast_revenue(stored_transactions(spark, data_dir), as_of)


def forecast_backtest(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backtest the revenue forecast over the last two weeks against a naive baseline."""
    return backtest(stored_transactions(spark, data_dir), as_of)


def category_prediction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Train on labelled sales before the cutoff and predict the category of all other sales."""
    out = OutputFolder(spark, output)
    sales = stored_transactions(spark, data_dir)
    is_training = (col("transactionDate") < timestamp_literal(cutoff)) & col(
        "productCategory"
    ).isNotNull()
    rules = out.table("model").replace(
        categories.learn_rules(sales.filter(is_training))
    )
    predictions = categories.predict_categories(
        sales.filter(~is_training.eqNullSafe(True)), rules
    )
    predictions = out.table("predictions").replace(
        predictions.select("_id", "productCategory", "predicted_category")
    )
    _save_metrics(out, categories.accuracy(predictions))
    return predictions


def repeat_purchase_prediction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Return each customer's repeat purchase probability and actual outcome for the 30 days after the cutoff."""
    out = OutputFolder(spark, output)
    sales = stored_transactions(spark, data_dir)
    model_table = out.table("model")
    RepeatPurchaseModel.fit(sales, cutoff).save(model_table)
    predictions = RepeatPurchaseModel.load(model_table).predict(
        repeat_purchase.build_purchase_histories(sales, cutoff), cutoff
    )
    columns = [
        "customerId",
        "purchases",
        "last_purchase",
        "bought_again",
        "probability",
    ]
    predictions = out.table("predictions").replace(predictions.select(*columns))
    _save_metrics(out, repeat_purchase.quality(predictions))
    return predictions


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Recommend five new products per customer using a model trained on all purchases before the cutoff."""
    out = OutputFolder(spark, output)
    sales = stored_transactions(spark, data_dir)
    recommender = Recommender.fit(filter_sales(sales, end=cutoff))
    recommendations = out.table("recommendations").replace(recommender.picks())
    _save_metrics(
        out, recommender.hit_rates(recommendations, filter_sales(sales, start=cutoff))
    )
    return recommendations


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each sale's amount, time, product and payment method are for its customer."""
    # Deduplicate to each sale's latest document first, since replays would make an anomalous sale look typical.
    latest_sales, _ = split_duplicates(stored_transactions(spark, data_dir))
    return anomaly_scores(latest_sales)


def _save_metrics(out: OutputFolder, metrics: DataFrame) -> None:
    """Save a model's evaluation metrics (only a few rows) alongside it and log them."""
    for row in out.table("quality").replace(metrics).collect():
        logger.info("held-out quality: %s", row.asDict())
