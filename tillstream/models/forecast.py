"""Daily revenue forecasting using a linear trend with weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    map_from_entries,
    regr_slope,
    sequence,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from tillstream.functions.money import has_revenue, revenue_cents, to_amount
from tillstream.functions.times import utc_date
from tillstream.operators.reports import filter_sales
from tillstream.sources.workspace import materialize

_SERIES_KEYS = ["currency", "productCategory"]
_ZERO_TOLERANCE = 1e-6


def forecast_revenue(
    sales: DataFrame, start_date: date, history_weeks: int = 26, horizon_days: int = 14
) -> DataFrame:
    """Forecast daily revenue per non-null currency and category for `horizon_days` from `start_date`.

    Each series is fitted by least squares to the weeks before `start_date`, with missing days filled
    with 0. Over whole weeks the fit has a closed form: a line through each weekday's mean, with one
    slope shared by all weekdays. `fit_error` is the in-sample root mean squared error (RMSE).
    """
    if history_weeks < 2 or horizon_days < 1:
        raise ValueError(
            "a forecast needs at least two weeks of history and one day of horizon"
        )
    history_days = 7 * history_weeks
    history_start = start_date - timedelta(days=history_days)
    day = col("day")
    series = (
        _aggregate_daily_revenue(sales, history_start, start_date)
        .withColumn("day", datediff("sale_day", lit(history_start)))
        .groupBy(*_SERIES_KEYS)
        # The collected map is bounded: at most one entry per day of history.
        .agg(map_from_entries(collect_list(struct("day", "revenue"))).alias("by_day"))
        .withColumn(
            "day", explode(sequence(lit(0), lit(history_days + horizon_days - 1)))
        )
        .select(
            *_SERIES_KEYS,
            "day",
            when(day < history_days, zeroifnull(col("by_day")[day])).alias("revenue"),
        )
    )
    series_window = Window.partitionBy(*_SERIES_KEYS)
    centred_week = floor(day / 7) - (history_weeks - 1) / 2
    slope = regr_slope("revenue", centred_week).over(series_window)
    weekday_mean = avg("revenue").over(Window.partitionBy(*_SERIES_KEYS, day % 7))
    return (
        series.withColumn("fitted", weekday_mean + slope * centred_week)
        .withColumn(
            "error",
            sqrt(avg((col("revenue") - col("fitted")) ** 2).over(series_window)),
        )
        .filter(day >= history_days)
        .select(
            *_SERIES_KEYS,
            date_add(lit(history_start), day).alias("forecast_day"),
            _zero_if_negligible(col("fitted")).alias("forecast"),
            _zero_if_negligible(col("error")).alias("fit_error"),
        )
    )


def backtest(
    sales: DataFrame, end_date: date, history_weeks: int = 24, horizon_days: int = 14
) -> DataFrame:
    """Evaluate each series' forecast against actual revenue for the last `horizon_days` before `end_date`.

    `forecast_error` is the daily mean absolute error (MAE). `naive_error` is the MAE of a seasonal naive
    baseline that repeats the last week before the forecast. A useful forecast must beat this baseline.
    """
    start_date = end_date - timedelta(days=horizon_days)
    baseline_start = start_date - timedelta(days=7)
    daily = materialize(_aggregate_daily_revenue(sales, baseline_start, end_date))
    same_weekday = date_add(
        lit(baseline_start), datediff("forecast_day", lit(start_date)) % 7
    )
    actual = col("actual")
    return (
        forecast_revenue(sales, start_date, history_weeks, horizon_days)
        .withColumn("same_weekday", same_weekday)
        .join(
            daily.toDF(*_SERIES_KEYS, "forecast_day", "actual"),
            [*_SERIES_KEYS, "forecast_day"],
            "left",
        )
        .join(
            daily.toDF(*_SERIES_KEYS, "same_weekday", "naive"),
            [*_SERIES_KEYS, "same_weekday"],
            "left",
        )
        .fillna(0, ["actual", "naive"])
        .groupBy(*_SERIES_KEYS)
        .agg(
            F.sum(actual).alias("actual_revenue"),
            F.sum("forecast").alias("forecast_revenue"),
            avg(F.abs(col("forecast") - actual)).alias("forecast_error"),
            avg(F.abs(col("naive") - actual)).alias("naive_error"),
        )
    )


def _aggregate_daily_revenue(
    sales: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    return (
        filter_sales(
            sales.filter(has_revenue()).dropna(subset=_SERIES_KEYS),
            start_date,
            end_date,
        )
        .groupBy(*_SERIES_KEYS, utc_date("transactionDate").alias("sale_day"))
        .agg(to_amount(F.sum(revenue_cents())).alias("revenue"))
    )


def _zero_if_negligible(value: Column) -> Column:
    return when(F.abs(value) < _ZERO_TOLERANCE, 0.0).otherwise(value)
