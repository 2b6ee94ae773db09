"""Distribution drift between each day's messages and the stored baseline.

Proportions are compared as integers over a common denominator, so identical distributions give exactly 0.
Only the values observed on a day are joined to the baseline, which is never replicated per day.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillstream.functions.times import utc_date
from tillstream.operators.codec import parse_fields
from tillstream.operators.joins import look_up
from tillstream.operators.ordered import assign_range_blocks, with_prefix_sums
from tillstream.sources.workspace import materialize

TEXT_FIELDS = (
    "productId",
    "productCategory",
    "productBrand",
    "currency",
    "paymentMethod",
)
NUMBER_FIELDS = ("productPrice", "productQuantity")

_DAILY_FIELD_KEYS = ["publish_day", "field_name"]


def value_drift(messages: DataFrame, documents: DataFrame) -> DataFrame:
    """Compute daily and stored missing-value rates and the distribution `distance` per publish day and field.

    Null, NaN and infinite values count as missing and are excluded from the distance. It ranges from 0 to 1:
    total variation for strings and Kolmogorov-Smirnov for numbers. It is null if either side has no values.
    """
    sales = parse_fields(messages, [*TEXT_FIELDS, *NUMBER_FIELDS], keep=["timestamp"])
    daily = _value_counts(
        sales.withColumn("publish_day", utc_date("timestamp")), "publish_day"
    )
    stored = _value_counts(documents).withColumnRenamed("rows", "stored_rows")
    totals = _compute_completeness(daily, _DAILY_FIELD_KEYS, "").join(
        _compute_completeness(stored, ["field_name"], "stored_"), "field_name", "left"
    )
    totals = materialize(totals)

    text_counts = daily.join(stored.drop("number"), ["field_name", "text"]).join(
        totals, _DAILY_FIELD_KEYS
    )
    scaled_overlap = least(*_cross_multiply_counts(col("rows"), col("stored_rows")))
    overlaps = text_counts.groupBy(*_DAILY_FIELD_KEYS).agg(
        F.sum(scaled_overlap).alias("overlap")
    )
    denominator, _ = _cross_multiply_counts(col("present"), col("stored_present"))
    scaled_distance = when(
        col("field_name").isin(*TEXT_FIELDS), denominator - zeroifnull("overlap")
    ).otherwise(col("gap"))
    return (
        totals.join(overlaps, _DAILY_FIELD_KEYS, "left")
        .join(_compute_max_cdf_gaps(daily, stored, totals), _DAILY_FIELD_KEYS, "left")
        .withColumn(
            "distance",
            try_divide(scaled_distance.cast("double"), denominator.cast("double")),
        )
        .select(*_DAILY_FIELD_KEYS, "missing_share", "stored_missing_share", "distance")
    )


def _value_counts(sales: DataFrame, *group_keys: str) -> DataFrame:
    """Count `rows` per field and value. The value is in `text` or `number`; both are null if it is missing."""

    def to_value_struct(name: str) -> Column:
        text = (col(name) if name in TEXT_FIELDS else lit(None)).cast("string")
        number = (col(name) if name in NUMBER_FIELDS else lit(None)).cast("double")
        finite_number = when(F.abs(number) < float("inf"), number)
        return struct(
            lit(name).alias("field_name"),
            text.alias("text"),
            finite_number.alias("number"),
        )

    unpivoted = sales.select(
        *group_keys, inline(array(*map(to_value_struct, TEXT_FIELDS + NUMBER_FIELDS)))
    )
    return materialize(
        unpivoted.groupBy(*unpivoted.columns).agg(count("*").alias("rows"))
    )


def _compute_completeness(
    value_counts: DataFrame, group_keys: list[str], prefix: str
) -> DataFrame:
    row_count = col(f"{prefix}rows")
    missing_count = F.sum(
        when(col("text").isNull() & col("number").isNull(), row_count).otherwise(0)
    )
    return value_counts.groupBy(*group_keys).agg(
        (F.sum(row_count) - missing_count).alias(f"{prefix}present"),
        (missing_count / F.sum(row_count)).alias(f"{prefix}missing_share"),
    )


def _cross_multiply_counts(
    daily_count: Column, stored_count: Column
) -> tuple[Column, Column]:
    """Multiply each count by the other side's sample size, putting both proportions over a common denominator."""
    return daily_count.cast("decimal(18,0)") * col("stored_present"), stored_count.cast(
        "decimal(18,0)"
    ) * col("present")


def _compute_max_cdf_gaps(
    daily: DataFrame, stored: DataFrame, totals: DataFrame
) -> DataFrame:
    """Compute the maximum scaled `gap` between the two CDFs, which occurs at or just below one of the day's values."""
    value_keys = ["field_name", "number"]
    daily = daily.filter(col("number").isNotNull())
    cdf_points = (
        stored.select(*value_keys, "stored_rows")
        .dropna()
        .union(daily.select(*value_keys, lit(0)))
    )
    cdf_points = assign_range_blocks(
        cdf_points.groupBy(*value_keys).agg(F.sum("stored_rows").alias("stored_rows")),
        *value_keys,
    )
    stored_cumulative = with_prefix_sums(
        cdf_points, ["field_name"], ["number"], ["stored_rows"]
    )
    daily_cumulative = with_prefix_sums(
        assign_range_blocks(daily, *_DAILY_FIELD_KEYS, "number"),
        _DAILY_FIELD_KEYS,
        ["number"],
        ["rows"],
    )

    daily_before = col("rows_before")
    stored_before = col("stored_rows_before")
    cdf_pairs = [
        _cross_multiply_counts(daily_before, stored_before),
        _cross_multiply_counts(
            daily_before + col("rows"), stored_before + col("stored_rows")
        ),
    ]
    max_gap = F.max(
        greatest(
            *[F.abs(daily_cdf - stored_cdf) for daily_cdf, stored_cdf in cdf_pairs]
        )
    )
    return (
        look_up(daily_cumulative, stored_cumulative, value_keys)
        .join(totals, _DAILY_FIELD_KEYS)
        .groupBy(*_DAILY_FIELD_KEYS)
        .agg(max_gap.alias("gap"))
    )
