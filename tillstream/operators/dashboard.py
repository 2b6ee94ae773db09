"""BI queries over stored sales: dashboards of saved questions, and ad hoc SQL."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    dayname,
    expr,
    inline,
    lit,
    lpad,
    pmod,
    struct,
    try_divide,
    when,
)

from tillstream.functions.money import merged_totals, revenue_cents, to_amount
from tillstream.functions.times import (
    HOUR,
    first_day,
    period_start,
    time_bucket,
    utc_date,
    format_wire_time,
)
from tillstream.operators.codec import with_revenue
from tillstream.operators.ordered import top_k_per_group
from tillstream.sources.workspace import materialize

MEASURES = ("transactions", "customers", "units", "total_revenue", "mean_revenue")


@dataclass(frozen=True)
class Question:
    """A dashboard card that aggregates `MEASURES` by currency and up to two breakdowns.

    `by` lists sale fields or UTC time dimensions: "hour", "day", "week", "month", "weekday"
    and "hour_of_day". `where` is a SQL predicate on the fields and `revenue`. `top` limits the result
    to that many groups per currency, ranked by `rank_by` descending. Counting distinct customers is
    far more expensive than the other measures, so it is opt-in through `count_customers`.
    """

    title: str
    by: Sequence[str] = ()
    where: str = "true"
    top: int | None = None
    rank_by: str = "total_revenue"
    count_customers: bool = False

    def __post_init__(self) -> None:
        if isinstance(self.by, str) or len(self.by) > 2:
            raise ValueError(
                f"{self.title}: `by` takes a list of at most two breakdowns"
            )
        if self.rank_by not in MEASURES or (
            self.rank_by == "customers" and not self.count_customers
        ):
            raise ValueError(f"{self.title}: cannot rank by {self.rank_by!r}")
        if self.top is not None and self.top < 1:
            raise ValueError(f"{self.title}: `top` must be at least 1")


SALES_OVERVIEW = (
    Question("Headline totals", count_customers=True),
    Question("Monthly sales and customers", by=["month"], count_customers=True),
    Question("Weekly revenue by category", by=["week", "productCategory"]),
    Question("Payment methods", by=["paymentMethod"]),
    Question("Busy times", by=["weekday", "hour_of_day"]),
    Question(
        "Top brands", by=["productBrand"], where="productBrand IS NOT NULL", top=10
    ),
    Question(
        "Top products by units",
        by=["productId"],
        where="productId IS NOT NULL",
        top=10,
        rank_by="units",
    ),
    Question(
        "Top customers", by=["customerId"], where="customerId IS NOT NULL", top=10
    ),
    Question(
        "Returns by category", by=["productCategory"], where="productQuantity < 0"
    ),
)


def questions_from_json(text: str) -> list[Question]:
    """Parse a dashboard from a JSON array of objects with the fields of `Question`."""
    return [Question(**card) for card in json.loads(text)]


def compute_dashboard(
    sales: DataFrame, questions: Sequence[Question] = SALES_OVERVIEW
) -> DataFrame:
    """Compute all dashboard cards in a single scan, returning one row per question, currency and group.

    `label` and `series` hold the first and second breakdown values as strings. `position` is the
    group's rank for questions with `top`, and null otherwise.
    """
    if not questions or len({question.title for question in questions}) < len(
        questions
    ):
        raise ValueError(
            "a dashboard needs at least one question, and each its own title"
        )
    group_keys = ["card", "currency", "label", "series"]
    card_keys = array(
        *[
            _build_group_key(card_index, question)
            for card_index, question in enumerate(questions)
        ]
    )
    totals = (
        with_revenue(sales)
        .withColumn("cents", revenue_cents())
        .select("currency", "productQuantity", "cents", inline(card_keys))
        .filter(col("included"))
        .groupBy(*group_keys, "customer")
        .agg(
            count("*").alias("transactions"),
            F.sum("productQuantity").alias("units"),
            F.sum("cents").alias("revenue_cents"),
            count("cents").alias("priced"),
        )
        .groupBy(*group_keys)
        .agg(
            *merged_totals(),
            F.sum("priced").alias("priced"),
            count("customer").alias("customers"),
        )
    )
    metrics = materialize(totals).withColumns(
        {
            "question": _lookup_by_card([question.title for question in questions]),
            "customers": when(
                _lookup_by_card([question.count_customers for question in questions]),
                col("customers"),
            ),
            "total_revenue": to_amount("revenue_cents"),
            "mean_revenue": try_divide(to_amount("revenue_cents"), "priced"),
        }
    )
    return _keep_top_groups(metrics, questions).select(
        "question", "currency", "label", "series", "position", *MEASURES
    )


def run_sales_query(
    sales: DataFrame, sql: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run Spark SQL against a `sales` temp view with the stored columns, `revenue` and exact `revenue_cents`.

    `parameters` are bound to named markers such as `:currency`, so values are never interpolated into the SQL.
    """
    with_revenue(sales).withColumn(
        "revenue_cents", revenue_cents()
    ).createOrReplaceTempView("sales")
    return sales.sparkSession.sql(sql, args=dict(parameters or {}))


def _build_group_key(card_index: int, question: Question) -> Column:
    """Build a struct with a sale's grouping key and filter result for one card."""
    null_string = lit(None).cast("string")
    label, series = [*map(_breakdown_column, question.by), null_string, null_string][:2]
    return struct(
        lit(card_index).alias("card"),
        expr(question.where).alias("included"),
        label.alias("label"),
        series.alias("series"),
        (col("customerId") if question.count_customers else null_string).alias(
            "customer"
        ),
    )


def _breakdown_column(name: str) -> Column:
    match name:
        case "hour":
            return format_wire_time(period_start("transactionDate", "hour"))
        case "day" | "week" | "month":
            return first_day(utc_date("transactionDate"), name).cast("string")
        case "weekday":
            return dayname(utc_date("transactionDate"))
        case "hour_of_day":
            return lpad(
                pmod(time_bucket("transactionDate", HOUR), lit(24)).cast("string"),
                2,
                "0",
            )
    return col(name).cast("string")


def _lookup_by_card(values: list) -> Column:
    """Look up a value in a per-question list by the row's card index."""
    return lit(values)[col("card")]


def _keep_top_groups(metrics: DataFrame, questions: Sequence[Question]) -> DataFrame:
    limits = [question.top or 0 for question in questions]
    limit = _lookup_by_card(limits)
    measure = array(*[col(question.rank_by).cast("double") for question in questions])[
        col("card")
    ]
    order_by = [measure.desc(), "label", "series"]
    ranked = top_k_per_group(
        metrics.filter(limit > 0),
        ["card", "currency"],
        order_by,
        max(*limits, 1),
        "position",
    )
    return ranked.filter(col("position") <= limit).unionByName(
        metrics.filter(limit == 0), allowMissingColumns=True
    )
