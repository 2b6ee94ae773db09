"""Test block-wise window operations against plain Python loops, using a skewed group that spans many blocks."""

import math
import random
from fractions import Fraction
from itertools import accumulate, groupby, repeat
from operator import itemgetter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit
from pyspark.sql.types import LongType, StringType

from tests.support import create_df, collect_sorted_tuples
from tillstream.operators import ordered
from tillstream.schema import build_struct_type

pytestmark = pytest.mark.usefixtures("like_big_data")

SCHEMA = build_struct_type(
    group=StringType(), place=LongType(), amount=LongType(), mark=LongType()
)
BLOCKING_STRATEGIES = {
    "range": lambda df: ordered.assign_range_blocks(df, "group", "place"),
    "counter": lambda df: ordered.assign_counter_blocks(df, "place"),
}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    return [
        {
            "group": rng.choices(["hot", "a", "b", ""], [80, 15, 4, 1])[0],
            "place": position,
            "amount": rng.randrange(-5, 20),
            "mark": rng.choice([None, None, rng.randrange(60)]),
        }
        for position in rng.sample(range(-(2**21), 2**21), 400)
    ]


def group_sorted_rows(rows):
    sorted_rows = sorted(rows, key=itemgetter("group", "place"))
    return [list(group) for _, group in groupby(sorted_rows, itemgetter("group"))]


@pytest.mark.parametrize("blocking", BLOCKING_STRATEGIES)
def test_skewed_group_is_split_into_blocks(spark, rows, blocking):
    block_sizes_df = (
        BLOCKING_STRATEGIES[blocking](create_df(spark, rows, SCHEMA))
        .groupBy("group", ordered.BLOCK_COLUMN)
        .count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] <= len(rows) / 6


@pytest.mark.parametrize("blocking", BLOCKING_STRATEGIES)
def test_prefix_sums(spark, rows, blocking):
    result_df = ordered.with_prefix_sums(
        BLOCKING_STRATEGIES[blocking](create_df(spark, rows, SCHEMA)),
        ["group"],
        ["place"],
        ["amount"],
    )
    expected = [
        (
            row["place"],
            sum(other["amount"] for other in group[:index]),
            sum(other["amount"] for other in group),
        )
        for group in group_sorted_rows(rows)
        for index, row in enumerate(group)
    ]
    assert collect_sorted_tuples(
        result_df, "place", "amount_before", "amount_total"
    ) == sorted(expected)


@pytest.mark.parametrize("blocking", BLOCKING_STRATEGIES)
def test_preceding_max(spark, rows, blocking):
    blocked_df = BLOCKING_STRATEGIES[blocking](create_df(spark, rows, SCHEMA))
    result_df = ordered.with_preceding_max(
        blocked_df, ["group"], ["place"], col("mark"), "high"
    )
    expected = [
        (
            row["place"],
            max(
                (other["mark"] for other in group[:index] if other["mark"] is not None),
                default=None,
            ),
        )
        for group in group_sorted_rows(rows)
        for index, row in enumerate(group)
    ]
    assert collect_sorted_tuples(result_df, "place", "high") == sorted(expected)


@pytest.mark.parametrize("threshold", [-5, 19])
def test_previous_row_matching_predicate(spark, rows, threshold):
    predicate = col("amount") >= threshold
    result_df = ordered.with_previous_row(
        create_df(spark, rows, SCHEMA), ["group"], ["place"], among=predicate
    )
    expected = [
        (
            row["place"],
            max(
                (
                    other["place"]
                    for other in group[:index]
                    if other["amount"] >= threshold
                ),
                default=None,
            ),
        )
        for group in group_sorted_rows(rows)
        for index, row in enumerate(group)
    ]
    assert collect_sorted_tuples(
        result_df, "place", col("previous.place").alias("previous")
    ) == sorted(expected)


def test_previous_row_propagates_across_all_blocks(spark):
    df = spark.range(400).withColumn("group", lit("hot"))
    result_df = ordered.with_previous_row(df, ["group"], ["id"], among=col("id") == 0)
    assert collect_sorted_tuples(result_df.groupBy("previous.id").count()) == [
        (None, 1),
        (0, 399),
    ]


@pytest.mark.parametrize("busy_groups", [[], ["hot"], ["", "b", "hot"]])
def test_previous_row_and_prefix_sums_when_only_skewed_groups_are_split(
    spark, rows, busy_groups
):
    is_skewed = col("group").isin(busy_groups)
    blocked_df = ordered.with_previous_row(
        create_df(spark, rows, SCHEMA), ["group"], ["place"], busy=is_skewed
    )
    block_counts = dict(
        collect_sorted_tuples(
            blocked_df.groupBy("group").agg(count_distinct(ordered.BLOCK_COLUMN))
        )
    )
    assert block_counts["a"] == 0 and (block_counts["hot"] > 1) == (
        "hot" in busy_groups
    )
    result_df = ordered.with_prefix_sums(blocked_df, ["group"], ["place"], ["amount"])
    expected = []
    for group in group_sorted_rows(rows):
        positions = [row["place"] for row in group]
        amounts = [row["amount"] for row in group]
        expected += zip(
            positions,
            [None, *positions],
            accumulate(amounts, initial=0),
            repeat(sum(amounts)),
        )
    previous = col("previous.place").alias("previous")
    assert collect_sorted_tuples(
        result_df, "place", previous, "amount_before", "amount_total"
    ) == sorted(expected)


def test_quantiles_are_exact_and_skip_nulls(spark, rows):
    probabilities = [
        Fraction(1, 100),
        Fraction(1, 4),
        Fraction(1, 2),
        Fraction(95, 100),
        Fraction(1),
    ]
    distribution_df = ordered.compute_distribution(
        create_df(spark, rows, SCHEMA), ["group"], "mark"
    )
    result_df = distribution_df.groupBy("group").agg(
        *[ordered.quantile("mark", p).alias(str(p)) for p in probabilities]
    )
    expected = []
    for group in group_sorted_rows(rows):
        values = sorted(row["mark"] for row in group if row["mark"] is not None)
        quantiles = [
            values[math.ceil(len(values) * p) - 1] if values else None
            for p in probabilities
        ]
        expected.append((group[0]["group"], *quantiles))
    assert collect_sorted_tuples(result_df) == expected
