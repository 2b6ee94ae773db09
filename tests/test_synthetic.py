"""Test the sales generator's value ranges, uniformity, independence and determinism."""

import json
import math
import uuid
from collections import Counter
from datetime import timedelta
from itertools import combinations, product

import pytest

from tests.support import NOON, at, read_table, collect_dicts, collect_sorted_tuples
from tillstream import shop
from tillstream.operators.synthetic import SalesGenerator
from tillstream.plans.publishing import queries as publishing
from tillstream.sources.dataset import stored_transactions

DOMAINS = {
    "productId": shop.PRODUCT_IDS,
    "productName": shop.PRODUCT_NAMES,
    "productCategory": shop.CATEGORIES,
    "productBrand": shop.BRANDS,
    "currency": shop.CURRENCIES,
    "paymentMethod": shop.PAYMENT_METHODS,
    "productQuantity": range(1, 11),
    "price_tenth": range(10),
    "time_tenth": range(10),
}


@pytest.fixture(scope="module")
def generated(spark, sample_dir):
    return collect_dicts(publishing.generate_transactions(spark, sample_dir))


def test_ids_names_prices_and_times_are_well_formed(generated, sample_dir):
    assert sorted(row["row_id"] for row in generated) == list(
        range(len(read_table(sample_dir, "stored_transactions")))
    )
    assert len({row["transactionId"] for row in generated}) == len(generated)
    assert len({row["customerId"] for row in generated}) > 0.99 * len(generated)
    for row in generated:
        assert str(uuid.UUID(row["transactionId"], version=4)) == row["transactionId"]
        assert row["customerId"].isalnum()
        assert 10 <= row["productPrice"] == round(row["productPrice"], 2) <= 1000
        assert SalesGenerator.start <= row["transactionDate"] <= SalesGenerator.end
        assert row["transactionDate"].microsecond == 0


def test_fields_are_uniform_and_pairwise_independent(generated):
    rows = [
        row
        | {
            "price_tenth": min(int((row["productPrice"] - 10) / 99), 9),
            "time_tenth": min(
                (row["transactionDate"] - SalesGenerator.start) // timedelta(days=0.7),
                9,
            ),
        }
        for row in generated
    ]
    for columns in [*combinations(DOMAINS, 1), *combinations(DOMAINS, 2)]:
        counts = Counter(tuple(row[column] for column in columns) for row in rows)
        assert set(counts) == set(product(*(DOMAINS[column] for column in columns)))
        probability = 1 / len(counts)
        stddev = math.sqrt(len(rows) * probability * (1 - probability))
        assert all(
            abs(count - len(rows) * probability) <= 5 * stddev
            for count in counts.values()
        ), columns


def test_rows_depend_only_on_seed_and_row_id(spark):
    single_partition_rows = collect_sorted_tuples(
        SalesGenerator().sales_for(spark.range(0, 50, numPartitions=1).toDF("row_id"))
    )
    assert (
        single_partition_rows
        == collect_sorted_tuples(SalesGenerator().table(spark, 300))[:50]
    )
    assert not set(single_partition_rows) & set(
        collect_sorted_tuples(SalesGenerator(seed=7).table(spark, 50))
    )


def test_time_range_bounds_are_inclusive(spark):
    timestamps = collect_sorted_tuples(
        SalesGenerator(start=NOON, end=at(seconds=2)).table(spark, 100),
        "transactionDate",
    )
    assert set(timestamps) == {(at(seconds=second),) for second in range(3)}
    with pytest.raises(ValueError, match="empty"):
        SalesGenerator(start=NOON, end=at(seconds=-1)).table(spark, 1)


def test_stream_publishes_a_quarter_of_rows_per_batch(spark, awkward_dir):
    count = len(read_table(awkward_dir, "pending_transactions"))
    published = collect_dicts(
        publishing.generate_stream(spark, awkward_dir).orderBy("row_id")
    )
    batch_size = math.ceil(count / 4)
    assert [(row["row_id"], row["batch_index"]) for row in published] == [
        (n, n // batch_size) for n in range(count)
    ]
    assert all(
        row["message_key"] == json.loads(row["payload"])["transactionId"]
        for row in published
    )


@pytest.mark.parametrize(
    "name",
    [
        "gen_uuid",
        "gen_choice",
        "gen_price",
        "gen_quantity",
        "gen_customer",
        "gen_event_time",
    ],
)
def test_synthetic_columns_match_generated_sale_for_each_document_id(
    spark, tiny_dir, name
):
    actual_df = getattr(publishing, name)(spark, tiny_dir)
    ids_df = stored_transactions(spark, tiny_dir).select("_id").repartition(3)
    expected_df = SalesGenerator().sales_for(ids_df.withColumn("row_id", ids_df["_id"]))
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        expected_df, *actual_df.columns
    )


def test_values_generated_from_string_ids_cover_their_domains(spark, tiny_dir):
    ids_df = stored_transactions(spark, tiny_dir).select("_id").toDF("row_id")
    samples = SalesGenerator().sales_for(ids_df).toArrow().to_pydict()
    assert all(
        set(samples[column]) == set(domain)
        for column, domain in DOMAINS.items()
        if column in samples
    )
    assert len(
        {uuid.UUID(value, version=4) for value in samples["transactionId"]}
    ) == len(samples["row_id"])
    assert len(set(samples["customerId"])) > 0.99 * len(samples["row_id"])
    for column, low, high in [
        ("productPrice", 10, 1000),
        ("transactionDate", SalesGenerator.start, SalesGenerator.end),
    ]:
        assert {
            int((value - low) / (high - low) * 10) for value in samples[column]
        } == set(range(10))
