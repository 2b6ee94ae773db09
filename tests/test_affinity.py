"""Tests that market basket analyses return exact results regardless of the large-basket threshold."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, explode, format_string, lit
from pyspark.sql.types import DoubleType, LongType

from tests.support import (
    NOON,
    assert_matches_sql,
    at,
    documents,
    create_df,
    collect_dicts,
    sale,
    collect_sorted_tuples,
    with_ids,
    write_tables,
)
from tillstream.operators import affinity
from tillstream.operators.baskets import Baskets
from tillstream.operators.graphs import connected_components, propagate_shares
from tillstream.schema import build_struct_type
from tillstream.sources.dataset import stored_transactions

ANALYSES = {
    "insights/product_pairs": affinity.top_companions,
    "insights/frequent_bundles": affinity.frequent_bundles,
    "insights/product_families": affinity.product_families,
}


@pytest.fixture(scope="module")
def mixed_dir(tmp_path_factory):
    """Write a dataset of many small baskets, plus large baskets from two shared accounts across several date ranges."""
    rng = random.Random(11)
    catalog = [f"p{i}" for i in range(400)]
    popularity = [1 / (rank + 4) for rank in range(len(catalog))]
    basket_specs = [(f"c{i}", rng.randrange(5), rng.randint(1, 5)) for i in range(150)]
    basket_specs += [
        (rng.choice(["guest", "office"]), day * 17, rng.randint(8, 45))
        for day in range(14)
    ]
    sales = [
        sale(customerId=customer, transactionDate=at(days=day), productId=product)
        for customer, day, size in basket_specs
        for product in rng.choices(catalog, popularity, k=size)
    ]
    sales += [
        sale(customerId="bulk", productId=product)
        for product in ["p1", "only in bulk"] * 20
    ]
    return write_tables(
        tmp_path_factory.mktemp("baskets"), stored_transactions=with_ids(sales)
    )


@pytest.fixture(scope="module", params=[0, 6, 600, 10**6])
def baskets(spark, mixed_dir, request):
    return Baskets.of(
        stored_transactions(spark, mixed_dir), max_listed_pairs=request.param
    )


@pytest.mark.parametrize("name", ANALYSES)
def test_results_are_independent_of_basket_size_threshold(baskets, mixed_dir, name):
    assert_matches_sql(ANALYSES[name](baskets), mixed_dir, name)


def test_top_companions_are_exact_with_multi_step_search(spark, mixed_dir, monkeypatch):
    monkeypatch.setattr("tillstream.operators.baskets._MEMBERS_PER_TILE", 2)
    baskets = Baskets.of(stored_transactions(spark, mixed_dir), max_listed_pairs=20)
    assert_matches_sql(
        affinity.top_companions(baskets), mixed_dir, "insights/product_pairs"
    )


def test_large_basket_is_not_exploded_into_pairs(spark):
    size = 60_000
    sales_df = spark.range(size).select(
        lit("guest").alias("customerId"),
        format_string("p%06d", "id").alias("productId"),
        lit(NOON).alias("transactionDate"),
        lit(1).alias("productQuantity"),
    )
    baskets = Baskets.of(sales_df)
    companion_counts_df = (
        affinity.top_companions(baskets, k=2).groupBy("companion_id").count()
    )
    assert collect_sorted_tuples(companion_counts_df) == [
        ("p000000", size - 1),
        ("p000001", size - 1),
        ("p000002", 2),
    ]
    assert affinity.frequent_bundles(baskets).isEmpty()
    assert collect_sorted_tuples(
        affinity.product_families(baskets).groupBy("family_size", "links").count()
    ) == [(1, 0, size)]


def test_counts_large_family_edges_without_materializing_them(spark):
    size = 50_000
    sales_df = spark.range(size).select(
        lit("guest").alias("customerId"),
        format_string("p%06d", "id").alias("productId"),
        explode(array(lit(NOON), lit(at(days=1)))).alias("transactionDate"),
        lit(1).alias("productQuantity"),
    )
    small_basket_sales = [
        sale(customerId=name, productId=product)
        for name in "xy"
        for product in ("p000007", "outsider")
    ]
    families_df = affinity.product_families(
        Baskets.of(
            sales_df.union(
                documents(spark, small_basket_sales).select(*sales_df.columns)
            )
        )
    )
    assert collect_sorted_tuples(
        families_df.groupBy("family_id", "family_size", "links").count()
    ) == [
        ("outsider", size + 1, 1, 1),
        ("outsider", size + 1, size - 1, size - 1),
        ("outsider", size + 1, size, 1),
    ]


def test_frequent_bundles_prunes_infrequent_products_before_pairing(spark, monkeypatch):
    generated_pairs = set()
    original_small_pairs = Baskets.small_pairs

    def spy_small_pairs(baskets):
        generated_pairs.update(
            collect_sorted_tuples(
                original_small_pairs(baskets), "productId", "companion_id"
            )
        )
        return original_small_pairs(baskets)

    monkeypatch.setattr(Baskets, "small_pairs", spy_small_pairs)
    sales = [
        sale(customerId=name, productId=product)
        for name in "xyz"
        for product in ("a", "b", f"only {name}")
    ]
    assert (
        affinity.frequent_bundles(
            Baskets.of(documents(spark, sales)), max_size=2
        ).count()
        == 1
    )
    assert generated_pairs == {("a", "b")}


def test_frequent_bundles_accepts_custom_size_and_support_thresholds(spark, tmp_path):
    sales = [
        sale(customerId=customer, productId=product)
        for customer in "xy"
        for product in "abcde"
    ]
    baskets = Baskets.of(
        stored_transactions(
            spark, write_tables(tmp_path, stored_transactions=with_ids(sales))
        )
    )
    bundles_df = affinity.frequent_bundles(
        baskets, max_size=5, min_baskets=2, min_support=Fraction(1)
    )
    assert Counter(row["bundle_size"] for row in collect_dicts(bundles_df)) == {
        2: 10,
        3: 10,
        4: 5,
        5: 1,
    }


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    shuffled = random.Random(5).sample(range(1000, 1150), 150)
    edges = [(node, node + 1) for node in range(200)] + list(
        zip(shuffled, shuffled[1:])
    )
    edges += [(2500, leaf) for leaf in range(2400, 2600)] + [
        (3000, 3001),
        (3001, 3000),
        (4000, 4000),
    ]
    edges_df = create_df(
        spark,
        [{"source": a, "target": b} for a, b in edges],
        build_struct_type(source=LongType(), target=LongType()),
    )
    node_ranges = [(0, 201), (1000, 1150), (2400, 2600), (3000, 3002)]
    assert collect_sorted_tuples(connected_components(edges_df)) == [
        (node, root) for root, end in node_ranges for node in range(root + 1, end)
    ]


def test_shares_accumulate_in_absorbing_node(spark):
    equal_shares = [{"node": node, "share": 0.25} for node in range(4)]
    shares_df = create_df(
        spark, equal_shares, build_struct_type(node=LongType(), share=DoubleType())
    )
    transitions = [
        {"source": a, "target": b, "weight": weight}
        for a, b, weight in [(0, 1, 2), (1, 1, 1), (1, 2, 1)]
    ]
    transitions = create_df(
        spark,
        transitions,
        build_struct_type(source=LongType(), target=LongType(), weight=LongType()),
    )
    residual = 0.375 / 2**6
    assert collect_sorted_tuples(propagate_shares(shares_df, transitions, 7)) == [
        (0, 0.0),
        (1, residual),
        (2, 0.75 - residual),
        (3, 0.25),
    ]
