"""Tests for exact and approximate vector search against brute-force pairwise scoring."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    assert_matches_sql,
    cosine,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    read_table,
    collect_dicts,
    collect_sorted_tuples,
)
from tillstream.llm import queries
from tillstream.llm.exact_search import quantize, prune_candidates, top_inner_products
from tillstream.llm.prefix_forest import (
    HASH_BITS,
    PrefixForest,
    hash_strings,
    measure_recall,
    nearest_neighbours,
)

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
INVALID_VECTORS = [
    (900, None),
    (910, [1, None]),
    (920, [math.nan, 1]),
    (930, [1, -math.inf]),
    (None, [1, 1]),
]
SEARCH_FUNCTIONS = [top_inner_products, nearest_neighbours]


def create_vector_df(spark, pairs):
    rows = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in pairs]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(rows, VECTOR_SCHEMA)).repartition(3)
    )


def make_valid_vectors():
    """Build random vectors, a third of them identical, plus a zero, an empty and a lower-dimensional vector."""
    matrix = np.random.default_rng(3).normal(size=(150, 20)).astype(np.float32)
    matrix[::3] = matrix[0]
    return dict(enumerate(matrix.tolist(), start=-10)) | {
        200: [0.0] * 20,
        210: [],
        220: [1.5, -2.0],
    }


def brute_force_top_k(vectors, query_stride, score_fn, k=5):
    top_k = []
    for query_id in (vec_id for vec_id in vectors if vec_id % query_stride == 0):
        candidates = sorted(
            (-score_fn(vectors[query_id], v), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        )
        top_k += [
            {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": -score}
            for rank, (score, vec_id) in enumerate(candidates[:k], start=1)
        ]
    return top_k


def inner_product(zero, left, right):
    return sum((x * y for x, y in zip(left, right)), zero)


def recall(actual, expected):
    pairs = [
        {(row["query_id"], row["vec_id"]) for row in rows}
        for rows in (actual, expected)
    ]
    return len(pairs[0] & pairs[1]) / len(pairs[1])


@pytest.mark.parametrize("integers", [True, False])
def test_exact_search_handles_ties_and_edge_cases_across_blocks(spark, integers):
    vectors = make_valid_vectors()
    df = create_vector_df(
        spark, [*vectors.items(), (10, vectors[10]), *INVALID_VECTORS]
    )
    if integers:
        overflow_df = create_vector_df(spark, [(940, [3e38]), (950, [2e7, 2e7])])
        df = df.union(overflow_df).withColumn(
            "embedding", quantize(col("embedding"), 256)
        )
        vectors = {
            vec_id: [math.floor(256 * x) for x in vector]
            for vec_id, vector in vectors.items()
        }
    result_df = top_inner_products(
        df.filter("vec_id % 2 = 0"), df, 5, block_rows=40, block_dimensions=3
    )
    assert_same_rows(
        collect_dicts(result_df),
        brute_force_top_k(vectors, 2, partial(inner_product, 0 if integers else 0.0)),
    )
    assert "Broadcast" not in get_executed_plan(
        result_df
    ) and "Cartesian" not in get_executed_plan(result_df)


def test_bounds_prune_most_candidates_and_stay_exact_beyond_double_precision():
    columns = np.random.default_rng(5).integers(-(10**8), 10**8, size=(64, 3000))
    query = columns[:, 0].copy()
    candidates = np.arange(3000)
    remaining, scores = prune_candidates(
        query, columns, (columns**2).sum(axis=0), candidates, 5, 8
    )
    assert (
        set(np.argsort(query @ columns)[-5:]) <= set(remaining) and len(remaining) < 20
    )
    assert scores.tolist() == (query @ columns)[remaining].tolist()


def test_exact_top_k_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_top_k(spark, sample_dir), sample_dir, "exact_top_k"
    )


def test_forest_selects_candidates_by_longest_common_prefix():
    hashes = hash_strings(
        np.random.default_rng(7).normal(size=(301, 8)), trees=6, seed=0
    )
    query, indexed = hashes[:, 0], hashes[:, 1:]
    prefix_lengths = np.array(
        [
            [HASH_BITS - int(x).bit_length() for x in row]
            for row in indexed ^ query[:, None]
        ]
    )
    forest = PrefixForest(indexed)
    assert forest.descend(query).tolist() == prefix_lengths.max(axis=1).tolist()
    for min_candidates in (1, 40, 300):
        depth = np.sort(prefix_lengths.max(axis=0))[-min_candidates]
        assert (
            forest.candidates(query, min_candidates).tolist()
            == np.flatnonzero(prefix_lengths.max(axis=0) >= depth).tolist()
        )


def test_high_effort_forest_search_is_exact_on_ties_and_edge_cases(spark):
    vectors = make_valid_vectors()
    df = create_vector_df(
        spark, [*vectors.items(), (10, vectors[10]), *INVALID_VECTORS]
    )
    result_df = nearest_neighbours(
        df.filter("vec_id % 2 = 0"), df, 5, effort=100, block_rows=40
    )
    assert_same_rows(
        collect_dicts(result_df),
        brute_force_top_k({i: v for i, v in vectors.items() if any(v)}, 2, cosine),
    )


def test_recall_on_unclustered_vectors_across_blocks(spark):
    vectors = dict(
        enumerate(
            np.random.default_rng(9).normal(size=(4000, 64)).astype(np.float32).tolist()
        )
    )
    df = create_vector_df(spark, vectors.items())
    actual = collect_dicts(
        nearest_neighbours(df.filter("vec_id % 100 = 0"), df, 5, block_rows=1500)
    )
    assert recall(actual, brute_force_top_k(vectors, 100, cosine)) >= 0.9


def test_measure_recall_matches_reference_for_low_effort_search(spark):
    vectors = {
        vec_id: vector for vec_id, vector in make_valid_vectors().items() if any(vector)
    }
    df = create_vector_df(spark, [*make_valid_vectors().items(), *INVALID_VECTORS])
    result_df = nearest_neighbours(df, df, 5, trees=2, effort=0.1)
    assert (
        measure_recall(result_df, df, df, 5)
        == recall(collect_dicts(result_df), brute_force_top_k(vectors, 1, cosine))
        < 0.9
    )


def test_approximate_query_recall_and_scores(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_table(sample_dir, "embeddings")
    }
    actual = collect_dicts(queries.approximate_neighbours(spark, sample_dir))
    expected = brute_force_top_k(vectors, 50, cosine)
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    for row in actual:
        assert row["score"] == pytest.approx(
            cosine(vectors[row["query_id"]], vectors[row["vec_id"]]), abs=1e-14
        )


@pytest.mark.parametrize("search", SEARCH_FUNCTIONS)
def test_handles_fewer_than_k_candidates_and_empty_input(spark, search):
    pair_df = create_vector_df(spark, [(1, [1, 0]), (2, [-1, 0])])
    empty_df = create_vector_df(spark, [])
    assert collect_sorted_tuples(search(pair_df, pair_df, 5)) == [
        (1, 1, 2, -1.0),
        (2, 1, 1, -1.0),
    ]
    assert search(
        pair_df.filter("vec_id = 1"), pair_df.filter("vec_id = 1"), 5
    ).isEmpty()
    assert (
        search(pair_df, empty_df, 5).isEmpty()
        and search(empty_df, pair_df, 5).isEmpty()
    )
