"""Tests for SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest

from tests.llm.support import (
    expected_component_ids,
    create_corpus_df,
    document,
    expected_hamming_groups,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_table, collect_sorted_tuples
from tillstream.llm import queries
from tillstream.llm.hamming_index import plan_segments, find_spanning_edges
from tillstream.llm.simhash import drop_near_duplicates, near_duplicate_groups


def collect_edges(spark, fingerprints, max_distance, block_rows):
    signed = pa.array(sorted(fingerprints), pa.uint64()).view(pa.int64())
    edges_df = find_spanning_edges(
        spark.createDataFrame(pa.table({"fingerprint": signed})),
        max_distance,
        block_rows,
    )
    assert "Cartesian" not in get_executed_plan(
        edges_df
    ) and "NestedLoop" not in get_executed_plan(edges_df)
    return [
        (source % 2**64, target % 2**64)
        for source, target in collect_sorted_tuples(edges_df)
    ]


def find_connected_components(fingerprints, edges):
    component_by_node = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for edge in edges:
        smaller, larger = sorted((component_by_node[node] for node in edge), key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node |= dict.fromkeys(smaller, larger)
    return {
        frozenset(nodes)
        for nodes in {id(nodes): nodes for nodes in component_by_node.values()}.values()
    }


@pytest.mark.parametrize("max_distance", range(12))
def test_segments_are_disjoint_and_cover_max_distance(max_distance):
    segments = plan_segments(max_distance)
    assert sum(segment.radius + 1 for segment in segments) == max_distance + 1
    assert (
        max(
            Counter(
                bit for s in segments for bit in range(s.shift, s.shift + s.width)
            ).values()
        )
        == 1
    )


@pytest.mark.parametrize(
    ("max_distance", "block_rows"), [(4, 16), (4, 8192), (1, 64), (7, 200)]
)
def test_components_match_brute_force_across_block_sizes(
    spark, max_distance, block_rows
):
    rng = random.Random(max_distance)
    fingerprints = set()
    for fingerprint in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]:
        for _ in range(6):
            fingerprints.add(fingerprint)
            fingerprint ^= sum(
                1 << bit
                for bit in rng.sample(range(64), max_distance + rng.choice([0, 0, 1]))
            )
    edges = collect_edges(spark, fingerprints, max_distance, block_rows)
    assert find_connected_components(fingerprints, edges) == set(
        expected_hamming_groups(fingerprints, max_distance)
    )


def test_skewed_bucket_is_split_and_yields_sparse_spanning_edges(spark):
    bits = (0, 1, 2, 3, 4, 5, 32, 33, 34, 35, 36)
    fingerprints = {
        sum(flip << bit for flip, bit in zip(flips, bits))
        for flips in product((0, 1), repeat=len(bits))
    }
    edges = collect_edges(spark, fingerprints, 4, block_rows=512)
    assert find_connected_components(fingerprints, edges) == {frozenset(fingerprints)}
    assert len(edges) < 20 * len(fingerprints)


def make_skewed_duplicate_rows():
    """Build rows with one text repeated in over a third of them, plus its near-duplicates and unrelated texts."""
    original = generate_text("original", 600)
    duplicates = [
        document(100 + n, original if n % 2 else original.upper().replace(" ", "\n "))
        for n in range(30)
    ]
    near_duplicates = [document(200 + n, f"{original} ending{n}") for n in range(15)]
    return (
        duplicates
        + near_duplicates
        + [document(300 + n, generate_text(n, 5 + 9 * n)) for n in range(30)]
    )


def test_groups_match_reference_on_edge_cases_and_duplicates(spark, like_big_data):
    rows = make_edge_case_documents() + make_skewed_duplicate_rows()
    groups = collect_sorted_tuples(
        near_duplicate_groups(
            with_conflicting_columns(create_corpus_df(spark, rows)), block_rows=8
        )
    )
    expected = [
        (row["doc_id"], *result)
        for row, result in zip(rows, expected_component_ids(rows))
    ]
    assert Counter(
        (doc_id, fingerprint % 2**64, min_id) for doc_id, fingerprint, min_id in groups
    ) == Counter(expected)
    assert {min_id for doc_id, _, min_id in groups if doc_id in range(100, 300)} == {
        100
    }


def test_keeps_one_document_per_group(spark):
    rows = make_edge_case_documents() + make_skewed_duplicate_rows()
    docs_df = with_conflicting_columns(create_corpus_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    expected = {
        (min_id, row["text"])
        for row, (_, min_id) in zip(rows, expected_component_ids(rows))
        if row["doc_id"] == min_id
    }
    assert Counter(collect_sorted_tuples(deduplicated_df, "doc_id", "text")) == Counter(
        row for row in expected if row[0] is not None
    )
    assert deduplicated_df.columns == docs_df.columns


def test_drops_duplicate_that_shares_id_with_retained_row(spark):
    original = generate_text("original", 200)
    other = generate_text("other", 200)
    rows = [
        document(1, original),
        document(2, original),
        document(2, other),
        document(2, other),
    ]
    assert collect_sorted_tuples(
        drop_near_duplicates(create_corpus_df(spark, rows)), "doc_id", "text"
    ) == [(1, original), (2, other)]


def test_skips_aggregation_when_ids_are_unique(spark):
    deduplicated_df = drop_near_duplicates(
        create_corpus_df(spark, make_skewed_duplicate_rows())
    )
    assert "Aggregate" not in get_executed_plan(deduplicated_df)
    assert deduplicated_df.count() == 31


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_corpus_df(spark, [])).isEmpty()


def test_simhash_query_matches_reference_on_sample_data(spark, tiny_dir):
    rows = read_table(tiny_dir, "documents")
    expected = [
        (row["doc_id"], f"{fingerprint:016x}", min_id)
        for row, (fingerprint, min_id) in zip(rows, expected_component_ids(rows))
    ]
    assert collect_sorted_tuples(queries.simhash_groups(spark, tiny_dir)) == sorted(
        expected
    )
