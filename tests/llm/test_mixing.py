"""Test water-filling targets against exact rational arithmetic, and how closely resampling meets them."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.support import (
    create_corpus_df,
    document,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import read_table, collect_dicts, collect_sorted_tuples
from tillstream.llm import queries
from tillstream.llm.mixing import plan_mix, apply_mix_plan, with_copy_counts


def expected_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle((5, 2, 1)),
        )
    )
    targets, remaining_budget = {}, Fraction(3, 2) * sum(source_sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source
            for source in allocations
            if allocations[source] > 2 * source_sizes[source]
        ]
        if not sources_over_cap:
            return targets | allocations
        for source in sources_over_cap:
            targets[source] = 2 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_mixed_to_targets(rows):
    """Assert that each source has the expected target and is sampled to within tolerance of it.

    Each row must contain `source`, `size`, `source_size`, `target` and `taken`.
    """
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row["source"]].append(row)
    source_sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in expected_targets(source_sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (row["source_size"], row["target"])
            == (source_sizes[source], pytest.approx(float(target)))
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        copy_counts = {row["taken"] / row["size"] for row in source_rows if row["size"]}
        assert copy_counts <= {0, 1} or copy_counts <= {1, 2}


def test_clamping_one_source_can_push_the_next_over_its_cap(spark):
    id_col = col("id")
    source_col = (
        when(id_col < 10, "a")
        .when(id_col < 110, "b")
        .when(id_col < 900, "c")
        .otherwise("unweighed")
    )
    sizes_df = spark.range(1000).select(
        id_col.alias("doc_id"), source_col.alias("source"), lit(1).alias("size")
    )
    weights_df = spark.sql(
        "SELECT * FROM VALUES ('a', 8), ('b', 1), ('c', 1), ('absent', 9) AS t(source, weight)"
    )
    plan = plan_mix(sizes_df, weights_df, budget=1.0, max_epochs=3)
    assert collect_sorted_tuples(plan, "source", "target") == [
        ("a", 30),
        ("b", 300),
        ("c", 670),
        ("unweighed", 0),
    ]
    assert collect_sorted_tuples(
        apply_mix_plan(sizes_df, plan).groupBy("source").count()
    ) == [("a", 30), ("b", 300), ("c", 670)]
    reseeded_plan = plan_mix(sizes_df, weights_df, budget=1.0, max_epochs=3, seed=1)
    assert collect_sorted_tuples(
        apply_mix_plan(sizes_df, reseeded_plan)
    ) != collect_sorted_tuples(apply_mix_plan(sizes_df, plan))


def test_handles_edge_case_rows_and_skewed_sources(spark, like_big_data):
    sources = ["hot", "hot", "hot", "Z", "", "\uff5e", "\U0001f600", None]
    rows = [
        document(100 + n, generate_text(n, n % 37), source=source)
        for n, source in zip(range(400), cycle(sources))
    ]
    rows += [*make_edge_case_documents(), document(900, "", source="wordless")]
    docs = with_conflicting_columns(create_corpus_df(spark, rows))
    plan = queries.plan_standard_mix(queries.compute_word_counts(docs))
    planned_rows = collect_dicts(with_copy_counts(docs, plan))
    assert len(planned_rows) == len(rows) and {row["key"] for row in planned_rows} == {
        "clash"
    }
    sizes = [len(split_words(row["text"])) for row in planned_rows]
    assert_mixed_to_targets(
        [
            row | {"size": size, "taken": size * row["copies"]}
            for row, size in zip(planned_rows, sizes)
        ]
    )

    repartitioned_df = create_corpus_df(spark, rows[::-1], partitions=5)
    mixed_df = apply_mix_plan(
        repartitioned_df,
        queries.plan_standard_mix(queries.compute_word_counts(repartitioned_df)),
    )
    expected = Counter(
        (row["doc_id"], row["text"])
        for row in planned_rows
        for _ in range(row["copies"])
    )
    assert (
        Counter(collect_sorted_tuples(mixed_df, "doc_id", "text")) == expected
        and mixed_df.columns == repartitioned_df.columns
    )


def test_handles_empty_input(spark):
    docs = create_corpus_df(spark, [])
    assert apply_mix_plan(
        docs, queries.plan_standard_mix(queries.compute_word_counts(docs))
    ).isEmpty()


def test_query_meets_source_targets_on_sample_data(spark, sample_dir):
    docs_by_id = {row["doc_id"]: row for row in read_table(sample_dir, "documents")}
    mix_df = queries.source_mix(spark, sample_dir)
    rows = [
        row | {"source": docs_by_id[row["doc_id"]]["source"]}
        for row in collect_dicts(mix_df)
    ]
    assert {row["doc_id"]: row["size"] for row in rows} == {
        doc_id: len(split_words(row["text"])) for doc_id, row in docs_by_id.items()
    }
    assert_mixed_to_targets(rows)
    assert "Python" not in get_executed_plan(
        mix_df
    ) and "Arrow" not in get_executed_plan(mix_df)
