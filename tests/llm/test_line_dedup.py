"""Test line deduplication against Python and SQL reference implementations."""

from collections import Counter

from tests.llm.support import (
    assert_matches_sql,
    create_corpus_df,
    document,
    make_edge_case_documents,
    get_executed_plan,
    with_conflicting_columns,
    expected_line_dedup,
)
from tests.support import collect_sorted_tuples
from tillstream.llm import queries
from tillstream.llm.line_dedup import drop_repeated_lines

RESULT_COLUMNS = ("doc_id", "kept_text", "n_lines", "n_dropped")


def test_drops_lines_repeated_across_documents(spark):
    texts = [
        "Menu\nfirst\n\nÉté\nmenu",
        " MENU\t\r\n\nsecond\nété",
        "x\nx\nx\n\nmenu\nété",
        "menu",
    ]
    cleaned_df = drop_repeated_lines(
        create_corpus_df(spark, [document(*row) for row in enumerate(texts)]),
        min_documents=3,
    )
    assert collect_sorted_tuples(cleaned_df, *RESULT_COLUMNS) == [
        (0, "first\n\nÉté", 5, 2),
        (1, "\nsecond\nété", 4, 1),
        (2, "x\nx\nx\n\nété", 6, 1),
        (3, "", 1, 1),
    ]


def test_handles_edge_case_rows_and_high_frequency_line(spark, like_big_data):
    rows = make_edge_case_documents() + [
        document(100 + n, f"own {n}\nA long text goes on\npair {n // 2}")
        for n in range(99)
    ]
    cleaned_df = drop_repeated_lines(
        with_conflicting_columns(create_corpus_df(spark, rows)), min_documents=2
    )
    expected = [
        (row["doc_id"], *result)
        for row, result in zip(rows, expected_line_dedup(rows, 2))
    ]
    assert Counter(
        collect_sorted_tuples(cleaned_df, *RESULT_COLUMNS, "lines")
    ) == Counter((*row, "clash") for row in expected)
    assert "Python" not in get_executed_plan(
        cleaned_df
    ) and "InArrow" not in get_executed_plan(cleaned_df)


def test_handles_empty_input(spark):
    assert drop_repeated_lines(create_corpus_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.line_dedup(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, "line_dedup")
    assert not result_df.filter("n_dropped > 0").isEmpty()
