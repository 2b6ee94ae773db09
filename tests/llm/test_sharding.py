"""Test that shards are balanced by row count, contiguous, deterministic and stratified by source."""

from collections import Counter, defaultdict
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    create_corpus_df,
    document,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import read_table, collect_dicts, collect_sorted_tuples
from tillstream.llm import queries
from tillstream.llm.sharding import assign_shards, write_shards


def assert_contiguous_shards(assignments, num_shards):
    rows_by_shard = defaultdict(list)
    for row in sorted(assignments, key=lambda row: row["slot"]):
        assert row["slot"] == len(rows_by_shard[row["shard"]])
        rows_by_shard[row["shard"]].append(row)
    shard_sizes = [len(rows_by_shard[shard]) for shard in range(num_shards)]
    assert (
        sum(shard_sizes) == len(assignments)
        and max(shard_sizes) - min(shard_sizes) <= 1
    )
    return list(rows_by_shard.values())


def make_skewed_rows():
    """Return rows with a dominant, a null and a rare source; a quarter of the rows each have a unique source."""
    sources = (
        ["hot"] * 1100 + [None] * 350 + ["rare"] * 53 + [f"lone{n}" for n in range(500)]
    )
    return [
        document(doc_id, "same", source=source) for doc_id, source in enumerate(sources)
    ]


def test_every_shard_preserves_source_distribution(spark, like_big_data):
    rows = make_skewed_rows()
    total_counts = Counter(row["source"] for row in rows)
    for shard_rows in assert_contiguous_shards(
        collect_dicts(assign_shards(create_corpus_df(spark, rows), 7)), 7
    ):
        shard_counts = Counter(row["source"] for row in shard_rows)
        for source in ("hot", None, "rare"):
            assert shard_counts[source] == pytest.approx(
                total_counts[source] / 7, abs=2
            )


def test_assignments_depend_on_seed_but_not_row_order_or_partitioning(spark):
    def get_assignments(rows, partitions, seed):
        return collect_sorted_tuples(
            assign_shards(create_corpus_df(spark, rows, partitions), 7, seed),
            "doc_id",
            "shard",
            "slot",
        )

    skewed_rows = make_skewed_rows()
    assert (
        get_assignments(skewed_rows, 2, seed=1)
        == get_assignments(skewed_rows[::-1], 5, seed=1)
        != get_assignments(skewed_rows, 2, seed=2)
    )


def test_handles_edge_cases_more_shards_than_rows_and_empty_input(spark):
    assignments = collect_dicts(
        assign_shards(
            with_conflicting_columns(
                create_corpus_df(spark, make_edge_case_documents())
            ),
            40,
        )
    )
    assert_contiguous_shards(assignments, 40)
    assert Counter(
        (row["doc_id"], row["text"], row["draw"]) for row in assignments
    ) == Counter(
        (row["doc_id"], row["text"], "clash") for row in make_edge_case_documents()
    )
    assert assign_shards(create_corpus_df(spark, []), 40).isEmpty()


def test_writes_all_rows_in_slot_order(spark, tmp_path):
    write_shards(
        create_corpus_df(spark, make_edge_case_documents()),
        f"{tmp_path}/shards",
        2,
        file_rows=5,
    )
    parts = [
        pq.read_table(path).to_pylist()
        for path in sorted(tmp_path.glob("shards/shard=*/part=*/*.parquet"))
    ]
    assert [[row["slot"] for row in part] for part in parts] == [
        [*range(5)],
        [5, 6, 7, 8],
        [*range(5)],
        [5, 6, 7],
    ]
    written_counts = Counter(
        (row["doc_id"], row["text"]) for part in parts for row in part
    )
    assert written_counts == Counter(
        (row["doc_id"], row["text"]) for row in make_edge_case_documents()
    )


def test_query_shards_all_sample_documents(spark, sample_dir):
    assignments = collect_dicts(queries.stratified_shards(spark, sample_dir))
    assert_contiguous_shards(assignments, 40)
    text_bytes_by_id = {
        row["doc_id"]: row["text"].encode()
        for row in read_table(sample_dir, "documents")
    }
    assert {
        (row["doc_id"], row["size"], row["text_crc32"], row["law"], row["grown_shard"])
        for row in assignments
    } == {
        (doc_id, len(text_bytes) + 16, crc32(text_bytes), "rows", None)
        for doc_id, text_bytes in text_bytes_by_id.items()
    }
