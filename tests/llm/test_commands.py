"""Test that each CLI command passes its options to its operator and writes the operator's output."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import DOCUMENT_SCHEMA, document, expected_chunks, generate_text
from tests.support import collect_sorted_tuples
from tillstream.llm import queries
from tillstream.llm.cli import main
from tillstream.llm.token_files import read_token_files
from tillstream.llm.tokenizing import vocabulary_file

ROWS = [
    document(n, f"{generate_text(n % 3, 60)}\nfooter", source="ab"[n % 2])
    for n in range(4)
]


@pytest.fixture
def run(spark, tmp_path):
    pq.write_table(pa.Table.from_pylist(ROWS, DOCUMENT_SCHEMA), tmp_path / "documents")

    def run_command(*args, source="documents", read=spark.read.parquet):
        main(
            [
                *args,
                "--source",
                f"{tmp_path}/{source}",
                "--target",
                f"{tmp_path}/result",
            ],
            spark,
        )
        return read(f"{tmp_path}/result")

    return run_command


@pytest.fixture
def encoding():
    return "--vocabulary", vocabulary_file(queries.VOCABULARY), "--end-id", "0"


def test_tokenize(spark, run, encoding):
    tokens_df = run(
        "tokenize", *encoding, read=lambda path: read_token_files(spark, path)
    )
    assert collect_sorted_tuples(tokens_df, "doc_id", "n_tokens") == sorted(
        (chunk[0], chunk[3]) for chunk in expected_chunks(ROWS, 10**6)
    )


def test_pack(run, encoding):
    lengths = [
        len(ids) // 4
        for (ids,) in collect_sorted_tuples(
            run("pack", *encoding, "--capacity", "50"), "ids"
        )
    ]
    assert max(lengths) == 50 and sum(lengths) == sum(
        chunk[3] for chunk in expected_chunks(ROWS, 50)
    )


def test_dedup_lines(run):
    cleaned_df = run("dedup-lines", "--min-documents", "3")
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text") == [
        (n, generate_text(n % 3, 60)) for n in range(4)
    ]


def test_dedup(run):
    assert collect_sorted_tuples(run("dedup"), "doc_id") == [(0,), (1,), (2,)]


def test_identify(run):
    assert collect_sorted_tuples(run("identify"), "lang_pred") == [("en",)] * 4


def test_score(run):
    scores_df = run("score", "--train-where", "source = 'a'")
    assert collect_sorted_tuples(scores_df, "doc_id", "trained") == [
        (n, n % 2 == 0) for n in range(4)
    ]


def test_mix(run):
    mixed_df = run("mix", "--weight", "a=3", "b=1", "--budget", "1")
    assert Counter(collect_sorted_tuples(mixed_df, "source")) == {("a",): 3, ("b",): 1}


def test_shard(run):
    assert collect_sorted_tuples(run("shard", "--shards", "2"), "shard", "source") == [
        (0, "a"),
        (0, "b"),
        (1, "a"),
        (1, "b"),
    ]


@pytest.mark.parametrize(("command", "best"), [("top-k", 2), ("neighbours", 3)])
def test_vector_search(run, tmp_path, command, best):
    vectors = pa.table(
        {"vec_id": [1, 2, 3], "embedding": [[1.0, 0.0], [5.0, 5.0], [1.0, 0.1]]}
    )
    pq.write_table(vectors, tmp_path / "vectors")
    pq.write_table(vectors[:1], tmp_path / "queries")
    matches_df = run(
        command, "--queries", f"{tmp_path}/queries", "-k", "1", source="vectors"
    )
    assert collect_sorted_tuples(matches_df, "query_id", "vec_id") == [(1, best)]
