"""Test the corpus pipeline on synthetic data, stage by stage and end to end."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    create_corpus_df,
    count_sequences,
    document,
    make_edge_case_documents,
    expected_chunks,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts


def make_rows_with_duplicates():
    originals = [
        document(n, f"{generate_text(n, 300)}\nAll rights reserved", source=f"s{n % 4}")
        for n in range(100, 140)
    ]
    duplicates = [
        document(200, originals[0]["text"]),
        document(201, originals[1]["text"].upper()),
    ]
    return [*originals, *duplicates, document(300, "1 2 3"), document(301, None)]


def test_stages_produce_expected_output_and_match_end_to_end_run(spark, tmp_path):
    rows, stage_outputs = make_rows_with_duplicates(), {}
    for name, stage in corpus_pipeline.STAGES:
        rows = stage_outputs[name] = collect_dicts(
            stage(spark, create_corpus_df(spark, rows), str(tmp_path))
        )

    assert (
        sorted(stage_outputs["language_id"], key=lambda row: row["doc_id"])
        == make_rows_with_duplicates()[:-2]
    )
    assert len(stage_outputs["line_dedup"]) == 42
    assert all(
        "\n" not in row["text"] and row["n_chars"] == len(row["text"])
        for row in stage_outputs["line_dedup"]
    )
    assert sorted(
        (row["doc_id"], row["text"]) for row in stage_outputs["simhash_dedup"]
    ) == [(n, generate_text(n, 300)) for n in range(100, 140)]
    assert Counter(row["source"] for row in stage_outputs["source_mix"]) == {
        "s0": 20,
        "s1": 13,
        "s2": 7,
        "s3": 20,
    }
    assert Counter(tuple(row.values())[:5] for row in rows) == expected_chunks(
        stage_outputs["source_mix"], 2048
    )
    count_sequences(rows, 2048)

    pq.write_table(
        pa.Table.from_pylist(make_rows_with_duplicates(), DOCUMENT_SCHEMA),
        tmp_path / "documents.parquet",
    )
    pipeline_output = collect_dicts(corpus_pipeline.run(spark, str(tmp_path)))
    assert Counter(tuple(row.values()) for row in pipeline_output) == Counter(
        tuple(row.values()) for row in rows
    )


def test_every_stage_handles_edge_case_rows_with_conflicting_columns(spark, tmp_path):
    docs = with_conflicting_columns(create_corpus_df(spark, make_edge_case_documents()))
    results = {
        name: stage(spark, docs, str(tmp_path)).toArrow()
        for name, stage in corpus_pipeline.STAGES
    }
    assert (
        len(results.pop("packing"))
        == expected_chunks(make_edge_case_documents(), 2048).total()
    )
    for result in results.values():
        assert (result.schema.names, result.schema.types) == (
            DOCUMENT_SCHEMA.names,
            DOCUMENT_SCHEMA.types,
        )
    assert [len(result) for result in results.values()][:3] == [11, 17, 11]
    assert 17 <= len(results["source_mix"]) <= 34


def test_handles_empty_input(spark, tmp_path):
    pq.write_table(DOCUMENT_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
