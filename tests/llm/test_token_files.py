"""Tests for tokenization, Stream VByte encoding and token file round trips."""

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_bytes,
    create_corpus_df,
    document,
    encode_text,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_table, collect_dicts, collect_sorted_tuples
from tillstream.llm import queries, stream_vbyte
from tillstream.llm.arrays import (
    compress_integers,
    decompress_integers,
    distinct_hashes,
)
from tillstream.llm.token_files import read_token_files, write_token_files
from tillstream.llm.tokenizing import TextEncoder, vocabulary_file

WORD_VOCABULARY = queries.VOCABULARY
BYTE_VOCABULARY = "byte_bpe_50k.json"


def make_encoder(vocabulary_name):
    return TextEncoder(
        Path(vocabulary_file(vocabulary_name)).read_text(encoding="utf-8"), end_id=2
    )


def assert_matches_tokenizer(encoder, texts, vocabulary_name):
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == [
        encode_text(t, 2, vocabulary_name) for t in texts
    ]


@pytest.fixture(scope="module")
def word_encoder():
    return make_encoder(WORD_VOCABULARY)


def test_stream_vbyte_byte_layout():
    control, data = stream_vbyte.encode(
        np.array([1, 0x0203, 0x040506, 0x0708090A, 255])
    )
    assert control == bytes([0b11100100, 0])
    assert data == bytes([1, 3, 2, 6, 5, 4, 10, 9, 8, 7, 255, 0, 0, 0])


@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24])
    )
)
def test_stream_vbyte_round_trip(values):
    assert (
        stream_vbyte.decode(
            *stream_vbyte.encode(np.array(values, dtype=np.uint32)), len(values)
        ).tolist()
        == values
    )


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 5)))
def test_integer_compression_and_distinct_hashes_round_trip(values):
    array = np.array(values, dtype=np.uint64)
    assert decompress_integers(compress_integers(array)).tolist() == values
    distinct, positions, inverse_indices = distinct_hashes(array)
    assert distinct.tolist() == array[positions].tolist() == sorted(set(values))
    assert distinct[inverse_indices].tolist() == values


@settings(deadline=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" \t\n\x0b'sA\u0301Σ.")),
        min_size=1,
    )
)
def test_cached_word_ids_match_tokenizer(word_encoder, texts):
    assert_matches_tokenizer(word_encoder, texts, WORD_VOCABULARY)


@pytest.mark.parametrize("name", [WORD_VOCABULARY, BYTE_VOCABULARY])
def test_edge_case_texts_match_tokenizer_when_cache_overflows(name, monkeypatch):
    monkeypatch.setattr("tillstream.llm.tokenizing._REMEMBERED_WORDS", 50)
    encoder = make_encoder(name)
    for texts in (
        EDGE_CASE_TEXTS[1:],
        [generate_text(1, 300)],
        [generate_text(2, 300), ""],
    ):
        assert_matches_tokenizer(encoder, texts, name)


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, like_big_data):
    rows = make_edge_case_documents() + [
        document(100 + i, generate_text(i, 40)) for i in range(60)
    ]
    end_id = 70_000
    docs_df = with_conflicting_columns(create_corpus_df(spark, rows))
    write_token_files(
        docs_df,
        str(tmp_path),
        vocabulary_file(WORD_VOCABULARY),
        end_id,
        block_tokens=300,
    )
    actual = collect_dicts(read_token_files(spark, str(tmp_path)).orderBy("start"))
    expected = [(row["doc_id"], encode_text(row["text"], end_id)) for row in rows]
    assert Counter((row["doc_id"], row["ids"]) for row in actual) == Counter(
        (i, as_bytes(ids)) for i, ids in expected
    )
    assert [row["doc_id"] for row in actual] == [
        None,
        None,
        *sorted(i for i, _ in expected if i is not None),
    ]
    assert [row["start"] for row in actual] == [
        0,
        *accumulate(row["n_tokens"] for row in actual[:-1]),
    ]

    frequencies = Counter(token for _, ids in expected for token in ids)
    by_frequency = sorted(frequencies.items(), key=lambda item: (-item[1], item[0]))
    assert [
        row[1:]
        for row in collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/ranks"))
    ] == by_frequency
    blocks = collect_dicts(spark.read.parquet(f"{tmp_path}/blocks"))
    assert len({block["segment"] for block in blocks}) > 1
    assert (
        sum(len(block["control"]) + len(block["data"]) for block in blocks)
        < 1.3 * frequencies.total()
    )


def test_empty_input_writes_empty_files_and_rejects_overwrite(spark, tmp_path):
    write_token_files(
        create_corpus_df(spark, []), str(tmp_path), vocabulary_file(WORD_VOCABULARY), 2
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        write_token_files(
            create_corpus_df(spark, []),
            str(tmp_path),
            vocabulary_file(WORD_VOCABULARY),
            2,
        )


def test_token_ids_query_matches_reference_on_sample_data(spark, tiny_dir):
    encoded_docs = sorted(
        (row["doc_id"], encode_text(row["text"], 2))
        for row in read_table(tiny_dir, "documents")
    )
    offsets = accumulate((len(ids) for _, ids in encoded_docs), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(as_bytes(ids)))
        for (doc_id, ids), start in zip(encoded_docs, offsets)
    ]
    assert collect_sorted_tuples(queries.token_ids(spark, tiny_dir)) == expected
