"""Small test corpora and plain-Python reference implementations of the operators. All texts are synthetic."""

import math
import random
import re
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tests.support import assert_same_rows
from tillstream.llm.queries import VOCABULARY, statement
from tillstream.llm.tokenizing import vocabulary_file

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "  Two WORDS ",
    "12 34 !!",
    "ÉCOLE école ΟΔΟΣ İstanbul straße 東京 🙂",
    "no\xa0break\u2003wide\x85next\x1cfile \u0301mark nul\x00byte",
    "it's <|endoftext|> x<|startoftext|>y we'll",
    "w" * 30_000,
    "a long text goes on\n" * 8_000,
]
# Column names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row document version position line lines hash dropped kept_text n_lines prediction lang_pred score trained "
    "fingerprint root component_id ids length piece start offset sequence_id draw rows stratum fraction shard slot "
    "key size target copies epochs seed repeat query_id rank query_block _block"
).split()

_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def document(doc_id, text, lang="en", source="web"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": len(text or ""),
    }


def make_edge_case_documents():
    """Return a row per edge-case text, a duplicate row, a reused ID with different text, and rows with null fields."""
    rows = [document(3 * index - 5, text) for index, text in enumerate(EDGE_CASE_TEXTS)]
    rows_with_nulls = [
        document(2**40, "far away", None, None),
        document(None, "no id at all"),
        document(None, None, None, None),
    ]
    return [
        *rows,
        rows[5],
        document(rows[4]["doc_id"], "same id but other words"),
        *rows_with_nulls,
    ]


def create_corpus_df(spark, rows, partitions=3):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)
    ).repartition(partitions)


def with_conflicting_columns(df):
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def generate_text(
    seed, num_words, syllables=("ka", "ri", "mo", "tu", "sen", "lo", "pa", "ni")
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def ascii_lower(text):
    return (text or "").translate(_TO_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


@cache
def _tokenizer(name):
    return Tokenizer.from_file(vocabulary_file(name))


def encode_text(text, end_id, vocabulary=VOCABULARY):
    return [
        *_tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def as_bytes(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def expected_chunks(rows, capacity):
    """Return a Counter of the expected (doc_id, chunk index, start, length, checksum) tuples."""
    chunk_counts = Counter()
    for row in rows:
        token_ids = encode_text(row["text"], 0)
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            chunk_counts[
                row["doc_id"],
                chunk_index,
                start,
                len(chunk),
                zlib.crc32(as_bytes(chunk)),
            ] += 1
    return chunk_counts


def count_sequences(packed_chunks, capacity):
    """Assert that each sequence is contiguous from offset 0 and within capacity, then return the sequence count."""
    end_offsets = defaultdict(int)
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == end_offsets[chunk["sequence_id"]]
        end_offsets[chunk["sequence_id"]] += chunk["length"]
    assert max(end_offsets.values(), default=0) <= capacity
    return len(end_offsets)


def expected_line_dedup(rows, min_documents):
    """Return the expected (kept_text, n_lines, n_dropped) for each row."""

    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    lines_per_doc = [(row["text"] or "").split("\n") for row in rows]
    doc_freq = Counter(
        key
        for key, _ in {
            (normalize(line), row["doc_id"])
            for row, lines in zip(rows, lines_per_doc)
            for line in lines
        }
    )
    retained_per_doc = [
        [
            line
            for line in lines
            if not normalize(line) or doc_freq[normalize(line)] < min_documents
        ]
        for lines in lines_per_doc
    ]
    return [
        ("\n".join(retained), len(lines), len(lines) - len(retained))
        for retained, lines in zip(retained_per_doc, lines_per_doc)
    ]


def expected_fingerprint(text):
    words = split_words(text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    bits = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(str(int(2 * column.count("1") > len(bits))) for column in zip(*bits)),
        2,
    )


def expected_hamming_groups(fingerprints, max_distance):
    """Find connected components by brute force, linking fingerprints within Hamming distance `max_distance`."""
    unvisited, components = set(fingerprints), []
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbours = {
                other
                for other in unvisited
                if (member ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbours
            component += neighbours
        components.append(frozenset(component))
    return components


def expected_component_ids(rows):
    """Return each row's fingerprint and the minimum `doc_id` in its connected component."""
    fingerprints, min_doc_ids = [expected_fingerprint(row["text"]) for row in rows], {}
    for component in expected_hamming_groups(fingerprints, 4):
        doc_ids = [
            row["doc_id"]
            for row, fingerprint in zip(rows, fingerprints)
            if fingerprint in component and row["doc_id"] is not None
        ]
        min_doc_ids |= dict.fromkeys(component, min(doc_ids, default=None))
    return [(fingerprint, min_doc_ids[fingerprint]) for fingerprint in fingerprints]


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def cosine(left, right):
    return sum(x * y for x, y in zip(left, right)) / (
        math.hypot(*left) * math.hypot(*right)
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(df, data_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        actual = df.toArrow()
        expected = connection.sql(statement(name)).to_arrow_table()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
