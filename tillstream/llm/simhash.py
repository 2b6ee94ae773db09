"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bool_or, coalesce, col, count
from xxhash import xxh64_intdigest

from tillstream.llm.arrays import lengths_to_offsets, concat_ranges
from tillstream.llm.hamming_index import find_spanning_edges
from tillstream.llm.rows import nest, unnest
from tillstream.llm.words import split_words, text_batches
from tillstream.operators.graphs import connected_components
from tillstream.operators.joins import look_up
from tillstream.sources.workspace import materialize

_BATCH_BYTES = 2**20


def simhash(text: Column, shingle_words: int = 4, seed: int = 42) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in more than half of the shingles' XXH64 hashes.

    A shingle is `shingle_words` consecutive ASCII-lowercased words joined by spaces; duplicates are counted.
    A shorter text forms a single shingle. Null texts and texts without words have fingerprint 0.
    """

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        fingerprints = np.zeros(len(texts), dtype="<i8")
        for row_slice, batch in text_batches(texts, _BATCH_BYTES):
            hashes, counts = _shingle_hashes(batch, shingle_words, seed)
            bits_per_text = np.split(
                np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64),
                lengths_to_offsets(counts)[1:-1],
            )
            votes = np.stack(
                [bits.sum(axis=0, dtype=np.uint32) for bits in bits_per_text]
            )
            fingerprints[row_slice] = np.packbits(votes > counts[:, None] // 2).view(
                "<i8"
            )
        return pa.array(fingerprints)

    return fingerprint(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum id in its group).

    Groups are connected components, with an edge between fingerprints within Hamming distance `max_distance`.
    Texts without words therefore share a group. Rows with a null id are grouped normally; if all ids in a
    group are null, so is `component_id`. Identical fingerprints are searched once, so exact duplicates add
    no search cost. Each task holds at most about 2 * `block_rows` fingerprints at a time.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash(col("text"), shingle_words).alias("fingerprint"))
    )
    roots = connected_components(
        find_spanning_edges(fingerprints, max_distance, block_rows)
    )
    grouped = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    grouped = materialize(grouped.withColumn("root", coalesce("root", "fingerprint")))
    component_ids = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return look_up(grouped, component_ids, ["root"], "inner").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, preserving all columns.

    Texts are joined only against near-duplicate ids and non-unique ids, which avoids shuffling them as long as
    those ids can be broadcast. Rows that share an id are evaluated by their own text, and rows with the same
    id and text are deduplicated. Rows with a null id cannot represent a group and are dropped.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    is_canonical = col("doc_id") == col("component_id")
    id_stats = groups.groupBy("doc_id").agg(
        count("*").alias("rows"), bool_or(is_canonical).alias("leads")
    )
    flagged_ids = materialize(
        id_stats.filter(~col("leads") | (col("rows") > 1)).drop("rows")
    )
    unique_docs = (
        docs.filter(col("doc_id").isNotNull())
        .join(flagged_ids, "doc_id", "left_anti")
        .select(docs["*"])
    )

    shared_ids = flagged_ids.filter("leads")
    if shared_ids.isEmpty():
        return unique_docs
    shared_id_docs = (
        look_up(docs, shared_ids, ["doc_id"], "left_semi")
        .select(docs["*"])
        .dropDuplicates(["doc_id", "text"])
    )
    join_keys = {
        "doc_id": col("doc_id"),
        "fingerprint": simhash(col("text"), shingle_words),
    }
    canonical_keys = groups.filter(is_canonical).select(*join_keys).distinct()
    return unique_docs.union(
        unnest(
            look_up(
                nest(shared_id_docs, **join_keys),
                canonical_keys,
                list(join_keys),
                "left_semi",
            )
        )
    )


def _shingle_hashes(
    texts: pa.Array, shingle_words: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in order and the shingle count per text."""
    words, offsets = split_words(pc.ascii_lower(texts))
    words = words.cast(pa.binary())
    lengths = np.diff(offsets)
    # Join all words with single spaces, so every shingle is a slice of one string.
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), b" ")[
        0
    ].as_py()
    word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    counts = np.maximum(lengths - shingle_words + 1, np.sign(lengths))
    start_indices = concat_ranges(offsets[:-1], counts)
    end_indices = start_indices + np.repeat(np.minimum(lengths, shingle_words), counts)
    slices = zip(
        word_starts[start_indices].tolist(), (word_starts[end_indices] - 1).tolist()
    )
    return (
        np.array(
            [xxh64_intdigest(joined[start:end], seed) for start, end in slices],
            dtype="<u8",
        ),
        counts,
    )
