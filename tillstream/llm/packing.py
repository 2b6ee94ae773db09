"""Pack documents into training sequences with little padding, splitting only those longer than a sequence."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillstream.llm.arrays import encode_binary_rows, lengths_to_offsets, concat_ranges
from tillstream.llm.packing_plan import Pattern, plan_packing
from tillstream.llm.rows import nest, unnest
from tillstream.llm.tokenizing import broadcast_encoder
from tillstream.llm.words import text_batches
from tillstream.operators.ordered import assign_range_blocks, with_prefix_sums
from tillstream.sources.workspace import materialize


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result into chunks of `capacity` tokens plus a remainder.

    The output columns are `doc_id`, `piece` (0-based chunk index), `start` (token offset in the document),
    `length` and `ids` (little-endian 32-bit integers). A null or empty text yields one chunk with only `end_id`.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file, end_id)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_batches(batch["text"]):
                ids, doc_lengths = get_encoder().encode(texts)
                num_chunks = -(-doc_lengths // capacity)
                doc_idx = np.repeat(np.arange(len(doc_lengths)), num_chunks)
                chunk_idx = concat_ranges(0, num_chunks)
                lengths = np.minimum(
                    doc_lengths[doc_idx] - chunk_idx * capacity, capacity
                )
                doc_ids = batch["doc_id"][rows].take(doc_idx)
                columns = [
                    doc_ids,
                    chunk_idx.astype(np.int32),
                    chunk_idx * capacity,
                    lengths,
                    encode_binary_rows(ids, lengths),
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "piece", "start", "length", "ids"]
                )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within it, using as few sequences as the plan allows.

    Only the `length` histogram (at most `capacity` rows) is collected to the driver. The resulting plan
    has slots for each length, which chunks fill in order of a seeded hash of `doc_id` and `piece`.
    Every row gets its own slot, including duplicates. All input columns are carried through, so drop
    `ids` first if only the assignments are needed.
    """
    keyed = materialize(
        nest(chunks, length=col("length"), draw=xxhash64(lit(seed), "doc_id", "piece"))
    )
    demand = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in (
        keyed.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    ):
        if length is None:
            raise ValueError(f"{count} pieces have no length between 1 and {capacity}")
        demand[length] = count

    partitioned = assign_range_blocks(keyed, "length", "draw").withColumn(
        "pieces", lit(1)
    )
    ranked = with_prefix_sums(partitioned, ["length"], ["draw"], ["pieces"])
    packed = ranked.withColumn(
        "slot",
        _assign_slot(plan_packing(demand), demand, col("length"), col("pieces_before")),
    )
    return unnest(
        packed, sequence_id=col("slot.sequence_id"), offset=col("slot.offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its chunks' concatenated `ids` and their `doc_ids` and `offsets`."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select("sequence_id", token_ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def _assign_slot(
    plan: dict[Pattern, int], demand: np.ndarray, length: Column, rank: Column
) -> Column:
    """Return a chunk's sequence id and offset, given its `rank` among chunks of the same `length`.

    A run consists of all slots for one length in one pattern. With runs and chunks both sorted by
    length, the n-th chunk is assigned the n-th slot.
    """
    runs, first_seq_id = [], 0
    for pattern, num_sequences in sorted(plan.items()):
        offset = 0
        for size, repeats in Counter(pattern).items():
            runs.append((size, first_seq_id, num_sequences, offset, repeats))
            offset += size * repeats
        first_seq_id += num_sequences
    sizes, first_seq_ids, num_sequences, offsets, repeats = (
        np.array(sorted(runs), dtype=np.int64).reshape(-1, 5).T
    )
    run_starts = lengths_to_offsets(num_sequences * repeats)
    length_starts = lengths_to_offsets(demand)

    @arrow_udf("sequence_id long, offset long")
    def find_slot(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        slot_idx = length_starts[lengths.to_numpy()] + ranks.to_numpy()
        run_idx = run_starts.searchsorted(slot_idx, side="right") - 1
        repeat_idx, seq_idx = np.divmod(
            slot_idx - run_starts[run_idx], num_sequences[run_idx]
        )
        fields = [
            first_seq_ids[run_idx] + seq_idx,
            offsets[run_idx] + repeat_idx * sizes[run_idx],
        ]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    return find_slot(length, rank)
