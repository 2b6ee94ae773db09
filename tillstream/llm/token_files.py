"""Compact binary storage for a tokenized corpus, in ascending `doc_id` order.

Token ids are mapped to their frequency rank, so the 256 most frequent take one byte, and the ranks are
encoded with Stream VByte. The output directory contains three Parquet tables, so writes use Spark's
atomic commits on any storage backend:

- `blocks`: batches of whole documents, with their `control` and `data` bytes, their `doc_ids` and
  `lengths`, their `segment` (file) and their token `offset` within that segment.
- `ranks`: the `token_id` and `frequency` of each `rank`. Ties are broken by token id.
- `segments`: the `start` offset of each segment in the corpus. Written last, as the completion marker.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit
from tokenizers import Tokenizer

from tillstream.llm.arrays import encode_binary_rows, lengths_to_offsets, slices_by_size
from tillstream.llm.stream_vbyte import decode, encode
from tillstream.llm.tokenizing import broadcast_encoder
from tillstream.llm.words import text_batches
from tillstream.session import scoped_settings
from tillstream.sources.workspace import materialize

Batches = Iterator[pa.RecordBatch]

_BLOCK_SCHEMA = "segment int, offset long, doc_ids array<long>, lengths array<long>, control binary, data binary"


def write_token_files(
    docs: DataFrame, path: str, vocab_path: str, end_id: int, block_tokens: int = 2**16
) -> None:
    """Encode each text with the tokenizer at `vocab_path`, append `end_id`, and write to a new directory `path`.

    Null and empty texts encode to just `end_id`. Rows with duplicate ids are all written consecutively,
    and null ids sort first. Empty input produces a directory with no blocks.
    """
    spark = docs.sparkSession
    dtype = np.min_scalar_type(
        max(end_id, *Tokenizer.from_file(vocab_path).get_vocab().values())
    )
    with scoped_settings(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
        tokens = materialize(_tokenize(docs, vocab_path, end_id, dtype))
        ranks = _rank_by_frequency(tokens, dtype)
        spark.createDataFrame(ranks).coalesce(1).write.parquet(f"{path}/ranks")
        sorted_docs = tokens.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "ids"
        )
        _encode_blocks(
            sorted_docs, dtype, ranks["token_id"].to_numpy(), block_tokens
        ).write.parquet(f"{path}/blocks")
    _compute_segment_offsets(
        spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")
    ).write.parquet(f"{path}/segments")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids` (little-endian uint32)."""
    ranks = spark.read.parquet(f"{path}/ranks").toArrow().sort_by("rank")
    rank_to_token = ranks["token_id"].to_numpy().astype("<u4")

    def decode_blocks(batches: Batches) -> Batches:
        for batch in batches:
            for block in batch.to_pylist():
                lengths = np.array(block["lengths"])
                ids = rank_to_token.take(
                    decode(block["control"], block["data"], lengths.sum())
                )
                starts = (
                    block["start"] + block["offset"] + lengths_to_offsets(lengths)[:-1]
                )
                columns = [
                    pa.array(block["doc_ids"], pa.int64()),
                    starts,
                    lengths,
                    encode_binary_rows(ids, lengths),
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", "ids"]
                )

    blocks = (
        spark.read.schema(_BLOCK_SCHEMA)
        .parquet(f"{path}/blocks")
        .join(spark.read.parquet(f"{path}/segments"), "segment")
    )
    return blocks.mapInArrow(
        decode_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )


def _tokenize(
    docs: DataFrame, vocab_path: str, end_id: int, dtype: np.dtype
) -> DataFrame:
    get_encoder = broadcast_encoder(docs.sparkSession, vocab_path, end_id)

    def tokenize(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice, texts in text_batches(batch["text"]):
                ids, lengths = get_encoder().encode(texts)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "ids": encode_binary_rows(ids.astype(dtype), lengths),
                    }
                )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize, "doc_id long, ids binary"
    )


def _iter_token_batches(
    column: pa.Array, dtype: np.dtype, batch_tokens: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (row slice, token ids, document lengths) for batches of about `batch_tokens` tokens."""
    lengths = pc.binary_length(column).to_numpy().astype(np.int64) // dtype.itemsize
    for row_slice in slices_by_size(lengths, batch_tokens):
        yield row_slice, np.frombuffer(
            b"".join(column[row_slice].to_pylist()), dtype=dtype
        ), lengths[row_slice]


def _rank_by_frequency(tokens: DataFrame, dtype: np.dtype) -> pa.Table:
    """Rank the observed token ids by descending frequency. The result is bounded by the vocabulary size."""

    def count_tokens(batches: Batches) -> Batches:
        counts = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for _, ids, _ in _iter_token_batches(batch["ids"], dtype, 2**20):
                updated_counts = np.bincount(ids, minlength=len(counts))
                updated_counts[: len(counts)] += counts
                counts = updated_counts
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "frequency": counts[counts > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_tokens, "token_id long, frequency long"
    )
    totals = (
        partial_counts.groupBy("token_id")
        .agg(F.sum("frequency").alias("frequency"))
        .toArrow()
    )
    ranked = totals.sort_by([("frequency", "descending"), ("token_id", "ascending")])
    return ranked.add_column(0, "rank", pa.array(np.arange(len(ranked))))


def _encode_blocks(
    sorted_docs: DataFrame,
    dtype: np.dtype,
    rank_to_token: np.ndarray,
    block_tokens: int,
) -> DataFrame:
    token_to_rank = np.zeros(rank_to_token.max(initial=0) + 1, dtype="<u4")
    token_to_rank[rank_to_token] = np.arange(len(rank_to_token))

    def encode_partition(batches: Batches) -> Batches:
        segment = pa.array([TaskContext.get().partitionId()], pa.int32())
        offset = 0
        for batch in batches:
            for row_slice, ids, lengths in _iter_token_batches(
                batch["ids"], dtype, block_tokens
            ):
                control, data = encode(token_to_rank.take(ids))
                doc_ids = pa.ListArray.from_arrays(
                    [0, len(lengths)], batch["doc_id"][row_slice]
                )
                columns = [segment, [offset], doc_ids, [lengths], [control], [data]]
                yield pa.record_batch(
                    columns,
                    names=[
                        "segment",
                        "offset",
                        "doc_ids",
                        "lengths",
                        "control",
                        "data",
                    ],
                )
                offset += len(ids)

    return sorted_docs.mapInArrow(encode_partition, _BLOCK_SCHEMA)


def _compute_segment_offsets(blocks: DataFrame) -> DataFrame:
    """Compute each segment's start offset as a running token count. The window has only one row per file."""
    token_count = aggregate(
        "lengths", lit(0).cast("long"), lambda total, length: total + length
    )
    sizes = blocks.groupBy("segment").agg(F.sum(token_count).alias("tokens"))
    return sizes.select(
        "segment",
        (F.sum("tokens").over(Window.orderBy("segment")) - col("tokens")).alias(
            "start"
        ),
    )
