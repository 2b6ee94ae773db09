"""Score documents with an n-gram language model trained on the corpus itself.

The model is unpruned, so it grows with the corpus and always stays distributed. Documents are grouped
into blocks. Each block sends its distinct n-grams and their local training counts to the shard that
owns their hash range, and receives the global counts. It then builds the reachable states and arcs of
the backoff automaton and uses them to score its texts.

Each block emits an n-gram once regardless of its frequency, and each task receives data from a bounded
number of blocks, which avoids skew from hot keys.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from xxhash import xxh64_intdigest

from tillstream.llm.arrays import (
    decode_binary_rows,
    compress_integers,
    decompress_integers,
    distinct_hashes,
    lengths_to_offsets,
)
from tillstream.llm.backoff_automaton import (
    END_TOKEN,
    BackoffAutomaton,
    SmoothingParams,
    TokenStream,
)
from tillstream.llm.count_exchange import (
    REQUEST_SCHEMA,
    TOTAL_COUNT_DTYPE,
    resolve_count_requests,
    build_count_requests,
)
from tillstream.llm.words import split_words, text_batches
from tillstream.session import scoped_settings
from tillstream.sources.workspace import materialize

Batches = Iterator[pa.RecordBatch]

_SHARD_TOKENS = 2**20
# Hashes dominate the shuffle volume, so clean up each n-gram order's shuffle files before starting the next.
_COUNTING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_SCORES_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double"


def score_documents(
    docs: DataFrame,
    training: Column,
    order: int = 3,
    additive: float = 0.1,
    interpolation: float = 30.0,
    block_bytes: int = 3 * 2**20,
    fan_in: int = 2**16,
) -> DataFrame:
    """Score every document with a model trained on the rows that match the `training` predicate.

    Tokens are ASCII-lowercased words followed by an end token; a null or empty text has only the end token.
    The output columns are `doc_id`, `trained`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens` (corpus total), `base_score` (unigram log10 probability) and `score` (log10 probability
    under the model of the given `order`). `additive` is added to each word count, and a larger
    `interpolation` gives more weight to lower orders. N-grams are identified by 64-bit hashes.

    Duplicate rows are counted and scored separately. With no training rows, every token maps to the
    unknown word and both scores are 0. `block_bytes` and `fan_in` (the maximum number of blocks whose
    counts are aggregated together) bound task memory and do not affect the results.
    """
    if order < 1 or additive <= 0 or interpolation <= 0:
        raise ValueError("order, additive and interpolation must be positive")
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    spark = docs.sparkSession
    texts = docs.select(
        col("doc_id").cast("long"),
        "text",
        coalesce(training, lit(False)).alias("trained"),
    )
    blocks = materialize(_encode_blocks(texts, block_bytes))
    totals = blocks.agg(count("*"), F.sum("n_tokens"), F.sum("train_tokens")).first()
    num_blocks, num_tokens, train_tokens = (total or 0 for total in totals)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(num_partitions, -(-num_tokens // _SHARD_TOKENS))

    def count_ngrams(n: int) -> DataFrame:
        return resolve_count_requests(
            _build_ngram_requests(blocks, n, num_shards), num_blocks, fan_in
        ).withColumn("n", lit(n))

    with scoped_settings(spark, _COUNTING_CONF):
        count_dfs = [materialize(count_ngrams(n)) for n in range(1, order + 1)]
    vocab_size = count_dfs[0].agg(F.sum("types")).first()[0] or 0
    smoothing = SmoothingParams(train_tokens, vocab_size, additive, interpolation)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        stream, responses = _decode_token_stream(block, 0), responses.sort_by("shard")
        encoded_counts = [
            responses["counts"].filter(pc.equal(responses["n"], n))
            for n in range(1, order + 1)
        ]
        counts = [
            decode_binary_rows(encoded.combine_chunks(), TOTAL_COUNT_DTYPE)[0]
            for encoded in encoded_counts
        ]
        automaton = BackoffAutomaton(stream, counts, smoothing)
        lengths = stream.text_lengths()

        def sum_per_doc(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, lengths_to_offsets(lengths)[:-1])

        return pa.table(
            {
                "doc_id": block["doc_ids"][0].values,
                "trained": block["trained"][0].values,
                "n_tokens": lengths,
                "n_known": sum_per_doc(
                    np.sign(automaton.word_counts).take(stream.tokens)
                ),
                "base_score": sum_per_doc(
                    np.log10(smoothing.unigram(automaton.word_counts)).take(
                        stream.tokens
                    )
                ),
                "score": sum_per_doc(automaton.read(stream.tokens)),
            }
        )

    grouped = [
        df.repartition(num_partitions, "block").groupBy("block")
        for df in (blocks, reduce(DataFrame.union, count_dfs))
    ]
    scores = grouped[0].cogroup(grouped[1]).applyInArrow(score_block, _SCORES_SCHEMA)
    return scores.withColumn("train_tokens", lit(train_tokens).cast("long"))


def _encode_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block of whole documents, with tokens dictionary-encoded against a per-block vocabulary."""

    def encode(batches: Batches) -> Batches:
        blocks = (
            (batch[rows], chunk)
            for batch in batches
            for rows, chunk in text_batches(batch["text"], block_bytes)
        )
        for block_id, (rows, block_texts) in enumerate(
            blocks, start=TaskContext.get().partitionId() << 32
        ):
            words, offsets = split_words(pc.ascii_lower(block_texts))
            encoded = words.cast(pa.binary()).dictionary_encode()
            # Index 0 is the end token, represented by the empty string because no real word is empty.
            vocab = [b"", *encoded.dictionary.to_numpy(zero_copy_only=False)]
            tokens = np.insert(encoded.indices.to_numpy() + 1, offsets[1:], END_TOKEN)
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "doc_ids": pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"]),
                    "trained": pa.ListArray.from_arrays(
                        [0, len(rows)], rows["trained"]
                    ),
                    "hashes": [
                        np.fromiter(map(xxh64_intdigest, vocab), dtype="<u8").tobytes()
                    ],
                    "tokens": [compress_integers(tokens)],
                    "n_tokens": [len(tokens)],
                    "train_tokens": [
                        (np.diff(offsets) + 1)
                        @ rows["trained"].to_numpy(zero_copy_only=False)
                    ],
                }
            )

    payload_schema = (
        "doc_ids array<long>, trained array<boolean>, hashes binary, tokens binary"
    )
    return texts.mapInArrow(
        encode, f"block long, {payload_schema}, n_tokens long, train_tokens long"
    )


def _decode_token_stream(blocks: pa.Table | pa.RecordBatch, row: int) -> TokenStream:
    hashes = np.frombuffer(blocks["hashes"][row].as_py(), dtype="<u8")
    return TokenStream(decompress_integers(blocks["tokens"][row].as_py()), hashes)


def _build_ngram_requests(blocks: DataFrame, n: int, num_shards: int) -> DataFrame:
    """Build count requests from each block's distinct n-gram hashes and their counts in its training texts."""

    def build_requests(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(len(batch)):
                stream = _decode_token_stream(batch, row)
                is_train = np.repeat(
                    batch["trained"][row].values.to_numpy(zero_copy_only=False),
                    stream.text_lengths(),
                )
                *_, (positions, keys) = stream.ngrams(n)
                keys, _, inverse = distinct_hashes(keys)
                counts = np.bincount(inverse[is_train[positions]], minlength=len(keys))
                yield build_count_requests(
                    batch["block"][row].as_py(), keys, counts, num_shards
                )

    return blocks.select("block", "trained", "hashes", "tokens").mapInArrow(
        build_requests, REQUEST_SCHEMA
    )
