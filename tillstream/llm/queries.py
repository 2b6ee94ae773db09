"""Queries that run each operator with production settings on the `documents` or `embeddings` table.

Results contain checksums instead of full texts and token ids. Where a query can be expressed in SQL,
a `.sql` file in this package provides an independent DuckDB reference implementation.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
)

from tillstream.llm.exact_search import quantize, top_inner_products
from tillstream.llm.language_id import identify_language, train_tagger
from tillstream.llm.line_dedup import drop_repeated_lines
from tillstream.llm.lm_scoring import score_documents
from tillstream.llm.mixing import cyclic_weights, plan_mix, with_copy_counts
from tillstream.llm.packing import chunk_documents, pack_chunks
from tillstream.llm.prefix_forest import nearest_neighbours
from tillstream.llm.sharding import assign_shards
from tillstream.llm.simhash import near_duplicate_groups
from tillstream.llm.token_files import read_token_files, write_token_files
from tillstream.llm.tokenizing import vocabulary_file
from tillstream.llm.words import word_count
from tillstream.sources.workspace import OutputFolder, materialize

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
LINE_MIN_DOCUMENTS = 10
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
SHARDS, ROW_OVERHEAD_BYTES = 40, 16
NEIGHBOURS, QUERY_SPACING = 5, 50


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `vec_id` and `embedding` from the embeddings table."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", "embedding"
    )


def statement(name: str) -> str:
    """Load the DuckDB query from `<name>.sql`."""
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and token id checksum."""
    path = OutputFolder(spark, output_dir).path("tokens")
    write_token_files(
        documents(spark, data_dir), path, vocabulary_file(VOCABULARY), end_id=2
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in at least ten documents, and return line counts and a hash of the remaining text."""
    deduped = drop_repeated_lines(
        documents(spark, data_dir).select("doc_id", "text"), LINE_MIN_DOCUMENTS
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% marked `held_out` are excluded from training."""
    docs = documents(spark, data_dir).withColumn("held_out", _assign_fold(4) == 2)
    tagger = train_tagger(docs.filter(~col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), tagger).drop(
        "text"
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 integer inner products for every 50th vector, with a quantization step of 1/256."""
    vectors = embeddings(spark, data_dir).withColumn(
        "embedding", quantize(col("embedding"), 256)
    )
    return top_inner_products(
        vectors.filter(col("vec_id") % QUERY_SPACING == 0), vectors, NEIGHBOURS
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's trigram log10 probability. The 10% marked `held_out` are excluded from training."""
    scores = score_documents(documents(spark, data_dir), training=_assign_fold(10) != 0)
    held_out = (~col("trained")).alias("held_out")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(
        documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return the position of each document chunk."""
    return pack_documents(documents(spark, data_dir))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 5 approximate nearest neighbours by cosine similarity for every 50th vector, using the prefix forest."""
    vectors = embeddings(spark, data_dir)
    return nearest_neighbours(
        vectors.filter(col("vec_id") % QUERY_SPACING == 0), vectors, NEIGHBOURS
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards and return each document's shard, slot, size and checksum.

    `law` is the balancing criterion, here row count. Adding a shard requires a full reshard under
    this criterion, so `grown_shard` is null.
    """
    content = coalesce("text", lit("")).cast("binary")
    size = octet_length(content).cast("long") + ROW_OVERHEAD_BYTES
    summary_columns = [
        "doc_id",
        "source",
        size.alias("size"),
        crc32(content).alias("text_crc32"),
    ]
    sharded = assign_shards(documents(spark, data_dir).select(*summary_columns), SHARDS)
    balance_criterion = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_criterion, "shard", "slot", grown_shard
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    doc_sizes = compute_word_counts(documents(spark, data_dir))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return with_copy_counts(doc_sizes, plan_standard_mix(doc_sizes)).select(
        "doc_id", "size", "source_size", "target", sampled_words
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Chunk and pack `docs` with end-of-document id 0, replacing each chunk's token ids with a checksum."""
    chunks = chunk_documents(
        docs, vocabulary_file(VOCABULARY), end_id=0, capacity=SEQUENCE_TOKENS
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def compute_word_counts(docs: DataFrame) -> DataFrame:
    """Materialize `doc_id`, `source` and `size` (word count), so the texts are scanned only once."""
    return materialize(
        docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    )


def plan_standard_mix(doc_sizes: DataFrame) -> DataFrame:
    """Plan a mix with cyclic source weights 5, 2 and 1, a budget of 1.5x the corpus and at most two epochs."""
    return plan_mix(
        doc_sizes, cyclic_weights(doc_sizes, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
