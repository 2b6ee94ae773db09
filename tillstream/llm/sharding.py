"""Stratified sharding: shuffled shards with equal row counts that preserve the corpus's source distribution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    lit,
    row_number,
    struct,
    xxhash64,
)

from tillstream.llm.rows import ROW_COLUMN, nest, source_key, unnest
from tillstream.operators.joins import look_up
from tillstream.operators.ordered import assign_range_blocks, with_prefix_sums
from tillstream.sources.workspace import materialize


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add zero-based `shard` and `slot` (position in the shard) columns. Shard sizes differ by at most one row.

    Rows are shuffled within each `source` by a seeded hash of `doc_id`. Row r of n gets the fractional
    position (r + 1/2) / n in a global ordering, which is split into equal ranges. Sources are represented
    proportionally in any range of that ordering, and therefore in any shard or range of slots.

    Null is treated as a separate source. Duplicate rows each get a slot. With fewer rows than shards, some
    shards are empty. Both rankings are computed in blocks, so no task sorts an entire source. All input
    columns are preserved; `write_shards` shuffles large columns fewer times.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    hashed = materialize(
        nest(
            docs, stratum=source_key(), draw=xxhash64(lit(seed), "doc_id"), rows=lit(1)
        )
    )
    ranked = with_prefix_sums(
        assign_range_blocks(hashed, "stratum", "draw"), ["stratum"], ["draw"], ["rows"]
    )

    fraction = ((col("rows_before") + col("phase")) / col("rows_total")).alias(
        "fraction"
    )
    positioned = materialize(
        look_up(ranked, _compute_source_phases(hashed), ["stratum"]).select(
            ROW_COLUMN, "stratum", "rows", fraction
        )
    )
    sort_keys = ["fraction", "stratum"]
    interleaved = with_prefix_sums(
        assign_range_blocks(positioned, *sort_keys), [], sort_keys, ["rows"]
    )

    shard = call_function("div", col("rows_before") * num_shards, col("rows_total"))
    shard_start = call_function(
        "div", shard * col("rows_total") + (num_shards - 1), lit(num_shards)
    )
    return unnest(
        interleaved, shard=shard.cast("int"), slot=col("rows_before") - shard_start
    )


def write_shards(
    docs: DataFrame, path: str, num_shards: int, seed: int = 0, file_rows: int = 100_000
) -> None:
    """Shard the documents with `assign_shards` and write them to new `shard=N/part=M` partitions under `path`.

    Each part is a single sorted file with up to `file_rows` consecutive slots.
    """

    def with_duplicate_index(df: DataFrame) -> DataFrame:
        """Number rows with the same id and source, so each joins to exactly one shard assignment."""
        return df.withColumn(
            "repeat",
            row_number().over(Window.partitionBy("identity").orderBy("identity")),
        )

    doc_key = struct("doc_id", "source")
    assignments = assign_shards(docs.select("doc_id", "source"), num_shards, seed)
    assignments = with_duplicate_index(
        assignments.select(doc_key.alias("identity"), "shard", "slot")
    )
    joined = with_duplicate_index(nest(docs, identity=doc_key)).join(
        assignments, ["identity", "repeat"]
    )
    part = call_function("div", col("slot"), lit(file_rows))
    sharded = unnest(joined, shard=col("shard"), part=part, slot=col("slot"))
    sorted_docs = sharded.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_docs.write.partitionBy("shard", "part").parquet(path)


def _compute_source_phases(docs: DataFrame) -> DataFrame:
    """Compute each source's rank offset, `phase`: 0.5, or evenly staggered around 0.5 for equal-sized sources.

    Without staggering, equal-sized sources would tie at the same positions, and many tiny ones would fill whole shards.
    """
    sizes = docs.groupBy("stratum").agg(count("*").alias("size"), lit(1).alias("peers"))
    ranked = with_prefix_sums(
        assign_range_blocks(sizes, "size", "stratum"), ["size"], ["stratum"], ["peers"]
    )
    return ranked.select(
        "stratum", ((col("peers_before") + 0.5) / col("peers_total")).alias("phase")
    )
