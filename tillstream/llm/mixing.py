"""Mix data sources according to target weights, with a cap on the number of epochs per source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillstream.llm.rows import ROW_COLUMN, nest, source_key, unnest
from tillstream.operators.ordered import assign_range_blocks, with_prefix_sums
from tillstream.sources.workspace import materialize


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, ordering sources by code point with nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .select("source", source_key().alias("key"), lit(1).alias("sources"))
    )
    ranked = with_prefix_sums(
        assign_range_blocks(sources, "key"), [], ["key"], ["sources"]
    )
    weight_idx = (col("sources_before") % len(cycle)).cast("int")
    return ranked.select(
        "source", lit([float(weight) for weight in cycle])[weight_idx].alias("weight")
    )


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: int,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan with one row per `source` that determines how often its documents are sampled.

    `doc_sizes` has `doc_id`, `source` and `size`; `weights` has `source` and `weight`. A total of `budget`
    times the corpus size is allocated to sources by weight. Each `target` is capped at `max_epochs` times
    `source_size`, and the excess is redistributed by weight until no source exceeds its cap.

    Each source contributes `epochs` full passes. The remainder of its target is filled by sampling documents
    once more in seeded hash order up to `last_draw`, which misses the target by at most half a document.
    The cumulative sum is computed per block, so no task sorts an entire source.

    Null is treated as a separate source. Null or negative sizes and weights count as 0, as do missing weights.
    Rows with the same `doc_id` (including null) each add their size and get the same number of copies.
    """
    if budget < 0 or max_epochs < 1 or max_epochs != int(max_epochs):
        raise ValueError(
            "budget must not be negative, and max_epochs must be a whole number from 1"
        )
    sample_key = _sampling_hash(lit(seed), col("doc_id"))
    size = greatest("size", lit(0)).cast("long")
    docs = doc_sizes.select(
        "source",
        source_key().alias("key"),
        sample_key.alias("draw"),
        size.alias("size"),
    )
    source_weights = weights.groupBy(source_key().alias("key")).agg(
        F.sum("weight").alias("weight")
    )
    sources = (
        docs.groupBy("key", "source")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "key", "left")
    )
    sources = materialize(
        sources.withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )

    targets = sources.withColumn("target", _water_fill(sources, budget, max_epochs))
    targets = targets.withColumn(
        "epochs", zeroifnull(floor(try_divide("target", "source_size")))
    )
    remainder = col("target") - col("epochs") * col("source_size")

    sampling_units = docs.groupBy("key", "draw").agg(F.sum("size").alias("size"))
    cumulative = with_prefix_sums(
        assign_range_blocks(sampling_units, "key", "draw"), ["key"], ["draw"], ["size"]
    )
    sampled = cumulative.join(targets, "key").filter(
        col("size_before") + col("size") / 2 < remainder
    )
    plan = targets.join(
        sampled.groupBy("key").agg(F.max("draw").alias("last_draw")), "key", "left"
    )
    columns = [
        "source",
        "source_size",
        "weight",
        "target",
        "epochs",
        "last_draw",
        lit(seed).alias("seed"),
    ]
    return materialize(plan.select(*columns))


def with_copy_counts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add `copies`, the number of times the row appears in the mix, and its source's `source_size` and `target`.

    Sources missing from the plan get 0 copies and nulls in the other two columns.
    """
    output_columns = {name: col(name) for name in ("source_size", "target", "copies")}
    return unnest(_join_plan(docs, plan), **output_columns)


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed dataset, with each row repeated unchanged as many times as the plan specifies."""
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return unnest(_join_plan(docs, plan).withColumn("repeat", repeats))


def _join_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Join documents to the plan and compute `copies`.

    The plan is materialized, so Spark broadcasts it if it is small and otherwise splits skewed partitions.
    """
    joined = nest(docs, key=source_key()).join(
        plan.withColumn("key", source_key()), "key", "left"
    )
    has_extra_copy = _sampling_hash(col("seed"), col(ROW_COLUMN)["doc_id"]) <= col(
        "last_draw"
    )
    return joined.withColumn(
        "copies", zeroifnull("epochs") + when(has_extra_copy, 1).otherwise(0)
    )


def _sampling_hash(seed: Column, doc_id: Column) -> Column:
    return xxhash64(lit("mix"), seed, doc_id)


def _water_fill(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Compute each source's target by water-filling: clamp sources to their caps and redistribute the excess.

    The level (target per unit of weight) only increases, so the loop ends once an iteration caps no new
    source. Each iteration runs one aggregation over `sources`.
    """
    cap = col("source_size").cast("double") * max_epochs
    level = 0.0
    prev_num_capped = -1
    while True:
        capped = col("weight") * level > cap
        num_capped, total_size, capped_size, uncapped_weight = sources.agg(
            count_if(capped),
            F.sum("source_size"),
            F.sum(when(capped, cap)),
            F.sum(when(~capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return least(cap, col("weight") * level)
        level = (budget * total_size - (capped_size or 0)) / uncapped_weight
        prev_num_capped = num_capped
