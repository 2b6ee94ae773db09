"""Joins for skewed data, where a hot key may account for a large share of the rows."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when, xxhash64

from tillstream.sources.workspace import materialize

_NUM_SALTS = 16
# Counting rows per hash bucket detects hot keys without shuffling every distinct key.
_NUM_BUCKETS = 4096
# Approximate number of rows a task can sort without spilling.
_ROWS_PER_TASK = 250_000


def look_up(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have at most one row per join key.

    The lookup table is materialized first, so Spark knows its actual size and broadcasts it only if it
    is under `spark.sql.autoBroadcastJoinThreshold`. Above that, both sides are plain shuffles, the
    only plan shape in which adaptive query execution (AQE) splits a hot key across tasks. AQE does not
    apply this skew optimization when joining directly to an aggregate.
    """
    return df.join(materialize(lookup_df), list(keys), how)


def with_group_aggregates(
    df: DataFrame,
    key: str,
    groupings: Mapping[tuple[str, ...], Mapping[str, Column]],
    spread_by: str,
) -> DataFrame:
    """Append aggregates over the rows that share a `key`, when there are too many keys to broadcast the results.

    `groupings` maps additional grouping columns, if any, to named aggregates. As in a join, the
    result is null where the key or one of those columns is null.

    All groupings share one shuffle by key, whereas `look_up` would shuffle once per grouping.
    Rows with a null key are salted by the column `spread_by`. Hot keys, which exceed one task's share of
    the rows, bypass the window: there are few of them, so they are aggregated separately and joined back.
    """
    has_key = col(key).isNotNull()
    bucket = when(has_key, pmod(xxhash64(key), lit(_NUM_BUCKETS)))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    num_rows = sum(bucket_sizes.values())
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(num_partitions, math.ceil(num_rows / _ROWS_PER_TASK))
    hot_buckets = [
        idx
        for idx, size in bucket_sizes.items()
        if idx is not None and size - num_rows / _NUM_BUCKETS > num_rows / num_tasks
    ]
    is_hot_key = has_key & bucket.isin(hot_buckets)

    regular_df = df.filter(~is_hot_key).withColumn(
        "_salt", when(~has_key, F.hash(spread_by))
    )
    # AQE coalesces small partitions unless their count is explicit, but never splits partitions for a window.
    regular_df = (
        regular_df.repartition(num_tasks, key, "_salt")
        if num_tasks > num_partitions
        else regular_df.repartition(key, "_salt")
    )
    for extra_keys, aggregates in groupings.items():
        window = Window.partitionBy(key, "_salt", *extra_keys)
        has_all_keys = reduce(
            and_, (col(column).isNotNull() for column in extra_keys), has_key
        )
        regular_df = regular_df.withColumns(
            {
                name: when(has_all_keys, aggregates[name].over(window))
                for name in aggregates
            }
        )
    regular_df = regular_df.drop("_salt")
    if not hot_buckets:
        return regular_df

    hot_df = enriched_hot_df = df.filter(is_hot_key)
    for extra_keys, aggregates in groupings.items():
        lookup_df = hot_df.groupBy(key, *extra_keys).agg(
            *(aggregates[name].alias(name) for name in aggregates)
        )
        enriched_hot_df = look_up(enriched_hot_df, lookup_df, [key, *extra_keys])
    return regular_df.unionByName(enriched_hot_df)


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Perform a high fan-out inner join, salted by the column `spread_by` of `left`.

    Such a join does far more work than its input size suggests, so AQE would coalesce its partitions
    rather than split them. To avoid that, the partition count is fixed and every key is salted.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = left.withColumn(
        "_salt", pmod(F.hash(spread_by), lit(_NUM_SALTS))
    ).repartition(num_partitions, *keys, "_salt")
    replicated = right.withColumn(
        "_salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1)))
    )
    # Force a sort-merge join: the planner's size estimate ignores `explode` and could trigger a broadcast.
    return salted.join(replicated.hint("merge"), [*keys, "_salt"]).drop("_salt")
