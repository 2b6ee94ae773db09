"""Prefix sums, previous-row lookups and exact quantiles for groups of any size.

A window sorts its whole group in one task, which fails when the data is skewed towards one customer,
currency or partition. These operators first assign block IDs that are non-decreasing in sort order.
Windows then run within each block, and one summary row per block carries over the state of earlier blocks.

Throughout this module, `keys` are the grouping columns and must not contain nulls.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tillstream.sources.workspace import materialize

SortOrder = Sequence[Column | str]

BLOCK_COLUMN = "_block"
# When only hot keys are split into blocks, this column flags the rows that belong to them.
HOT_KEY_COLUMN = "_busy"
_CARRY_COLUMN = "_carried"
_COUNTER_BLOCK_BITS = 18


def assign_range_blocks(df: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition rows into blocks of roughly equal size. `order` is the grouping keys, then the sort order.

    Spark samples the data to choose range boundaries, so the result is materialized to keep block IDs stable.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(BLOCK_COLUMN, spark_partition_id())
    )


def assign_counter_blocks(df: DataFrame, counter: Column | str) -> DataFrame:
    """Assign one block per 262,144 consecutive values of a counter such as an offset. Requires no extra pass."""
    return df.withColumn(BLOCK_COLUMN, shiftright(counter, _COUNTER_BLOCK_BITS))


def with_preceding_max(
    blocked_df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the maximum non-null `value` over the group's preceding rows, if any."""
    carry_df = (
        blocked_df.groupBy(*keys, BLOCK_COLUMN)
        .agg(F.max(value).alias(_CARRY_COLUMN))
        .withColumn(
            _CARRY_COLUMN,
            F.max(_CARRY_COLUMN).over(_preceding_rows_window(keys, [BLOCK_COLUMN])),
        )
        .filter(col(_CARRY_COLUMN).isNotNull())
    )
    return _with_running_max(blocked_df, carry_df, keys, order, value, output_col).drop(
        BLOCK_COLUMN
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fields: Sequence[str] = (),
    among: Column | None = None,
    busy: Column | None = None,
) -> DataFrame:
    """Add a `previous` struct with the `order` columns and `fields` of the group's previous row, if any.

    If `among` is given, use the last preceding row that satisfies it, as in an as-of join.

    `busy` is a predicate on the keys that selects hot keys, whose groups are too large for one task. If given,
    only those are split into blocks, and the rest need a single shuffle. The result then includes `BLOCK_COLUMN`
    and `HOT_KEY_COLUMN`, so `with_prefix_sums` can reuse the same blocks and shuffle.
    """
    value = struct(*order, *fields)
    value = value if among is None else when(among, value)
    blocked_df = assign_range_blocks(
        df if busy is None else df.filter(busy), *keys, *order
    )
    # Ranges are contiguous, so only a block's last group can continue into the next block.
    # That leaves one carry-over row per shuffle partition, regardless of the number of groups.
    block_ends = (
        blocked_df.groupBy(BLOCK_COLUMN)
        .agg(F.max(struct(*keys, value.alias(_CARRY_COLUMN))).alias("end"))
        .select(BLOCK_COLUMN, "end.*")
    )
    running_max = F.max(_CARRY_COLUMN).over(
        Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    )
    carry_df = block_ends.withColumn(_CARRY_COLUMN, running_max).withColumn(
        BLOCK_COLUMN, col(BLOCK_COLUMN) + 1
    )
    lagged_df = _with_running_max(
        blocked_df, broadcast(carry_df), keys, order, value, "previous"
    )
    if busy is None:
        return lagged_df.drop(BLOCK_COLUMN)
    # `with_prefix_sums` reads the blocks twice; materialize to avoid recomputing the previous-row lookup.
    hot_df = materialize(lagged_df).withColumn(HOT_KEY_COLUMN, lit(True))
    regular_df = df.filter(~busy).withColumn(
        "previous", F.max(value).over(_preceding_rows_window(keys, order))
    )
    return hot_df.unionByName(
        regular_df.withColumn(HOT_KEY_COLUMN, lit(False)), allowMissingColumns=True
    )


def with_prefix_sums(
    blocked_df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `<column>_before` and `<column>_total` for each column in `value_cols`, which must be non-null.

    These hold the column's sum over the group's preceding rows (0 if none) and over the whole group.
    Groups where `HOT_KEY_COLUMN` is false use a plain window, without blocks or carry-over.
    """
    block_keys = [*keys, BLOCK_COLUMN]

    def sum_over(suffix: str, window: WindowSpec) -> list[Column]:
        return [
            zeroifnull(F.sum(column).over(window)).alias(column + suffix)
            for column in value_cols
        ]

    if HOT_KEY_COLUMN in blocked_df.columns:
        hot_df = blocked_df.filter(col(HOT_KEY_COLUMN)).drop(HOT_KEY_COLUMN)
        regular_df = blocked_df.filter(~col(HOT_KEY_COLUMN)).drop(
            HOT_KEY_COLUMN, BLOCK_COLUMN
        )
        group_sums = [
            *sum_over("_before", _preceding_rows_window(keys, order)),
            *sum_over("_total", Window.partitionBy(*keys)),
        ]
        return with_prefix_sums(hot_df, keys, order, value_cols).unionByName(
            regular_df.select("*", *group_sums)
        )

    carry_df = (
        blocked_df.groupBy(*block_keys)
        .agg(*[F.sum(column).alias(column) for column in value_cols])
        .select(
            *block_keys,
            *sum_over(_CARRY_COLUMN, _preceding_rows_window(keys, [BLOCK_COLUMN])),
            *sum_over("_total", Window.partitionBy(*keys)),
        )
    )
    return (
        blocked_df.select(
            "*", *sum_over("_before", _preceding_rows_window(block_keys, order))
        )
        .join(carry_df, block_keys)
        .withColumns(
            {
                f"{column}_before": col(f"{column}_before")
                + col(column + _CARRY_COLUMN)
                for column in value_cols
            }
        )
        .drop(BLOCK_COLUMN, *[column + _CARRY_COLUMN for column in value_cols])
    )


def compute_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return a frequency table for `quantile`, with one row per group and distinct value of `value_col`.

    `weight` counts the rows with that value, `weight_before` the group's rows with smaller values and
    `weight_total` the whole group. Null values have zero weight. `aggregates` are computed at the same grain.
    """
    counts = df.groupBy(*keys, value_col).agg(
        count(value_col).alias("weight"), *aggregates
    )
    return with_prefix_sums(
        assign_range_blocks(counts, *keys, value_col), keys, [value_col], ["weight"]
    )


def quantile(value_col: str, probability: Fraction) -> Column:
    """Aggregate `compute_distribution` output to the nearest-rank quantile, at position ceil(n * probability)."""
    cumulative_weight = col("weight_before") + col("weight")
    return F.min(
        when(
            cumulative_weight * probability.denominator
            >= col("weight_total") * probability.numerator,
            col(value_col),
        )
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `rank_col`. Null keys are allowed here.

    Spark keeps only `k` rows per group in each task before it shuffles, so large groups are safe
    for any `k` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000 by default).
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    return df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ).filter(col(rank_col) <= k)


def _with_running_max(
    blocked_df: DataFrame,
    carry_df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    block_keys = [*keys, BLOCK_COLUMN]
    return (
        blocked_df.withColumn(
            output_col, F.max(value).over(_preceding_rows_window(block_keys, order))
        )
        .join(carry_df, block_keys, "left")
        .withColumn(output_col, greatest(output_col, _CARRY_COLUMN))
        .drop(_CARRY_COLUMN)
    )


def _preceding_rows_window(keys: Sequence[str], order: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
