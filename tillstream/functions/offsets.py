"""Predicates on message offsets, built from literals so that file scans can use them for data skipping."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def partition_predicate(
    conditions: Mapping[tuple[str, int], Column], others: bool
) -> Column:
    """Build a predicate that applies the condition for a message's topic and partition, defaulting to `others`.

    Partitions are matched by binary search. This needs few comparisons per row and, unlike
    `NOT IN`, allows files to be skipped using min/max statistics on the partition column.
    """
    conditions_by_topic = defaultdict(dict)
    for (topic, partition), condition in conditions.items():
        conditions_by_topic[topic][partition] = condition
    default = lit(others)
    predicate = ~col("topic").isin(list(conditions_by_topic)) & default
    for topic, topic_conditions in conditions_by_topic.items():
        bounds = {
            partition + 1: default for partition in topic_conditions
        } | topic_conditions
        predicate |= (col("topic") == topic) & _build_binary_search_expr(
            sorted(bounds.items()), default
        )
    return predicate


def within_ranges(ranges: Sequence[tuple[str, int, int, int]]) -> Column:
    """Check whether a message falls in one of the inclusive (topic, partition, first offset, last offset) ranges."""
    conditions = {
        (topic, partition): col("offset").between(first, last)
        for topic, partition, first, last in ranges
    }
    return partition_predicate(conditions, others=False)


def _build_binary_search_expr(
    bounds: Sequence[tuple[int, Column]], default: Column
) -> Column:
    """Select the condition of the last bound at or below a message's partition, or `default` if there is none."""
    if not bounds:
        return default
    mid = len(bounds) // 2
    partition, condition = bounds[mid]
    lower = _build_binary_search_expr(bounds[:mid], default)
    upper = _build_binary_search_expr(bounds[mid + 1 :], condition)
    return ((col("partition") < partition) & lower) | (
        (col("partition") >= partition) & upper
    )
