"""Match 64-bit fingerprints within a Hamming distance using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each fingerprint is split into segments, and each segment keys one hash table. Two fingerprints that are close
overall are very close in at least one segment, so probing a small Hamming ball per table finds every match.

Each table is partitioned into cells by key prefix, and skewed cells are split into several blocks.
Spark enumerates the prefix bits of the ball by joining each block to its neighbouring cells. The task
that processes a block pair enumerates the remaining bits.
"""

import math
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from tillstream.llm.arrays import lengths_to_offsets, slices_by_size, concat_ranges
from tillstream.sources.workspace import materialize

_MAX_RADIUS = 2
_PAIRS_PER_BATCH = 2**20


class Segment(NamedTuple):
    """A range of `width` bits starting at bit `shift`, searched within Hamming distance `radius`."""

    shift: int
    width: int
    radius: int


def plan_segments(max_distance: int) -> list[Segment]:
    """Choose segments so that any pair within `max_distance` is within the radius of at least one segment."""
    count = max(2, math.ceil((max_distance + 1) / (_MAX_RADIUS + 1)))
    bounds = [64 * i // count for i in range(count + 1)]
    segments = [
        Segment(bounds[i], bounds[i + 1] - bounds[i], (max_distance - i) // count)
        for i in range(count)
    ]
    return [segment for segment in segments if segment.radius >= 0]


def hamming_ball(width: int, radius: int) -> list[int]:
    """Return every XOR mask that flips up to `radius` of `width` bits."""
    return [
        sum(1 << bit for bit in bits)
        for flips in range(radius + 1)
        for bits in combinations(range(width), flips)
    ]


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Return edges (`source`, `target`) that span the connected components of matching `fingerprint` values.

    Every match is found and verified, but each block pair emits only a spanning forest of its matches.
    This keeps the output from growing quadratically with the size of a near-duplicate cluster.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    segments = plan_segments(max_distance)
    # Target at most half a block per cell on average, so that only skewed cells are split.
    cell_bits = min(
        (2 * distinct.count() // block_rows).bit_length(),
        *(segment.width for segment in segments),
    )

    prefixes = [
        shiftrightunsigned("fingerprint", s.shift + s.width - cell_bits)
        for s in segments
    ]
    cells = array(*[prefix.bitwiseAND(2**cell_bits - 1) for prefix in prefixes])
    entries = distinct.select("fingerprint", posexplode(cells).alias("segment", "cell"))
    cell_sizes = materialize(
        entries.groupBy("segment", "cell").agg(
            ceil(F.count("*") / block_rows).alias("parts")
        )
    )
    blocks = materialize(
        entries.join(cell_sizes, ["segment", "cell"])
        .groupBy(
            "segment", "cell", pmod(xxhash64("fingerprint"), "parts").alias("part")
        )
        .agg(collect_list("fingerprint").alias("table"))
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment_idx, prefix_distance, probes, table in zip(*batch.columns):
                shift, width, radius = segments[segment_idx.as_py()]
                suffix = Segment(
                    shift, width - cell_bits, radius - prefix_distance.as_py()
                )
                sides = [
                    side.values.to_numpy().view(np.uint64) for side in (probes, table)
                ]
                source, target = _spanning_forest(*sides, suffix, max_distance)
                yield pa.record_batch(
                    {"source": source.view(np.int64), "target": target.view(np.int64)}
                )

    pairs = _candidate_block_pairs(
        blocks, cell_sizes, [hamming_ball(cell_bits, s.radius) for s in segments]
    )
    probe_inputs = pairs.select(
        "segment", bit_count("flips").alias("flipped"), "probes", "table"
    )
    return probe_inputs.mapInArrow(find_edges, "source long, target long")


def _candidate_block_pairs(
    blocks: DataFrame, cell_sizes: DataFrame, balls: list[list[int]]
) -> DataFrame:
    """Return block pairs (`probes`, `table`) whose cells differ by a mask (`flips`) in their segment's Hamming ball."""
    num_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    flips = explode(array(*[lit(np.array(ball)) for ball in balls])[col("segment")])
    pair_keys = (
        blocks.select(
            "segment",
            col("cell").alias("own_cell"),
            col("part").alias("own_part"),
            flips.alias("flips"),
        )
        .withColumn("cell", col("own_cell").bitwiseXOR(col("flips")))
        .join(cell_sizes.hint("merge"), ["segment", "cell"])
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        .where(array("own_cell", "own_part") <= array("cell", "part"))
    )
    probe_blocks = blocks.toDF("segment", "own_cell", "own_part", "probes")
    # The planner ignores row growth from `explode`, so stop it broadcasting the pairs or coalescing their partitions.
    probes = pair_keys.join(
        probe_blocks.hint("merge"), ["segment", "own_cell", "own_part"]
    )
    return probes.repartition(num_partitions, "segment", "cell", "part").join(
        blocks.hint("merge"), ["segment", "cell", "part"]
    )


def _spanning_forest(
    probes: np.ndarray, table: np.ndarray, segment: Segment, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Match two blocks and return an edge from each non-root fingerprint to the smallest one in its component."""
    nodes, node_ids = np.unique(np.concatenate([probes, table]), return_inverse=True)
    roots = np.arange(len(nodes))
    for probe_idx, table_idx in _probe_table(probes, table, segment):
        is_match = (
            np.bitwise_count(probes[probe_idx] ^ table[table_idx]) <= max_distance
        )
        roots = _union_sets(
            roots,
            node_ids[probe_idx[is_match]],
            node_ids[len(probes) + table_idx[is_match]],
        )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]


def _probe_table(
    probes: np.ndarray, table: np.ndarray, segment: Segment
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (probe, table) indices whose segment values are within the segment's radius."""
    probe_keys, table_keys = (
        side >> segment.shift & 2**segment.width - 1 for side in (probes, table)
    )
    keys, sizes = np.unique(table_keys, return_counts=True)
    buckets = pd.Index(keys)
    starts = lengths_to_offsets(sizes)
    order = np.argsort(table_keys)
    ball = np.array(hamming_ball(segment.width, segment.radius), dtype=np.uint64)
    for masks in np.array_split(ball, 1 + len(ball) * len(probes) // _PAIRS_PER_BATCH):
        hits = buckets.get_indexer((masks[:, None] ^ probe_keys).ravel())
        probe_idx = np.flatnonzero(hits >= 0) % len(probes)
        hits = hits[hits >= 0]
        for batch in slices_by_size(sizes[hits], _PAIRS_PER_BATCH):
            yield np.repeat(probe_idx[batch], sizes[hits[batch]]), order[
                concat_ranges(starts[hits[batch]], sizes[hits[batch]])
            ]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each (`left`, `right`) pair and return every node's root, the smallest member of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots
