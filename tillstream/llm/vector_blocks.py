"""Blockwise vector search over every pair of query block and vector block.

Neither side is broadcast or collected, so both can scale with the data. Blocks are assigned by hashing
the id, so large numbers of identical vectors do not cause skew.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tillstream.operators.ordered import top_k_per_group
from tillstream.sources.workspace import materialize


class Vectors(NamedTuple):
    """A DataFrame of valid vectors, with its row count and maximum dimensionality."""

    rows: DataFrame
    count: int
    dimensions: int

    @classmethod
    def of(cls, df: DataFrame) -> "Vectors":
        """Build from `df`, dropping rows whose id, vector or any component is null or non-finite.

        Rows are deduplicated by id, keeping the vector that sorts first.
        """
        has_invalid_component = exists(
            "embedding",
            lambda x: x.isNull() | ~(F.abs(x.cast("double")) < float("inf")),
        )
        valid = df.filter(col("vec_id").isNotNull() & ~has_invalid_component)
        deduped = materialize(
            valid.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
        )
        count, dimensions = deduped.agg(F.count("*"), F.max(size("embedding"))).first()
        return cls(deduped, count, dimensions or 0)


class VectorBlock(NamedTuple):
    """Ids in ascending order and a matrix with one row per id. Shorter vectors are zero-padded."""

    ids: np.ndarray
    matrix: np.ndarray


# Yields, for each query in order, the row indices of its top-k candidates in the vector block and their scores.
BlockSearch = Callable[
    [VectorBlock, VectorBlock], Iterator[tuple[np.ndarray, np.ndarray]]
]


def search_in_blocks(
    queries: Vectors,
    vectors: Vectors,
    k: int,
    search: BlockSearch,
    score_type: str,
    block_rows: int,
) -> DataFrame:
    """Return each query's top `k` matches as `query_id`, `rank`, `vec_id` and `score`, breaking ties by lowest id.

    `score_type` (long or double) also sets the numeric type that `search` operates on.
    """
    dtype = np.int64 if score_type == "long" else np.float64
    dimensions = max(queries.dimensions, vectors.dimensions)
    num_query_blocks, num_vector_blocks = (
        max(1, -(-side.count // block_rows)) for side in (queries, vectors)
    )
    num_partitions = int(
        queries.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def search_tile(query_rows: pa.Table, vector_rows: pa.Table) -> pa.Table:
        query_block, vector_block = (
            _block(table, dimensions, dtype) for table in (query_rows, vector_rows)
        )
        matches = [(query_block.ids[:0], vector_block.ids[:0], np.zeros(0, dtype))]
        if len(query_block.ids) and len(vector_block.ids):
            for query_id, (row_indices, scores) in zip(
                query_block.ids, search(query_block, vector_block)
            ):
                top_k = _top_k_indices(scores, k)
                matches.append(
                    (
                        np.full(len(top_k), query_id),
                        vector_block.ids[row_indices[top_k]],
                        scores[top_k],
                    )
                )
        return pa.table(
            [np.concatenate(column) for column in zip(*matches)],
            names=["query_id", "vec_id", "score"],
        )

    def group_by_tile(side: Vectors, query_block: Column, vector_block: Column):
        df = side.rows.withColumn("query_block", query_block).withColumn(
            "vector_block", vector_block
        )
        # Tiles are compute-heavy for their size, so set the partition count to keep AQE from coalescing them.
        return df.repartition(num_partitions, "query_block", "vector_block").groupBy(
            "query_block", "vector_block"
        )

    tiles = group_by_tile(
        queries, _assign_block(num_query_blocks), _explode_block_ids(num_vector_blocks)
    ).cogroup(
        group_by_tile(
            vectors,
            _explode_block_ids(num_query_blocks),
            _assign_block(num_vector_blocks),
        )
    )
    candidates = tiles.applyInArrow(
        search_tile, f"query_id long, vec_id long, score {score_type}"
    )
    ranked = top_k_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _assign_block(num_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _block(table: pa.Table, dimensions: int, dtype: type) -> VectorBlock:
    table = table.sort_by("vec_id")
    matrix = np.zeros((len(table), dimensions), dtype=dtype)
    value_mask = (
        np.arange(dimensions)
        < pc.list_value_length(table["embedding"]).to_numpy()[:, None]
    )
    matrix[value_mask] = pc.list_flatten(table["embedding"]).to_numpy()
    return VectorBlock(table["vec_id"].to_numpy().astype(np.int64), matrix)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores, breaking ties by lowest index."""
    candidates = (
        np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        if len(scores) > k
        else np.arange(len(scores))
    )
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
