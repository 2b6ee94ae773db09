"""Approximate nearest neighbour search by cosine similarity using an LSH Forest (Bawa, Condie and Ganesan, 2005).

Each tree hashes a vector to a long signature with one bit per random hyperplane. Closer vectors tend
to share longer prefixes, so the hash length does not need to be tuned to the data.
"""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    exists,
    lit,
    sqrt,
    transform,
    try_divide,
    zeroifnull,
)

from tillstream.llm.arrays import concat_ranges
from tillstream.llm.exact_search import top_inner_products
from tillstream.llm.vector_blocks import VectorBlock, Vectors, search_in_blocks

HASH_BITS = 48


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    trees: int = 128,
    effort: float = 1.7,
    seed: int = 0,
    block_rows: int = 16384,
) -> DataFrame:
    """Return each query's `k` approximate nearest neighbours (or all vectors, if fewer), excluding its own id.

    The output columns are `query_id`, `rank` (1-based), `vec_id` and `score`, the exact cosine similarity in
    double precision; ties go to the smaller id. Every vector is indexed, with one forest per block. For n
    vectors, each query retrieves at least `effort * n ** (5 / 6)` candidates, the same fraction of each block.
    The default gives recall above 0.9 on unclustered 64-dimensional data. Clustered embeddings need a lower
    `effort`; use `measure_recall` to tune it.

    Shorter vectors are zero-padded. Rows are skipped if their vector is zero, or if their id, vector or
    any component is null or not finite. Rows with the same id are deduplicated by keeping the vector
    that sorts first.
    """
    query_set, corpus = (
        Vectors.of(df.filter(exists("embedding", lambda x: x != 0)))
        for df in (queries, vectors)
    )
    candidate_fraction = effort * max(corpus.count, 1) ** (-1 / 6)

    def search_block(
        probes: VectorBlock, block: VectorBlock
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        forest = PrefixForest(hash_strings(block.matrix, trees, seed))
        # Request one extra candidate, since the query may match itself.
        min_candidates = max(k, math.ceil(candidate_fraction * len(block.ids))) + 1
        norms = _l2_norms(block.matrix)
        for query_id, query, signatures in zip(
            probes.ids, probes.matrix, hash_strings(probes.matrix, trees, seed).T
        ):
            rows = forest.candidates(signatures, min_candidates)
            rows = rows[block.ids[rows] != query_id]
            # Unlike a matrix product, this sums every row in the same order, so equal vectors tie exactly.
            dot_products = (block.matrix.take(rows, axis=0) * query).sum(axis=1)
            yield rows, dot_products / (norms[rows] * _l2_norms(query))

    return search_in_blocks(query_set, corpus, k, search_block, "double", block_rows)


def measure_recall(
    results: DataFrame, queries: DataFrame, vectors: DataFrame, k: int
) -> float | None:
    """Return the recall@k of `results` for `queries`, or None if there are no true neighbours.

    This runs an exact search, so pass only a sample of the queries on a large corpus.
    """

    def normalize(df: DataFrame) -> DataFrame:
        norm = sqrt(aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
        non_zero = df.withColumn("length", norm).filter(col("length") > 0)
        return non_zero.withColumn(
            "embedding", transform("embedding", lambda x: try_divide(x, "length"))
        )

    retrieved = results.select("query_id", "vec_id", lit(1).alias("listed"))
    ground_truth = top_inner_products(normalize(queries), normalize(vectors), k)
    return (
        ground_truth.join(retrieved, ["query_id", "vec_id"], "left")
        .agg(avg(zeroifnull("listed")))
        .first()[0]
    )


def hash_strings(matrix: np.ndarray, trees: int, seed: int) -> np.ndarray:
    """Return each vector's LSH signature as an integer, one row per tree, with the tree index in the high bits."""
    unit_vectors = (matrix / _l2_norms(matrix)[:, None]).astype(np.float32)
    rng = np.random.default_rng(seed)
    packed = np.zeros((trees, len(matrix), 8), dtype=np.uint8)
    for tree in range(trees):
        hyperplanes = rng.standard_normal(
            (matrix.shape[1], HASH_BITS), dtype=np.float32
        )
        packed[tree, :, : HASH_BITS // 8] = np.packbits(
            unit_vectors @ hyperplanes > 0
        ).reshape(len(matrix), -1)
    return packed.view("<i8")[:, :, 0] | np.arange(trees)[:, None] << HASH_BITS


class PrefixForest:
    """An LSH Forest stored as concatenated sorted arrays, one per tree. Signatures sharing a prefix are contiguous."""

    def __init__(self, signatures: np.ndarray) -> None:
        order = np.argsort(signatures, axis=1)
        self._size = signatures.shape[1]
        self._strings = np.take_along_axis(signatures, order, axis=1).ravel()
        self._rows = order.astype(np.int32).ravel()

    def descend(self, signatures: np.ndarray) -> np.ndarray:
        """Return, per tree, the longest common prefix length between the query's signature and any indexed one."""
        positions = self._strings.searchsorted(signatures)
        tree_starts = np.arange(len(signatures)) * self._size
        adjacent = np.clip(
            [positions - 1, positions], tree_starts, tree_starts + self._size - 1
        )
        _, suffix_bits = np.frexp((self._strings[adjacent] ^ signatures).min(axis=0))
        return HASH_BITS - suffix_bits

    def candidates(self, signatures: np.ndarray, min_candidates: int) -> np.ndarray:
        """Collect distinct rows, ascending all trees synchronously from the deepest match until `min_candidates`."""
        depths = self.descend(signatures)
        low = self._strings.searchsorted(signatures)
        high = low.copy()
        is_candidate = np.zeros(self._size, dtype=bool)
        for depth in range(depths.max(), -1, -1):
            trees = np.flatnonzero(depths >= depth)
            width = 1 << HASH_BITS - depth
            prefixes = signatures[trees] & -width
            new_low = self._strings.searchsorted(prefixes)
            new_high = self._strings.searchsorted(prefixes + width)
            starts = np.concatenate([new_low, high[trees]])
            ends = np.concatenate([low[trees], new_high])
            is_candidate[self._rows[concat_ranges(starts, ends - starts)]] = True
            low[trees], high[trees] = new_low, new_high
            if np.count_nonzero(is_candidate) >= min(min_candidates, self._size):
                break
        return np.flatnonzero(is_candidate)


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors).sum(axis=-1))
