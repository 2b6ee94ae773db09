"""Exact top-k inner product search using branch-and-bound on columnar vectors (de Vries et al., 2002)."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, floor, lit, transform, when
from pyspark.sql.types import IntegralType

from tillstream.llm.vector_blocks import VectorBlock, Vectors, search_in_blocks

# Widen bounds by this fraction of the squared norms so that rounding error never prunes a true top-k result.
_BOUND_TOLERANCE = 1e-9
_TOP_CANDIDATES_PER_RESULT = 4


def quantize(vector: Column, scale: int) -> Column:
    """Multiply each component by `scale` and floor it to a long. Non-finite or overflowing values become null."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    return transform(scaled, lambda x: when(F.abs(x) < 2.0**63, floor(x)))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_rows: int = 16384,
    block_dimensions: int = 8,
) -> DataFrame:
    """Return up to `k` vectors with the highest inner product for each query, excluding the query's own id.

    Output columns are `query_id`, `rank` (1-based), `vec_id` and `score`; ties go to the smaller id.
    Scores are exact longs if both inputs hold integers, and doubles otherwise. Shorter vectors are
    zero-padded. Rows are dropped if their id, vector or any component is null or non-finite,
    or if their squared norm overflows the score type. Rows are deduplicated by id, keeping the
    vector that sorts first.
    """
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    sq_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    fits_score_type = sq_norm < (
        2.0**63 * (1 - _BOUND_TOLERANCE) if is_integral else float("inf")
    )

    def search_block(
        query_block: VectorBlock, corpus_block: VectorBlock
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        columns = np.ascontiguousarray(corpus_block.matrix.T)
        sq_norms = np.einsum("dn,dn->n", columns, columns)
        for query_id, query in zip(query_block.ids, query_block.matrix):
            yield prune_candidates(
                query,
                columns,
                sq_norms,
                np.flatnonzero(corpus_block.ids != query_id),
                k,
                block_dimensions,
            )

    inputs = [Vectors.of(df.filter(fits_score_type)) for df in (queries, vectors)]
    return search_in_blocks(
        *inputs, k, search_block, "long" if is_integral else "double", block_rows
    )


def prune_candidates(
    query: np.ndarray,
    columns: np.ndarray,
    sq_norms: np.ndarray,
    candidates: np.ndarray,
    k: int,
    block_dimensions: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Prune `candidates` that cannot reach the top `k`, and return the rest with their full scores.

    `columns` has one row per dimension and `sq_norms` holds each candidate's squared norm. Dimensions
    are processed in blocks, by decreasing magnitude in the query. After each block, a candidate's
    remaining score is bounded by its residual norm times the query's (Cauchy-Schwarz). It is pruned
    if its upper bound falls below the k-th best full score among the current top candidates.
    """
    order = np.argsort(-np.abs(query), kind="stable")
    query_squares = np.square(query[order], dtype=float)
    scores = np.zeros(len(candidates), dtype=columns.dtype)
    residual_sq = sq_norms[candidates] * (1 + _BOUND_TOLERANCE)
    margin = (
        _BOUND_TOLERANCE
        * np.sqrt(query_squares.sum())
        * np.sqrt(residual_sq.max(initial=0))
    )
    threshold = -np.inf
    for start in range(0, len(order), block_dimensions):
        dimensions = order[start : start + block_dimensions]
        block = np.stack(
            [columns[dimension].take(candidates) for dimension in dimensions]
        )
        scores += np.einsum("d,dn->n", query[dimensions], block)
        residual_sq -= np.einsum("dn,dn->n", block, block)
        if len(candidates) > k:
            top_start = max(0, len(candidates) - _TOP_CANDIDATES_PER_RESULT * k)
            top_candidates = candidates[np.argpartition(scores, top_start)[top_start:]]
            threshold = max(
                threshold, np.sort(query @ columns[:, top_candidates])[-k] - margin
            )
            max_gain = np.sqrt(
                query_squares[start + block_dimensions :].sum()
            ) * np.sqrt(residual_sq)
            keep_indices = np.flatnonzero(scores + max_gain >= threshold)
            candidates, scores, residual_sq = (
                candidates[keep_indices],
                scores[keep_indices],
                residual_sq[keep_indices],
            )
    return candidates, scores
