"""Exact top-k vector search using columnar branch-and-bound.

Queries and candidates are hash-partitioned into a grid of bounded-size cells. Each cell stores its
vectors in columnar layout and accumulates scores one block of dimensions at a time. By
Cauchy-Schwarz, the remaining dimensions contribute at most the product of the two vectors' residual
norms, so pairs that can no longer reach their query's k-th best score are pruned, and the remaining
pairs are compacted.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from starsift.operators.scaling import top_rows

METRICS = ("inner_product", "squared_distance")

_QUERIES_PER_TILE = 256
_CANDIDATES_PER_TILE = 2048
# Above this fraction of unpruned pairs, a dense matrix product is cheaper than gathering the pairs.
_COMPACTION_THRESHOLD = 0.1
_ROUNDING_TOLERANCE = 1e-9


def find_nearest_vectors(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    metric: str = "inner_product",
    skip_own_id: bool = True,
    block_dimensions: int = 8,
    cell_values: int = 1 << 21,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ranks start at 1, ordered by highest inner product or lowest squared distance, with ties broken
    by the smaller id. Scores of integer vectors are exact longs (overflow raises an error); all
    others are doubles. Each task holds about ``cell_values`` vector components from each input.

    Rows with a null id, a null vector, or a null or non-finite component are excluded. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. A query with fewer than ``k`` candidates returns all of them, and the result is empty if
    either input is empty. Other columns are ignored.
    """
    if metric not in METRICS or min(k, block_dimensions, cell_values) < 1:
        raise ValueError(
            f"metric must be one of {METRICS}, and k and the sizes positive"
        )
    inputs = (queries, candidates)
    element_types = [df.schema[vector_col].dataType.elementType for df in inputs]
    exact = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    numeric_type = "long" if exact else "double"
    queries, candidates = (
        _select_valid_vectors(df, id_col, vector_col, numeric_type) for df in inputs
    )

    (_, query_values), (num_candidates, candidate_values) = _get_matrix_shape(
        queries
    ), _get_matrix_shape(candidates)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    num_groups = max(1, math.ceil(query_values / cell_values))
    num_shards = max(
        1,
        math.ceil(candidate_values / cell_values),
        min(parallelism, num_candidates // _CANDIDATES_PER_TILE),
    )
    queries = queries.withColumns(
        {"group": _hash_bucket(num_groups), "shard": _explode_buckets(num_shards)}
    )
    candidates = candidates.withColumns(
        {"group": _explode_buckets(num_groups), "shard": _hash_bucket(num_shards)}
    )

    search = _CellSearch(
        k, metric == "squared_distance", exact, skip_own_id, block_dimensions
    )
    cell_matches = (
        queries.groupBy("group", "shard")
        .cogroup(candidates.groupBy("group", "shard"))
        .applyInArrow(
            lambda left, right: search.run(left, right),
            f"query_id long, vec_id long, score {numeric_type}",
        )
    )
    score_order = asc("score") if search.by_distance else desc("score")
    ranked = top_rows(cell_matches, ["query_id"], [score_order, "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _select_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, element_type: str
) -> DataFrame:
    vectors = df.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).cast(f"array<{element_type}>").alias("vector"),
    )
    # Spark orders NaN above infinity, and a null component makes the whole predicate null.
    is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    return vectors.filter(col("id").isNotNull() & is_finite)


def _get_matrix_shape(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and the total number of components after padding."""
    num_rows, width = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    return num_rows, num_rows * (width or 1)


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("id"), lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(num_buckets - 1)))


@dataclass(frozen=True)
class VerticalVectors:
    """Vectors in vertical (columnar) layout: ``blocks[block, dimension, vector]``."""

    ids: np.ndarray
    blocks: np.ndarray
    # ``remaining[block, vector]`` is the vector's L2 norm over this block and all later ones.
    remaining: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, matrix: np.ndarray, block_dimensions: int
    ) -> "VerticalVectors":
        """Build the vertical layout from a matrix with one row per vector."""
        num_blocks = max(1, math.ceil(matrix.shape[1] / block_dimensions))
        columns = np.zeros((num_blocks * block_dimensions, len(matrix)), matrix.dtype)
        columns[: matrix.shape[1]] = matrix.T
        blocks = columns.reshape(num_blocks, block_dimensions, len(matrix))
        sq_norms = np.vstack(
            [np.square(blocks.astype(float)).sum(axis=1), np.zeros(len(matrix))]
        )
        return cls(ids, blocks, np.sqrt(np.cumsum(sq_norms[::-1], axis=0)[::-1]))

    def tile(self, start: int, count: int) -> "VerticalVectors":
        """Return a slice of up to ``count`` vectors beginning at ``start``."""
        span = slice(start, start + count)
        return VerticalVectors(
            self.ids[span], self.blocks[:, :, span], self.remaining[:, span]
        )


def find_pairs_meeting_threshold(
    queries: VerticalVectors, candidates: VerticalVectors, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, candidate indices and inner products of pairs meeting the threshold."""
    thresholds = (
        thresholds
        - _ROUNDING_TOLERANCE * queries.remaining[0] * candidates.remaining[0].max()
    )
    steps = zip(
        queries.blocks,
        candidates.blocks,
        queries.remaining[1:],
        candidates.remaining[1:],
    )
    scores = 0
    for query_block, candidate_block, query_residual, candidate_residual in steps:
        scores = scores + query_block.T @ candidate_block
        mask = (
            scores + np.outer(query_residual, candidate_residual) >= thresholds[:, None]
        )
        if np.count_nonzero(mask) <= _COMPACTION_THRESHOLD * mask.size:
            break
    query_idx, candidate_idx = np.nonzero(mask)
    scores = scores[query_idx, candidate_idx]
    for query_block, candidate_block, query_residual, candidate_residual in steps:
        scores += (query_block[:, query_idx] * candidate_block[:, candidate_idx]).sum(
            axis=0
        )
        mask = (
            scores + query_residual[query_idx] * candidate_residual[candidate_idx]
            >= thresholds[query_idx]
        )
        query_idx = query_idx[mask]
        candidate_idx = candidate_idx[mask]
        scores = scores[mask]
    return query_idx, candidate_idx, scores


@dataclass(frozen=True)
class _CellSearch:
    k: int
    by_distance: bool
    exact: bool
    skip_own_id: bool
    block_dimensions: int

    def run(self, query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        """Return the top ``k`` candidates for each query within one cell."""
        dtype = np.int64 if self.exact else np.float64
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, dtype))]
        if query_table.num_rows and candidate_table.num_rows:
            queries, candidates = self._lay_out(query_table, candidate_table)
            for start in range(0, len(queries.ids), _QUERIES_PER_TILE):
                results.append(
                    self._best(queries.tile(start, _QUERIES_PER_TILE), candidates)
                )
        query_ids, vec_ids, scores = map(np.concatenate, zip(*results))
        scores = np.maximum(-scores, 0) if self.by_distance else scores
        return pa.table(
            {"query_id": query_ids, "vec_id": vec_ids, "score": scores.astype(dtype)}
        )

    def _lay_out(self, *tables: pa.Table) -> tuple[VerticalVectors, VerticalVectors]:
        width = max(
            pc.max(pc.list_value_length(table["vector"])).as_py() for table in tables
        )
        (query_ids, left), (candidate_ids, right) = (
            _to_padded_matrix(table, width) for table in tables
        )
        if self.exact:
            # Use the fastest dtype that represents every partial sum exactly.
            score_bound = (
                sum(np.linalg.norm(matrix, axis=1).max() for matrix in (left, right))
                ** 2
            )
            dtype = (
                np.float64
                if score_bound < 2**52
                else np.int64 if score_bound < 2**62 else object
            )
            left, right = left.astype(dtype), right.astype(dtype)
        if self.by_distance:
            # Prepend two dimensions to express the negated squared distance as an inner product.
            left_sq_norms, right_sq_norms = (
                (matrix * matrix).sum(axis=1) for matrix in (left, right)
            )
            left = np.column_stack(
                [-left_sq_norms, -np.ones_like(left_sq_norms), 2 * left]
            )
            right = np.column_stack(
                [np.ones_like(right_sq_norms), right_sq_norms, right]
            )
        return (
            VerticalVectors.of(query_ids, left, self.block_dimensions),
            VerticalVectors.of(candidate_ids, right, self.block_dimensions),
        )

    def _best(
        self, queries: VerticalVectors, candidates: VerticalVectors
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        top_k = (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, queries.blocks.dtype),
        )
        thresholds = np.full(len(queries.ids), -np.inf)
        # Start with small tiles, because nothing can be pruned until a query has k scores.
        start, tile_size = 0, 2 * self.k
        while start < len(candidates.ids):
            tile = candidates.tile(start, tile_size)
            query_idx, candidate_idx, scores = find_pairs_meeting_threshold(
                queries, tile, thresholds
            )
            ids = tile.ids[candidate_idx]
            allowed = (ids != queries.ids[query_idx]) | (not self.skip_own_id)
            query_idx, ids, scores = (
                np.concatenate([old, new[allowed]])
                for old, new in zip(top_k, (query_idx, ids, scores))
            )
            order = np.lexsort((ids, -scores, query_idx))
            rank = np.arange(len(order)) - np.searchsorted(
                query_idx[order], query_idx[order]
            )
            top_idx = order[rank < self.k]
            kth_idx = order[rank == self.k - 1]
            top_k = query_idx[top_idx], ids[top_idx], scores[top_idx]
            thresholds[query_idx[kth_idx]] = scores[kth_idx]
            start = start + tile_size
            tile_size = min(2 * tile_size, _CANDIDATES_PER_TILE)
        return queries.ids[top_k[0]], top_k[1], top_k[2]


def _to_padded_matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and a matrix with one zero-padded row per id."""
    ids = table["id"].to_numpy()
    values = pc.list_flatten(table["vector"]).to_numpy()
    matrix = np.zeros((len(ids), width), values.dtype)
    matrix[
        np.arange(width) < pc.list_value_length(table["vector"]).to_numpy()[:, None]
    ] = values
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*matrix.T[::-1], ids))
        ids, matrix = ids[order], matrix[order]
    ids, first_idx = np.unique(ids, return_index=True)
    return ids, matrix[first_idx]
