"""Exact nearest-neighbour search, pruned with multi-resolution segment statistics.

Split two vectors into the same segments. With m the mean and s the standard deviation of a segment
of n components, their squared distance is at least the sum of n * ((m - m')^2 + (s - s')^2). Since
2 x.y = |x|^2 + |y|^2 - |x - y|^2, this also gives an upper bound on the inner product. Candidates
are pruned against the current k-th best score, from the longest segments to the shortest, and only
the remaining candidates are scored exactly.
"""

import math
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
)

from holdfast.session import get_parallelism

Metric = Literal["inner_product", "euclidean"]

SEGMENT_LENGTHS = (16, 4, 2)
QUERIES_PER_BLOCK = 8192
CANDIDATES_PER_BLOCK = 8192

_QUERIES_PER_TILE = 256
_PAIRS_PER_BATCH = 2048
# Relax bounds by this fraction of the squared norms so that rounding error never prunes a tie.
_PRUNING_TOLERANCE = 1e-9


class Vectors(NamedTuple):
    """A block of vectors with their squared norms and coarse-to-fine segment statistics."""

    ids: np.ndarray
    values: np.ndarray
    squares: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray) -> "Vectors":
        """Compute the statistics of a matrix whose width is a multiple of every segment length."""
        levels = []
        for length in SEGMENT_LENGTHS:
            segments = values.reshape(len(values), -1, length)
            levels.append(
                np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * length**0.5
            )
        return cls(ids, values, np.square(values, dtype=float).sum(axis=1), levels)


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric = "inner_product",
    queries_per_block: int = QUERIES_PER_BLOCK,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
) -> DataFrame:
    """Return the top `k` candidates for each query, or all of them if there are fewer.

    Both inputs have `vec_id` and `embedding` columns. Each query block is compared with each
    candidate block in a task of bounded size, which emits at most `k` rows per query.

    A query never matches its own id, and ties go to the smaller id. Rows with a null id, a null
    vector or a null or non-finite component are ignored. Shorter vectors are zero-padded.
    Duplicate ids are deduplicated by keeping the greatest vector. Integer vectors are scored as
    64-bit integers, others as doubles. If either input is empty, the result is empty.

    Returns:
        `query_id`, 1-based `rank`, `vec_id`, and `score`: the inner product, or for "euclidean" the
        negative squared distance, so that higher is better for both metrics.
    """
    if metric not in ("inner_product", "euclidean"):
        raise ValueError(f"unknown metric {metric!r}")
    dtypes = [
        dict(df.select("embedding").dtypes).popitem()[1] for df in (queries, candidates)
    ]
    element_type = (
        "bigint" if all(dtype.endswith("int>") for dtype in dtypes) else "double"
    )
    queries, candidates = _clean_vectors(queries, element_type), _clean_vectors(
        candidates, element_type
    )
    n_query_blocks = max(1, math.ceil(queries.count() / queries_per_block))
    n_candidate_blocks = max(1, math.ceil(candidates.count() / candidates_per_block))
    n_partitions = min(
        n_query_blocks * n_candidate_blocks, 4 * get_parallelism(queries.sparkSession)
    )

    def group_by_block_pair(
        df: DataFrame, query_block: Column, candidate_block: Column
    ):
        blocks_df = df.select(
            "*", query_block.alias("row"), candidate_block.alias("column")
        )
        pair_id = (
            col("row").cast("bigint") * n_candidate_blocks + col("column")
        ).alias("cell")
        return (
            blocks_df.select(pair_id, "id", "vector")
            .repartition(n_partitions, "cell")
            .groupBy("cell")
        )

    def compute_local_top_k(left: pa.Table, right: pa.Table) -> pa.Table:
        return _search_block_pair(left, right, k, metric)

    local_top_k_df = (
        group_by_block_pair(
            queries,
            _assign_block(n_query_blocks),
            _explode_block_ids(n_candidate_blocks),
        )
        .cogroup(
            group_by_block_pair(
                candidates,
                _explode_block_ids(n_query_blocks),
                _assign_block(n_candidate_blocks),
            )
        )
        .applyInArrow(
            compute_local_top_k, f"query_id bigint, vec_id bigint, score {element_type}"
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = local_top_k_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(col("rank") <= k)


def prune_candidate_pairs(
    queries: Vectors,
    rows: np.ndarray,
    candidates: Vectors,
    columns: np.ndarray,
    thresholds: np.ndarray,
    metric: Metric,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `rows` x `columns` pairs with no score upper bound below `thresholds`."""
    active = queries.ids[rows, None] != candidates.ids[columns]
    for query_level, candidate_level in zip(queries.levels, candidates.levels):
        active_rows = active.any(axis=1)
        active_columns = active.any(axis=0)
        rows = rows[active_rows]
        columns = columns[active_columns]
        active = active[active_rows].compress(active_columns, axis=1)
        sq_norm_sums = queries.squares[rows, None] + candidates.squares[columns]
        min_sq_distance = (
            sq_norm_sums * (1 - _PRUNING_TOLERANCE)
            - 2 * query_level[rows] @ candidate_level[columns].T
        )
        upper_bound = (
            -min_sq_distance
            if metric == "euclidean"
            else (sq_norm_sums - min_sq_distance) / 2
        )
        active &= ~(upper_bound < thresholds[rows, None])
    row, column = np.nonzero(active)
    return rows[row], columns[column]


def _clean_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    vector = col("embedding").cast(f"array<{element_type}>")
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    valid_df = vectors.filter(col("vec_id").isNotNull() & is_finite)
    by_id = valid_df.groupBy(col("vec_id").cast("bigint").alias("id"))
    return by_id.agg(F.max(vector).alias("vector"))


def _assign_block(n_blocks: int) -> Column:
    return pmod(F.hash("id"), lit(n_blocks))


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


def _search_block_pair(
    left: pa.Table, right: pa.Table, k: int, metric: Metric
) -> pa.Table:
    element_type = left.schema.field("vector").type.value_type
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": element_type}
    )
    if not len(left) or not len(right):
        return schema.empty_table()
    matrix = _to_padded_matrix(
        pa.concat_arrays([*left["vector"].chunks, *right["vector"].chunks])
    )
    queries = Vectors.of(left["id"].to_numpy(), matrix[: len(left)])
    candidates = Vectors.of(right["id"].to_numpy(), matrix[len(left) :])
    tiles = np.array_split(
        np.arange(len(left)), math.ceil(len(left) / _QUERIES_PER_TILE)
    )
    tile_results = [
        _search_tile(queries, rows, candidates, k, metric) for rows in tiles
    ]
    row, column, score = map(np.concatenate, zip(*tile_results))
    return pa.table([queries.ids[row], candidates.ids[column], score], schema=schema)


def _to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    flat_values = vectors.flatten().to_numpy()
    width = max(1, math.ceil(lengths.max() / SEGMENT_LENGTHS[0])) * SEGMENT_LENGTHS[0]
    matrix = np.zeros((len(vectors), width), flat_values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = flat_values
    return matrix


def _search_tile(
    queries: Vectors, rows: np.ndarray, candidates: Vectors, k: int, metric: Metric
) -> tuple[np.ndarray, ...]:
    """Scan candidates in batches of doubling size, raising per-query thresholds after each."""
    thresholds = np.full(len(queries.ids), -np.inf)
    top_k = (rows[:0], rows[:0], queries.values[:0, 0])
    start = 0
    while start < len(candidates.ids):
        end = min(2 * start + 4 * k + 1, len(candidates.ids))
        pairs = prune_candidate_pairs(
            queries, rows, candidates, np.arange(start, end), thresholds, metric
        )
        scores = _exact_scores(queries.values, candidates.values, *pairs, metric)
        meets_threshold = ~(scores < thresholds[pairs[0]])
        row, column, score = (
            np.concatenate([old, new[meets_threshold]])
            for old, new in zip(top_k, (*pairs, scores))
        )
        order = np.lexsort((candidates.ids[column], -score, row))
        row = row[order]
        column = column[order]
        score = score[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        thresholds[row[rank == k - 1]] = score[rank == k - 1]
        top_k, start = (row[rank < k], column[rank < k], score[rank < k]), end
    return top_k


def _exact_scores(
    queries: np.ndarray,
    candidates: np.ndarray,
    row: np.ndarray,
    column: np.ndarray,
    metric: Metric,
) -> np.ndarray:
    scores = np.empty(len(row), queries.dtype)
    for start in range(0, len(row), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        left = queries.take(row[batch], axis=0)
        right = candidates.take(column[batch], axis=0)
        if metric == "euclidean":
            left, right = left - right, right - left
        scores[batch] = np.einsum("ij,ij->i", left, right)
    return scores
