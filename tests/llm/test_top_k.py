"""Tests for pruned top-k search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from holdfast.llm.top_k import Vectors, exact_top_k, prune_candidate_pairs
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns


def create_embeddings_df(spark, rows, element_type: str = "double"):
    return spark.createDataFrame(
        rows, f"vec_id long, embedding array<{element_type}>"
    ).coalesce(2)


def compute_pairwise_scores(matrix: np.ndarray, metric: str) -> np.ndarray:
    if metric == "inner_product":
        return matrix @ matrix.T
    return -np.square(matrix[:, None] - matrix).sum(axis=2)


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
@pytest.mark.parametrize(("number", "scale"), [("int", 1), ("double", 0.25)])
def test_blockwise_ranking_matches_brute_force_with_many_ties(
    spark, metric, number, scale
):
    matrix = np.random.default_rng(0).integers(-2, 3, (600, 21)).cumsum(axis=1) * scale
    matrix[::3] = matrix[0]
    embeddings_df = create_embeddings_df(spark, enumerate(matrix.tolist()), number)
    result_df = exact_top_k(
        embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, 5, metric, 16, 250
    )
    scores = compute_pairwise_scores(matrix, metric)
    expected = []
    for query_id in range(0, 600, 20):
        ranked_ids = sorted(
            set(range(600)) - {query_id},
            key=lambda candidate_id: (-scores[query_id, candidate_id], candidate_id),
        )
        expected += [
            (query_id, rank, candidate_id, scores[query_id, candidate_id])
            for rank, candidate_id in enumerate(ranked_ids[:5], 1)
        ]
    assert collect_sorted_rows(result_df) == expected


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_prunes_most_smooth_vector_pairs_and_retains_top_k(metric):
    matrix = np.random.default_rng(1).normal(size=(300, 64)).cumsum(axis=1)
    indices = np.arange(300)
    scores = compute_pairwise_scores(matrix, metric)
    np.fill_diagonal(scores, -np.inf)
    thresholds = np.sort(scores)[:, -5]
    block = Vectors.of(indices, matrix)
    candidate_pairs = set(
        zip(*prune_candidate_pairs(block, indices, block, indices, thresholds, metric))
    )
    assert candidate_pairs >= set(zip(*np.nonzero(scores >= thresholds[:, None])))
    assert len(candidate_pairs) < 0.05 * scores.size


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [0.0]),
        (3, []),
        (4, [1.0] * 5000),
    ]
    invalid_rows = [
        (None, [1.0]),
        (5, None),
        (6, [None]),
        (7, [math.nan]),
        (8, [-math.inf]),
    ]
    embeddings_df = with_conflicting_columns(
        create_embeddings_df(spark, valid_rows + invalid_rows)
    )
    result_df = exact_top_k(
        embeddings_df.filter("vec_id not in (2, 4) or vec_id is null"),
        embeddings_df,
        20,
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 2, 3.0),
        (1, 2, 4, 3.0),
        (1, 3, 3, 0.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
        (3, 3, 4, 0.0),
    ]


def test_returns_no_rows_for_empty_inputs_or_self_match_only(spark):
    single_row_df = create_embeddings_df(spark, [(1, [1.0])])
    empty_df = create_embeddings_df(spark, [])
    for queries_df, candidates_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert exact_top_k(queries_df, candidates_df, 3).collect() == []
