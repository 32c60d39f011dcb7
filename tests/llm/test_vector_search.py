"""Tests for top-k vector search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from starsift.llm import queries
from starsift.llm.vector_search import (
    VerticalVectors,
    find_nearest_vectors,
    find_pairs_meeting_threshold,
)
from tests.helpers import assert_same_rows, rows, table
from tests.llm.corpora import assert_matches_table_sql, save_tables


def make_embeddings(spark, entries, element_type: str = "bigint"):
    return table(spark, f"vec_id bigint, embedding array<{element_type}>", entries)


def test_query_matches_reference_sql(spark, data_dir):
    result = queries.exact_top_k(spark, data_dir)
    assert_matches_table_sql(result, queries.EXACT_TOP_K_SQL, data_dir, "embeddings")


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark, tmp_path):
    invalid_vectors = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    entries = [(50 * n, vector) for n, vector in enumerate(invalid_vectors, start=1)]
    entries += [(n, [0.5, -0.001]) for n in (0, 9, 8, 7, -50, 3, 2, 1)]
    input_dir = save_tables(
        tmp_path, embeddings=make_embeddings(spark, entries, "float")
    )
    result = queries.exact_top_k(spark, input_dir)
    assert_matches_table_sql(result, queries.EXACT_TOP_K_SQL, input_dir, "embeddings")


@pytest.mark.parametrize(
    "metric, kind, scale",
    [
        ("inner_product", "bigint", 3),
        ("inner_product", "bigint", 10**8),
        ("squared_distance", "bigint", 3),
        ("squared_distance", "double", 1.0),
    ],
)
def test_search_with_many_small_cells_matches_brute_force(spark, metric, kind, scale):
    points = (np.random.default_rng(0).uniform(-1, 1, (300, 13)) * scale).astype(
        type(scale)
    )
    df = make_embeddings(spark, enumerate(points.tolist()), kind).withColumn(
        "score", lit("extra")
    )
    result = find_nearest_vectors(
        df.filter("vec_id < 100"),
        df,
        4,
        metric=metric,
        block_dimensions=3,
        cell_values=1000,
    )
    sign, scores = -1, points @ points.T
    if metric == "squared_distance":
        sign, scores = 1, ((points[:, None] - points) ** 2).sum(axis=2)
    expected = []
    for query in range(100):
        ranked_ids = sorted(
            set(range(300)) - {query}, key=lambda n: (sign * scores[query, n], n)
        )
        for rank, neighbor in enumerate(ranked_ids[:4], start=1):
            expected.append((query, rank, neighbor, scores[query, neighbor].item()))
    assert_same_rows(rows(result), expected)


def test_pruning_returns_exactly_the_pairs_meeting_threshold():
    points = np.random.default_rng(1).integers(-9, 10, (500, 32)).astype(float)
    vectors = VerticalVectors.of(np.arange(500), points, 4)
    scores = points[:20] @ points.T
    thresholds = np.sort(scores, axis=1)[:, -5]
    query, candidate, pair_scores = find_pairs_meeting_threshold(
        vectors.tile(0, 20), vectors, thresholds
    )
    assert np.array_equal(
        np.c_[query, candidate], np.argwhere(scores >= thresholds[:, None])
    )
    assert np.array_equal(pair_scores, scores[query, candidate])


def test_handles_short_vectors_duplicate_rows_null_ids_and_large_values(spark):
    large_value = 4 * 10**9 + 1
    df = make_embeddings(
        spark, [(1, [2, 3]), (1, [2, 3]), (2, [large_value]), (3, []), (None, [9, 9])]
    )
    result = find_nearest_vectors(df.filter("vec_id = 1"), df, 5)
    assert rows(result) == [(1, 1, 2, 2 * large_value), (1, 2, 3, 0)]
    self_match_df = find_nearest_vectors(
        df.filter("vec_id = 1"), df.filter("vec_id != 2"), 1, skip_own_id=False
    )
    assert rows(self_match_df) == [(1, 1, 1, 13)]


def test_empty_queries_or_candidates_return_no_rows(spark):
    df = make_embeddings(spark, [(1, [1])])
    empty_df = make_embeddings(spark, [])
    assert (
        rows(find_nearest_vectors(df, empty_df, 5))
        == rows(find_nearest_vectors(empty_df, df, 5))
        == []
    )
