from __future__ import annotations

import math

import numpy as np
import pytest

from daybeam.llm import queries, queries_sql, top_k
from daybeam.llm.top_k import quantise, top_k_inner_products
from tests.compare import assert_same_rows
from tests.llm.corpora import run_sql, with_conflicting_columns


def make_vectors_df(spark, rows, element_type: str = "long"):
    return with_conflicting_columns(
        spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")
    )


def test_report_matches_reference_sql(spark, small_dir):
    expected = run_sql(small_dir, "embeddings", queries_sql.HIGHEST_INNER_PRODUCTS)
    assert_same_rows(queries.nearest_vectors(spark, small_dir), expected)


@pytest.mark.parametrize("largest", [2, 10**4, 10**8])
def test_matches_brute_force_with_multiple_tiles_ties_and_large_scores(
    spark, monkeypatch, largest
):
    monkeypatch.setattr(top_k, "TILE_QUERIES", 20)
    monkeypatch.setattr(top_k, "TILE_CANDIDATES", 100)
    matrix = np.random.default_rng(largest).integers(-largest, largest + 1, (300, 6))
    matrix[::3], matrix[10] = matrix[0], 0
    matrix[6::9, 0] += 1
    vectors_df = make_vectors_df(spark, list(enumerate(matrix.tolist())))
    expected = []
    for query_id in range(0, 300, 10):
        scores = (matrix @ matrix[query_id]).tolist()
        top_ids = sorted(
            set(range(300)) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:7]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    result = top_k_inner_products(vectors_df.filter("vec_id % 10 = 0"), vectors_df, 7)
    assert sorted(result.collect()) == expected


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    vectors = [
        (0, [1.0, -0.01]),
        (1, [0.5, 1.0, 9.0]),
        (2, [-0.5]),
        (2, [-1.0]),
        (3, []),
    ]
    vectors = make_vectors_df(
        spark, [*vectors, (None, [9.0]), *enumerate(invalid_vectors, 4)], "float"
    )
    vectors = vectors.withColumn("embedding", quantise("embedding", 4))
    result = top_k_inner_products(vectors.filter("vec_id % 4 = 0"), vectors, 20)
    assert sorted(result.collect()) == [(0, 1, 1, 4), (0, 2, 3, 0), (0, 3, 2, -8)]


@pytest.mark.parametrize("rows", [[], [(0, [1])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert (
        top_k_inner_products(
            make_vectors_df(spark, rows), make_vectors_df(spark, rows), 3
        ).count()
        == 0
    )


@pytest.mark.parametrize("giants", [1, 2])
def test_large_norm_vectors_match_brute_force_when_actual_scores_fit_int64(
    spark, giants
):
    matrix = np.random.default_rng(1).integers(-100, 101, (40, 4))
    matrix[range(giants), range(giants)] = [64 * 3 * 10**7, 2**40][:giants]
    vectors_df = make_vectors_df(spark, list(enumerate(matrix.tolist())))
    expected = []
    for query_id in range(3):
        scores = matrix.astype(object) @ matrix[query_id].astype(object)
        top_ids = sorted(
            set(range(40)) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:5]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert (
        sorted(
            top_k_inner_products(
                vectors_df.filter("vec_id < 3"), vectors_df, 5
            ).collect()
        )
        == expected
    )


def test_raises_when_scores_could_overflow(spark):
    vectors_df = make_vectors_df(spark, [(0, [2**40]), (1, [2**40])])
    with pytest.raises(ValueError, match="64 bits"):
        top_k_inner_products(vectors_df, vectors_df, 1)
