import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from lodgelake.llm.top_k import bounding_coordinates, top_inner_products


def brute_force_top_k(queries, vectors, k):
    results = []
    for query_id, query in queries:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def create_embeddings_df(spark, rows, element_type="long"):
    return spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")


@pytest.mark.parametrize("block_rows", [3, 700])
def test_search_matches_brute_force_with_varying_norms_ties_and_duplicates(
    spark, block_rows
):
    rng = np.random.default_rng(1)
    num_vectors = 2100 if block_rows > 3 else 40
    matrix = rng.integers(-3, 4, (num_vectors, 8)) * rng.integers(
        0, 30, (num_vectors, 1)
    )
    matrix[::3] = matrix[1]
    vectors = list(enumerate(matrix.tolist()))
    queries = [*vectors[::29], (-1, [0] * 8), (-2, [-1] * 8)]
    result_df = top_inner_products(
        create_embeddings_df(spark, queries),
        create_embeddings_df(spark, vectors),
        5,
        block_rows=block_rows,
        batch_rows=30,
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        brute_force_top_k(queries, vectors, 5)
    )


def test_bounding_coordinates_upper_bound_scores_and_compress_low_rank_vectors():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(500, 3)) @ rng.normal(size=(3, 32)) + rng.normal(
        0, 0.01, (500, 32)
    )
    query_coords, candidate_coords = bounding_coordinates(
        vectors[:50], vectors, energy=0.99
    )
    slack = query_coords @ candidate_coords.T - vectors[:50] @ vectors.T
    assert candidate_coords.shape[1] == 4 and -1e-9 < slack.min() and slack.max() < 0.1


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [3.0]), (3, []), (4, [0.5, 0.5, 9.0])]
    dropped_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [math.inf]),
        (None, [9.0]),
        valid_rows[0],
        (2, [-3.0]),
    ]
    vectors_df = create_embeddings_df(
        spark, valid_rows + dropped_rows, "double"
    ).withColumns({name: lit("x") for name in ("id", "score", "block")})
    assert sorted(
        map(tuple, top_inner_products(vectors_df, vectors_df).collect())
    ) == brute_force_top_k(valid_rows, valid_rows, 20)


def test_empty_input_returns_no_rows(spark):
    empty_df = create_embeddings_df(spark, [])
    single_row_df = create_embeddings_df(spark, [(1, [1])])
    assert (
        top_inner_products(single_row_df, empty_df).isEmpty()
        and top_inner_products(empty_df, single_row_df).isEmpty()
    )
