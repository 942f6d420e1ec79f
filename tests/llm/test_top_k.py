"""Test top-k vector search against brute-force scoring of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_matches_sql, assert_rows_equal, make_df
from tillwash.llm import queries
from tillwash.llm.top_k import (
    SEGMENT_WIDTHS,
    quantize,
    compute_segment_statistics,
    top_k,
)

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scored = [
            (
                -max(
                    min(sum(a * b for a, b in zip(query, vector)), 2**63 - 1), -(2**63)
                ),
                vec_id,
            )
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


def test_upper_bounds_hold_and_tighten_with_finer_segments():
    vectors = np.random.default_rng(1).integers(-50, 50, (200, 30))
    stats_by_width = [
        compute_segment_statistics(vectors, width) for width in (32, 8, 2)
    ]
    coarse, medium, fine = (stats @ stats.T for stats in stats_by_width)
    assert (fine >= vectors @ vectors.T).all()
    assert (coarse + 1e-6 >= medium).all() and (medium + 1e-6 >= fine).all()
    assert fine.mean() < 0.5 * coarse.mean()


@pytest.mark.parametrize("width", [*SEGMENT_WIDTHS, 1, 2.5])
@pytest.mark.parametrize("dimension", [1, 7, 8, 65])
def test_upper_bounds_hold_for_uneven_segments_and_large_components(width, dimension):
    vectors = np.random.default_rng(dimension).integers(
        -(2**62), 2**62, (40, dimension)
    )
    vectors[:10] = vectors[:10, :1] + np.arange(dimension)
    stats = compute_segment_statistics(vectors, width)
    exact = vectors.astype(object)
    assert (stats @ stats.T >= exact @ exact.T).all()


def test_finest_bound_prunes_most_random_candidates():
    vectors = np.random.default_rng(2).normal(0, 8, (2_000, 64)).astype(int)
    stats = compute_segment_statistics(vectors, SEGMENT_WIDTHS[-1])
    top_20_threshold = np.sort(vectors[:50] @ vectors.T)[:, [-20]]
    assert (stats[:50] @ stats.T >= top_20_threshold).mean() < 0.1


@pytest.mark.parametrize("spread", [1, 40], ids=["many ties", "few ties"])
def test_multi_block_search_matches_brute_force_on_skewed_data(
    spark, unfriendly, spread
):
    rng = random.Random(spread)
    rows = [
        (i, [rng.randint(-spread, spread) for _ in range(11)]) for i in range(-300, 300)
    ]
    rows = [(i, rows[0][1] if i % 3 == 0 else vector) for i, vector in rows]
    query_rows = rows[::7]
    input_dfs = make_df(spark, query_rows, VECTOR_SCHEMA), make_df(
        spark, rows, VECTOR_SCHEMA
    )
    result = top_k(*input_dfs, 5, query_block=30, candidate_block=250)
    assert_rows_equal(result, brute_force_top_k(query_rows, rows, 5))


def test_handles_edge_case_vectors_and_column_name_collisions(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [0, 0, 0]),
        (5, [2**40, 1]),
        (6, [2**62, -5]),
    ]
    valid_rows.append((7, [-(2**63), 0]))
    ignored_rows = [
        (1, [1, 2]),
        (1, [9, 9]),
        (None, [1, 1]),
        (8, None),
        (9, [1, None]),
        (2, [None]),
    ]
    df = make_df(spark, valid_rows + ignored_rows, VECTOR_SCHEMA).withColumns(
        {
            name: lit("clash")
            for name in ("id", "block", "cell", "score", "rank", "query_id")
        }
    )
    assert_rows_equal(top_k(df, df, 20), brute_force_top_k(valid_rows, valid_rows, 20))


def test_empty_input_or_only_self_match_returns_no_rows(spark):
    single_row_df = make_df(spark, [(1, [1])], VECTOR_SCHEMA)
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    for input_dfs in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        assert top_k(*input_dfs, 3).collect() == []


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [[0.5, -0.01, 0.0], [math.nan], [-math.inf], [1.0, None], None]
    vectors = make_df(spark, enumerate(rows), "id int, x array<float>")
    assert_rows_equal(
        vectors.select("id", quantize(col("x"), 64)),
        enumerate([[32, -1, 0]] + [None] * 4),
    )


def test_nearest_vectors_query_matches_sql(spark, small_dir):
    result = queries.nearest_vectors(spark, small_dir)
    assert_matches_sql(result, queries.NEAREST_VECTORS_SQL, small_dir)
