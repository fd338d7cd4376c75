"""Tests comparing branch-and-bound top-k search with brute-force pairwise scoring."""

import duckdb
import numpy as np
import pytest

from ledgerlens.llm import queries, queries_sql
from ledgerlens.llm.top_k import quantise, top_k
from ledgerlens.scratch import create_literal_df
from ledgerlens.sources.tables import table_path
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, physical_plan, collect_rows


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "vec_id long, vector array<long>")
    )


def brute_force_top_k(query_rows, candidate_rows, k):
    results = []
    for query_id, query_vector in query_rows:
        scores = [
            (-sum(map(int.__mul__, query_vector, v)), key)
            for key, v in candidate_rows
            if key != query_id
        ]
        results += [
            (query_id, rank, key, -neg_score)
            for rank, (neg_score, key) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    ("spread", "tile_values"), [(2, 1_000), (300, 10**6), (10**8, 3_000)]
)
def test_ranking_is_exact_with_ties_duplicates_and_large_components(
    spark, spread, tile_values
):
    matrix = np.random.default_rng(0).integers(-spread, spread, (1_200, 21))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist(), -100))
    queries_df = make_vectors_df(spark, rows[::17])
    candidates_df = make_vectors_df(spark, rows)
    result = top_k(queries_df, candidates_df, 5, tile_values=tile_values)
    assert_same_rows(result, brute_force_top_k(rows[::17], rows, 5))
    assert "Broadcast" not in physical_plan(
        result
    ) and "Cartesian" not in physical_plan(result)


def test_ignores_nulls_and_duplicate_keys_and_zero_pads_short_vectors(spark):
    valid_rows = [(1, [1, 2]), (2, [-3]), (3, []), (4, [0] * 5_000 + [9])]
    ignored_rows = [(None, [5, 5]), (5, None), (6, [1, None]), (1, [1, 2]), (1, [0, 7])]
    vectors = make_vectors_df(spark, valid_rows + ignored_rows)
    assert_same_rows(
        top_k(vectors, vectors, 5), brute_force_top_k(valid_rows, valid_rows, 5)
    )
    self_match_df = top_k(vectors.filter("vec_id = 1"), vectors, 1, skip_own_key=False)
    assert collect_rows(self_match_df) == [(1, 1, 1, 5)]


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_row_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    for inputs in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert collect_rows(top_k(*inputs, 3)) == []


def test_quantise_rounds_down_and_nulls_non_finite_or_overflowing_values(spark):
    values = [0.999, -0.001, None, float("nan"), float("-inf"), 3e38]
    df = create_literal_df(spark, [(values,)], "x array<float>")
    assert collect_rows(df.select(quantise("x", 256))) == [
        ([255, -1, None, None, None, None],)
    ]


def test_sample_embeddings_match_reference_sql(spark, sample_dir):
    db = duckdb.connect()
    db.read_parquet(table_path(sample_dir, "embeddings")).create_view("embeddings")
    expected = db.sql(queries_sql.NEAREST_VECTORS)
    assert_same_rows(queries.nearest_vectors(spark, sample_dir), expected)
