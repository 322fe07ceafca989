"""Tests that top-k inner product search exactly matches a brute-force search over all pairs."""

import math

import numpy as np
import pytest

from adledger.llm import queries
from adledger.llm.norm_buckets import Vectors, candidates
from adledger.llm.top_k import top_k_products
from adledger.plain_sql import plain_sql
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.corpus import table, with_colliding_columns

LONG_VECTOR_SCHEMA = "vec_id long, embedding array<long>"
DOUBLE_VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(query_rows, item_rows, k, skip_own=True):
    for query_id, query in query_rows:
        eligible_items = [
            (id_, item) for id_, item in item_rows if id_ != query_id or not skip_own
        ]
        scored = sorted(
            (-sum(x * y for x, y in zip(query, item)), id_)
            for id_, item in eligible_items
        )
        yield from (
            (query_id, rank, id_, -neg_score)
            for rank, (neg_score, id_) in enumerate(scored[:k], 1)
        )


def make_vectors(values) -> Vectors:
    values = np.array(values)
    return Vectors(np.arange(len(values)), values, np.linalg.norm(values, axis=1))


def test_query_matches_reference_sql(spark, medium_dir):
    actual = queries.top_k_search(spark, medium_dir).toArrow()
    assert_matches_sql(actual, plain_sql(queries.top_k_search), medium_dir)


@pytest.mark.parametrize("width", [2, 12])
def test_handles_skewed_norms_and_many_ties_across_slabs_and_blocks(spark, width):
    rng = np.random.default_rng(width)
    values = (rng.normal(size=(900, width)) * rng.lognormal(3, 1, (900, 1))).astype(int)
    values[::3], values[5::100] = values[0], 0
    rows = list(enumerate(values.tolist()))
    queries_df = table(spark, rows[::5], LONG_VECTOR_SCHEMA)
    items_df = table(spark, rows, LONG_VECTOR_SCHEMA)
    result = top_k_products(queries_df, items_df, 7, block_rows=50, slab_rows=200)
    assert_rows(result, brute_force_top_k(rows[::5], rows, 7))


def test_handles_negative_scores_and_first_slab_smaller_than_k(spark):
    query_rows = [(0, [-1.0, -0.5])]
    item_rows = [(n, [n + 1.0, 0.5 * n]) for n in range(9)]
    input_dfs = table(spark, query_rows, DOUBLE_VECTOR_SCHEMA), table(
        spark, item_rows, DOUBLE_VECTOR_SCHEMA
    )
    result = top_k_products(*input_dfs, 4, skip_own=False, slab_rows=3)
    assert_rows(result, brute_force_top_k(query_rows, item_rows, 4, skip_own=False))


def test_handles_edge_case_rows_and_colliding_columns(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, []),
        (4, [1.0, 1.0, 5.0]),
        (4, [1.0, 1.0, 5.0]),
    ]
    invalid_rows = [
        (None, [9.0]),
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
    ]
    df = with_colliding_columns(
        table(spark, valid_rows + invalid_rows, DOUBLE_VECTOR_SCHEMA)
    )
    assert_rows(
        top_k_products(df, df, 20), brute_force_top_k(valid_rows[:4], valid_rows, 20)
    )


def test_integer_products_are_exact_beyond_double_precision(spark):
    rows = [(0, [2**30, 1]), (1, [2**30, 1]), (2, [2**30, 2])]
    df = table(spark, rows, LONG_VECTOR_SCHEMA)
    assert_rows(
        top_k_products(df, df, 1, slab_rows=2), brute_force_top_k(rows, rows, 1)
    )


def test_returns_no_rows_when_either_input_is_empty(spark):
    non_empty_df = table(spark, [(1, [1])], LONG_VECTOR_SCHEMA)
    empty_df = table(spark, [], LONG_VECTOR_SCHEMA)
    assert (
        top_k_products(non_empty_df, empty_df, 3).isEmpty()
        and top_k_products(empty_df, non_empty_df, 3).isEmpty()
    )


def test_cosine_threshold_selects_bucket_coordinate_or_norm_pruning():
    bucket = make_vectors([[10, 0], [0, 10], [4, 0]])
    candidate_mask = candidates(
        make_vectors([[1, 0]] * 3), bucket, np.array([11.0, 9.9, 5.0])
    )
    assert candidate_mask.tolist() == [
        [False] * 3,
        [True, False, False],
        [True, True, False],
    ]
