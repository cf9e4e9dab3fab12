"""Test ball-tree top-k search against brute-force inner products."""

import math
from collections import Counter

import numpy as np
import pytest

from closebook.llm.ball_tree import BallTree, TopKResults
from closebook.llm.queries import best_matching_vectors
from closebook.llm.top_k import top_inner_products
from closebook.sql_files import load_sql
from tests.support import (
    UNSCALABLE_PLAN_PATTERN,
    assert_same_rows,
    count_rows,
    make_df,
    run_sql,
    get_sample_dir,
)


def make_vectors_df(spark, rows, element_type="long"):
    df = make_df(
        spark, f"vec_id long, embedding array<{element_type}>", rows
    ).repartition(3)
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in ("row", "shard", "score", "vector"))
    )


def brute_force_top_k(queries, candidates, k):
    def filter_valid(rows):
        non_null = (
            (vec_id, v) for vec_id, v in rows if v is not None and None not in v
        )
        return [(vec_id, v) for vec_id, v in non_null if all(map(math.isfinite, v))]

    results = Counter()
    for query_id, query in filter_valid(queries):
        scored = [
            (vec_id, sum(x * y for x, y in zip(query, vector)))
            for vec_id, vector in filter_valid(candidates)
            if vec_id is None or vec_id != query_id
        ]
        scored.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        results.update(
            (query_id, rank, *hit) for rank, hit in enumerate(scored[:k], start=1)
        )
    return results


@pytest.mark.parametrize("tile_bytes, k", [(1 << 20, 5), (1500, 5), (4000, 60)])
def test_matches_brute_force_across_tile_sizes_with_ties_and_edge_cases(
    spark, written_plans, tile_bytes, k
):
    random_vectors = np.random.default_rng(1).integers(-3, 4, (300, 6)).tolist()
    rows = list(enumerate([*random_vectors, *[[3, 3, 3, 0, 0, 0]] * 150], start=-20))
    edge_cases = [
        (900, None),
        (901, [1, None]),
        (902, []),
        (903, [9]),
        (None, [5] * 6),
        *rows[:2] * 2,
    ]
    rows, queries = rows + edge_cases, rows[::25] + edge_cases
    result_df = top_inner_products(
        make_vectors_df(spark, queries), make_vectors_df(spark, rows), k, tile_bytes, 4
    )
    assert count_rows(result_df) == brute_force_top_k(queries, rows, k)
    assert not UNSCALABLE_PLAN_PATTERN.search("\n".join(written_plans))


def test_skips_non_finite_vectors_and_handles_fewer_than_k_candidates(spark):
    rows = [
        (1, [0.5, -2.0]),
        (2, [-1.0, 0.25]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 1.0]),
    ]
    df = make_vectors_df(spark, rows, "float")
    assert count_rows(top_inner_products(df, df, 5)) == {
        (1, 1, 2, -1.0): 1,
        (2, 1, 1, -1.0): 1,
    }
    assert top_inner_products(df.limit(0), df, 5).collect() == []
    assert top_inner_products(df, df.limit(0), 5).collect() == []


def test_integer_scores_are_exact_beyond_double_precision_and_raise_on_overflow(spark):
    rows = [(vec_id, [1 << 30, vec_id % 7 - 3]) for vec_id in range(40)]
    df = make_vectors_df(spark, rows)
    assert count_rows(top_inner_products(df, df, 3, leaf_size=2)) == brute_force_top_k(
        rows, rows, 3
    )
    overflow_df = make_vectors_df(spark, [(1, [1 << 40]), (2, [1 << 40])])
    with pytest.raises(Exception, match="may not fit"):
        top_inner_products(overflow_df, overflow_df, 1)


def test_bounds_prune_most_of_clustered_shard_and_score_threshold_prunes_more():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(64, 16))[rng.integers(0, 64, 8192)]
    points += rng.normal(0, 0.05, points.shape)
    queries = points[:200]
    tree = BallTree(points, leaf_size=32)
    expected = -np.sort(-queries @ points.T)[:, :5]

    def run_search(min_scores):
        results = TopKResults(min_scores, 5, np.zeros((2, len(queries)), int))
        tree.search(queries, results)
        return results

    baseline = run_search(np.full(len(queries), -np.inf))
    assert baseline.scores == pytest.approx(expected)
    assert (
        run_search(expected[:, 0]).scored
        < baseline.scored
        < len(queries) * len(points) / 4
    )


@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
def test_query_matches_reference_sql(spark, tables):
    expected = run_sql(load_sql("best_matching_vectors"), get_sample_dir(tables))
    assert_same_rows(best_matching_vectors(spark, get_sample_dir(tables)), expected)
