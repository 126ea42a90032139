"""Tests for top-k vector search against a brute-force reference."""

import math
import random
from itertools import zip_longest

import numpy as np
import pytest

from fleetjolt.llm import search
from fleetjolt.llm.kd_tree import METRICS, NO_MATCH, KdTree, Metric
from fleetjolt.llm.parcels import deserialize_fields
from tests.comparing import assert_same_rows

SCORE_FUNCTIONS = {
    "inner_product": lambda left, right: sum(
        a * b for a, b in zip_longest(left, right, fillvalue=0)
    ),
    "euclidean": lambda left, right: -sum(
        (a - b) ** 2 for a, b in zip_longest(left, right, fillvalue=0)
    ),
}


def collect_top_k(spark, vectors, queries, k, element_type="bigint", **settings):
    input_dfs = (
        spark.createDataFrame(
            rows, f"{id_column} bigint, vector array<{element_type}>"
        ).selectExpr("*", "0 AS score", "0 AS shard")
        for rows, id_column in ((vectors, "vec_id"), (queries, "query_id"))
    )
    return sorted(search.top_k(*input_dfs, k, **settings).collect())


def brute_force(vectors, queries, k, metric):
    for query_id, query in queries:
        ranked = sorted(
            (-SCORE_FUNCTIONS[metric](query, vector), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(
    ("metric", "number"), [("inner_product", int), ("euclidean", float)]
)
def test_search_across_multiple_rounds_and_blocks_is_exact_with_ties(
    spark, monkeypatch, metric, number
):
    monkeypatch.setattr(search, "WAVE_GROWTH", 3)
    rng = random.Random(1)
    vectors = [
        (i, [number(3 if i % 3 == 0 else rng.randint(-4, 4)) for _ in range(3)])
        for i in range(400)
    ]
    queries = vectors[::20]
    size_settings = {"shard_rows": 60, "block_bytes": 450, "leaf_rows": 4}
    actual = collect_top_k(
        spark,
        vectors,
        queries,
        5,
        "bigint" if number is int else "double",
        metric=metric,
        skip_own_id=True,
        **size_settings,
    )
    assert_same_rows(actual, brute_force(vectors, queries, 5, metric))


def test_bounds_and_known_kth_match_prune_most_of_the_tree():
    points = np.random.default_rng(0).normal(size=(8192, 3))
    tree = KdTree.of(np.arange(len(points)), points, leaf_rows=16)
    scored_counts = []

    def score_and_count(rows, query):
        scored_counts.append(len(rows))
        return METRICS["euclidean"].score(rows, query)

    metric = Metric(score_and_count, METRICS["euclidean"].best_point)
    matches = tree.search(points[7], 5, metric, None, NO_MATCH)
    assert [vec_id for _, vec_id in matches] == np.argsort(
        ((points - points[7]) ** 2).sum(axis=1)
    )[:5].tolist()
    assert sum(scored_counts) < len(points) / 20

    scored_counts.clear()
    assert tree.search(points[7] + 50, 5, metric, None, matches[-1]) == []
    assert sum(scored_counts) == 2


def test_skips_invalid_rows_and_pads_short_vectors(spark):
    invalid_rows = [
        (1, None),
        (2, [None, 9.0]),
        (3, [math.nan, 9.0]),
        (4, [math.inf, 9.0]),
        (None, [9.0, 9.0]),
    ]
    vectors = [*invalid_rows, (5, [2.0]), (6, []), (7, [1.0, 2.0]), (7, [1.0, 2.0])]
    queries = [*invalid_rows, (9, [1.0, 1.0, 5.0]), (9, [2.0, 2.0])]
    assert collect_top_k(spark, vectors, queries, 9, "double") == [
        (9, 1, 7, 3),
        (9, 2, 7, 3),
        (9, 3, 5, 2),
        (9, 4, 6, 0),
    ]


@pytest.mark.parametrize("metric", METRICS)
def test_long_vector_does_not_inflate_padding_of_other_vectors(spark, metric):
    rng = random.Random(2)
    vectors = [
        (i, [rng.randint(-9, 9) for _ in range(i % 9 if i else 100_000)])
        for i in range(200)
    ]
    actual = collect_top_k(
        spark, vectors, vectors[:9], 3, metric=metric, skip_own_id=True, leaf_rows=4
    )
    assert_same_rows(actual, brute_force(vectors, vectors[:9], 3, metric))
    trees_df, _ = search._build_shard_trees(
        spark.createDataFrame(vectors, "vec_id bigint, vector array<bigint>"), 8192, 4
    )
    assert (
        sum(
            KdTree(*deserialize_fields(row.tree)).points.size
            for row in trees_df.collect()
        )
        < 102_000
    )


def test_large_integer_scores_are_exact_and_saturate_on_overflow(spark):
    vectors = [(1, [2**30, 0]), (2, [2**30, 1]), (3, [2**62, 0]), (4, [-(2**62), 0])]
    actual = collect_top_k(spark, vectors, [(0, [2**30, 1])], 4)
    assert [(row.vec_id, row.score) for row in actual] == [
        (3, 2**63 - 1),
        (2, 2**60 + 1),
        (1, 2**60),
        (4, 1 - 2**63),
    ]


def test_empty_vectors_or_queries_return_no_rows(spark):
    assert (
        collect_top_k(spark, [], [(1, [1])], 3)
        == collect_top_k(spark, [(1, [1])], [], 3)
        == []
    )
