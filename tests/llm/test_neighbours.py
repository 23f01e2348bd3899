"""Test LSH forest nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from shiftsignal.llm import neighbours, queries
from shiftsignal.llm.neighbours import (
    Forest,
    ForestSettings,
    measure_recall,
    nearest_neighbours,
)
from tests.builders import make_df, values
from tests.llm.corpus import add_conflicting_columns
from tests.traffic import shuffles


def table(spark, rows):
    return make_df(spark, "vec_id long, embedding array<double>", rows)


@pytest.mark.parametrize("spread_of_norms", [0, 1])
def test_recall_and_scores_against_brute_force(spark, spread_of_norms):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((3000, 32)) * rng.lognormal(
        0, spread_of_norms, (3000, 1)
    )
    vectors = table(spark, enumerate(matrix.tolist()))
    settings = ForestSettings(shard_values=40_000, block_values=2_000)
    results = values(
        nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20, settings)
    )

    dot_products = matrix @ matrix.T
    np.fill_diagonal(dot_products, -np.inf)
    ground_truth = {
        (q, v) for q in range(0, 3000, 20) for v in np.argsort(-dot_products[q])[:20]
    }
    assert [row[:2] for row in results] == [
        (q, r) for q in range(0, 3000, 20) for r in range(1, 21)
    ]
    assert results == sorted(results, key=lambda row: (row[0], -row[3]))
    assert all(
        score == pytest.approx(dot_products[q, v], rel=1e-12)
        for q, _, v, score in results
    )
    assert (
        len(ground_truth & {(q, v) for q, _, v, _ in results}) / len(ground_truth)
        >= 0.93
    )


def test_clustered_vectors_need_few_candidates(monkeypatch):
    rng = np.random.default_rng(2)
    matrix = np.repeat(rng.standard_normal((100, 32)), 40, 0) + rng.normal(
        0, 0.2, (4000, 32)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    scored_ids = set()
    original_best = neighbours._best
    monkeypatch.setattr(
        neighbours,
        "_best",
        lambda ids, *args: scored_ids.update(ids) or original_best(ids, *args),
    )
    forest = Forest(np.arange(4000), matrix, ForestSettings())
    [(ids, _)] = forest.search(np.array([0]), matrix[:1], 10)
    assert len(ids) == 10 and set(ids) < set(range(1, 40))
    assert len(scored_ids) < 200


def test_handles_ties_and_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, -1.0]),
        (3, [2.0, -1.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [9.0] * 3,
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    vectors = add_conflicting_columns(
        table(spark, rows), "shard", "score", "vector", "rank"
    )
    query_vectors = vectors.where("vec_id = 0 OR vec_id >= 10")
    expected = [(0, 1, 3, 2.0), (0, 2, 5, 2.0), (0, 3, 4, -1.0)]
    assert values(nearest_neighbours(vectors, query_vectors, 20)) == expected
    assert values(nearest_neighbours(vectors, query_vectors, 2)) == expected[:2]
    assert measure_recall(vectors, query_vectors, 2) == 1


def test_ties_between_identical_vectors_are_broken_by_smallest_id(spark):
    vectors = table(spark, [(n, [0.1, 0.7, -0.3]) for n in reversed(range(500))])
    settings = ForestSettings(shard_values=300)
    result_df = nearest_neighbours(vectors, vectors.where("vec_id = 1"), 3, settings)
    assert values(result_df, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_each_row_is_shuffled_once_regardless_of_query_count(spark):
    vectors = table(
        spark, enumerate(np.random.default_rng(3).standard_normal((900, 4)).tolist())
    )
    settings = ForestSettings(shard_values=1_200, block_values=8)
    with shuffles(spark) as shuffle_metrics:
        results = values(
            nearest_neighbours(vectors, vectors.where("vec_id < 40"), 1, settings)
        )
    # Each query is sent to three shards and gets one row back from each; the few extra rows
    # are partial count aggregates.
    assert len(results) == 40 and 0 < shuffle_metrics.rows - (900 + 40 * 3 * 2) <= 16


def test_nearest_neighbours_query_reaches_90_percent_recall(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    embeddings = values(
        queries.read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    matrix = np.array([vector for _, vector in embeddings])
    dot_products = matrix @ matrix.T
    np.fill_diagonal(dot_products, -np.inf)
    ground_truth = {
        (q, v)
        for q in range(0, len(matrix), 20)
        for v in np.argsort(-dot_products[q])[:20]
    }
    results = values(queries.nearest_neighbours(spark, data_dir), "query_id", "vec_id")
    assert len(results) == len(ground_truth) and len(
        ground_truth & set(results)
    ) >= 0.9 * len(ground_truth)


def test_empty_input_returns_no_neighbours(spark):
    assert values(nearest_neighbours(table(spark, []), table(spark, []), 5)) == []
