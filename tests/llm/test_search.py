"""Test exact top-k search against a brute-force reference implementation."""

import math

import numpy as np
import pyarrow as pa
import pytest

from lossbook.llm.kd_tree import EUCLIDEAN, INNER_PRODUCT, BestMatches, KDTree
from lossbook.llm.queries import nearest_embeddings
from lossbook.llm.search import _matches, quantize_vector, top_k
from lossbook.sql_definitions import get_sql_definition
from tests.comparison import assert_same_rows
from tests.llm.corpora import run_duckdb_query, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_search(points, query_ids, k, metric):
    for query_id in query_ids:
        query = points[query_id]
        scores = (
            points @ query
            if metric == INNER_PRODUCT
            else -((points - query) ** 2).sum(axis=1)
        )
        ranked = sorted(
            (-score, n) for n, score in enumerate(scores.tolist()) if n != query_id
        )
        yield from (
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(ranked[:k], start=1)
        )


@pytest.mark.parametrize("metric", [INNER_PRODUCT, EUCLIDEAN])
def test_sharded_search_handles_ties_and_duplicate_vectors(spark, metric):
    points = np.random.default_rng(0).integers(-4, 5, (600, 3)).astype(float)
    points[::3] = points[0]
    df = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(points.tolist())), VECTORS_SCHEMA)
    )
    result = top_k(
        df.filter("vec_id % 20 = 0"), df, 7, metric=metric, leaf_rows=4, shard_rows=20
    )
    assert sorted(map(tuple, result.collect())) == list(
        brute_force_search(points, range(0, 600, 20), 7, metric)
    )


@pytest.mark.parametrize("metric", [INNER_PRODUCT, EUCLIDEAN])
def test_prunes_by_bounding_box_and_previous_kth_score(metric):
    points = np.random.default_rng(1).normal(size=(8000, 3))
    ids = np.arange(8000)
    first_tree, second_tree = (
        KDTree(ids[shard], points[shard], 16)
        for shard in (slice(4000), slice(4000, None))
    )
    best_matches = BestMatches(50, 5)
    assert (
        first_tree.search(ids[:50], points[:50], best_matches, metric) < 0.1 * 50 * 4000
    )
    baseline_comparisons = second_tree.search(
        ids[:50], points[:50], BestMatches(50, 5), metric
    )
    assert (
        second_tree.search(ids[:50], points[:50], best_matches, metric)
        < baseline_comparisons
    )
    assert best_matches.ids.ravel().tolist() == [
        row[2] for row in brute_force_search(points, range(50), 5, metric)
    ]


def test_task_emits_only_matches_ranked_above_previous_kth_match():
    tree = KDTree(
        np.arange(10, 22, 2), np.array([[1.0], [2.0], [2.0], [3.0], [2.0], [2.0]]), 2
    )
    thresholds = {"bar_id": [15, 1], "bar_score": [2.0, 3.0]}
    queries = pa.table({"id": [1, 2], "vector": [[1.0], [1.0]], **thresholds})
    result = _matches(queries, [tree], 4, 1, INNER_PRODUCT)
    assert result.to_pydict() == {
        "query_id": [1, 1, 1],
        "id": [16, 12, 14],
        "score": [3, 2, 2],
    }


def test_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, []),
        (None, [9.0, 9.0]),
        (3, None),
    ]
    rows += [
        (4, [1.0, None]),
        (5, [math.nan, 1.0]),
        (6, [-math.inf, 1.0]),
        (7, [-0.01, 0.0]),
    ]
    df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    expected = [(0, 1, 1, 3.0), (0, 2, 2, 0.0), (0, 3, 7, -0.01)]
    assert_same_rows(
        top_k(df.filter("vec_id IN (0, 3, 5)"), df, 20).collect(), expected
    )
    quantized_rows = (
        df.filter("vec_id >= 2").select(quantize_vector("embedding", 64)).collect()
    )
    assert [row[0] for row in quantized_rows] == [[], None, None, None, None, [-1, 0]]


def test_empty_input(spark):
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    assert top_k(empty_df, empty_df, 3).collect() == []


def test_sample_embeddings_match_sql(spark, sample_dir):
    result = nearest_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    expected = run_duckdb_query(
        sample_dir, "embeddings", get_sql_definition("nearest_embeddings")
    )
    assert_same_rows(result.collect(), expected)
