"""Tests for top-k vector search, checked against brute-force scoring of all pairs."""

from __future__ import annotations

from collections import Counter
from operator import mul

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql
from tillwatch.llm import pivot_search, queries
from tillwatch.llm.pivot_search import build_index, quantize, search


def brute_force_search(rows: list[tuple], query_rows: list[tuple], k: int) -> Counter:
    results = Counter()
    for query_id, query in query_rows:
        scored = sorted((-sum(map(mul, query, x)), i) for i, x in rows if i != query_id)
        results.update(
            (query_id, n + 1, i, -score) for n, (score, i) in enumerate(scored[:k])
        )
    return results


def run_search(
    spark, rows: list[tuple], query_rows: list[tuple], k: int, **index_options
) -> Counter:
    def make_vectors_df(vector_rows: list[tuple]):
        vectors_df = spark.createDataFrame(
            vector_rows, "vec_id long, vector array<long>"
        )
        return vectors_df.selectExpr("*", "1 id", "2 score", "3 annulus")

    index = build_index(make_vectors_df(rows), **index_options)
    return Counter(map(tuple, search(index, make_vectors_df(query_rows), k).collect()))


def make_clustered_vectors(n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centroids = rng.integers(-60, 60, (6, 5))
    return centroids[rng.integers(0, 6, n_rows)] + rng.integers(-3, 4, (n_rows, 5))


def test_matches_brute_force_on_clusters_with_ties_and_duplicate_vectors(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(pivot_search, "QUERIES_PER_BLOCK", 40)
    vectors = make_clustered_vectors(1800)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    actual = run_search(
        spark, rows, rows[::17], 7, n_pivots=4, sample_rows=300, rows_per_annulus=150
    )
    assert actual == brute_force_search(rows, rows[::17], 7)


def test_handles_edge_case_vectors_duplicate_rows_and_fewer_rows_than_k(spark):
    large_value = 2**30 + 1
    valid_rows = [(1, [1, 2]), (1, [1, 2]), (2, []), (3, [5]), (4, [-1, 0, 9])]
    valid_rows += [(5, [large_value, 1]), (6, [large_value])]
    rows = [*valid_rows, (7, None), (8, [1, None]), (None, [1, 1]), (9, [2**62])]
    assert run_search(spark, rows, rows, 20) == brute_force_search(
        valid_rows, valid_rows, 20
    )


@pytest.mark.parametrize("rows, asked", [([], [(1, [1])]), ([(1, [1])], [])])
def test_handles_empty_input(spark, rows, asked):
    assert not run_search(spark, rows, asked, 3)


def test_expansion_stops_at_first_annulus_that_cannot_improve_top_k(monkeypatch):
    angles = np.linspace(0, np.pi, 5000)
    vectors = np.rint(
        100_000 * np.column_stack([np.cos(angles), np.sin(angles)])
    ).astype(np.int64)
    index_data = {
        "id": np.arange(5000),
        "vector": vectors.tolist(),
        "distance": np.linalg.norm(vectors - vectors[0], axis=1),
        "squared_norm": np.square(vectors).sum(axis=1).astype(float),
    }
    query_data = {
        "query": [0],
        "id": [-1],
        "vector": [vectors[900]],
        "floor": [pivot_search.NO_SCORE],
    }
    scored_vectors = []
    monkeypatch.setattr(
        pivot_search,
        "_inner_products",
        lambda a, b: scored_vectors.extend(b) or a @ b.T,
    )
    hits = pivot_search._search_rows(
        pa.table(query_data), pa.table(index_data), vectors[0], 5, skip_own_id=True
    )
    assert (
        hits["vec_id"].to_pylist() == np.argsort(-(vectors @ vectors[900]))[:5].tolist()
    )
    assert len(scored_vectors) < 600


def test_quantize_floors_values_and_returns_null_for_non_finite_or_overflow(spark):
    values = [0.5, -0.001, None, float("nan"), float("inf"), -3e38]
    df = spark.createDataFrame([(values,)], "x array<float>")
    assert df.select(quantize(F.col("x"), 64)).first()[0] == [
        32,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries.NEAREST_VECTORS_SQL, sample_dir)
    assert_same_rows(queries.nearest_vectors(spark, sample_dir), expected)
