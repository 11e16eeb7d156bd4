from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflake.llm import vector_search

SCHEMA = "vec_id long, vector array<long>, label int"


def _expected(vectors, queries, k):
    found = []
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(v, vectors[q], strict=True)), i)
                        for i, v in vectors.items() if i != q)
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize(("leaf", "spread", "size"), [(4096, 3, 100), (40, 300, 100), (40, 2, 1 << 28)])
def test_results_match_comparing_all_pairs(spark, monkeypatch, leaf, spread, size):
    monkeypatch.setattr(vector_search, "LEAF", leaf)
    monkeypatch.setattr(vector_search, "GROUP", 5)
    rng = np.random.default_rng(leaf + spread)
    middles = rng.integers(-spread * size, spread * size, (6, 8))
    made = middles[rng.integers(0, 6, 700)] + rng.integers(-size, size, (700, 8))
    made[100:330] = made[100]
    vectors = {int(i) * 3: v.tolist() for i, v in enumerate(made)}
    points = spark.createDataFrame([(i, v, 1) for i, v in vectors.items()], SCHEMA).repartition(4)
    got = vector_search.top_k(points, F.col("vec_id") % 30 == 0, 5).collect()
    assert sorted(tuple(r) for r in got) == _expected(vectors, [i for i in vectors if i % 30 == 0], 5)


def test_far_balls_are_left_out():
    queries = np.array([[100, 0], [101, 1]])
    bound = vector_search._group_bound(queries, np.array([[90.0, 0], [-90.0, 0]]), np.array([5.0, 5.0]))
    assert bound[0] > 9000 > 0 > bound[1]


def test_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(0, [1.0, -0.001]), (50, [0.5, 0.5]), (1, None), (2, [None, 1.0]), (3, [nan, 1.0]),
            (4, [inf, 1.0]), (5, []), (None, [1.0, 1.0]), (6, [1.0]), (0, [1.0, -0.001])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    points = docs.select("vec_id", vector_search.quantised(F.col("embedding"), 256).alias("vector"))
    got = vector_search.top_k(points, F.col("vec_id") % 50 == 0, 5).collect()
    score = 256 * 128 - 128
    assert sorted(tuple(r) for r in got) == [(0, 1, 50, score), (50, 1, 0, score)]
    assert vector_search.top_k(points.limit(0), F.col("vec_id") == 0, 5).count() == 0


def test_stored_rows_hold_one_vector(spark, monkeypatch):
    """Rows are read and sent to workers thousands at a time, so none may hold a whole leaf."""
    stored = []
    save = vector_search.saved

    def saved(df, purpose):
        stored.append(save(df, purpose))
        return stored[-1]

    monkeypatch.setattr(vector_search, "saved", saved)
    points = spark.range(3000).selectExpr("id as vec_id", "array(id % 7, id % 11, id % 13) as vector")
    assert vector_search.top_k(points, F.col("vec_id") % 50 == 0, 5).count() == 300
    sizes = [df.agg(F.max(F.length(c))).first()[0] for df in stored for c, kind in df.dtypes if kind == "binary"]
    assert stored and max(sizes, default=0) <= 3 * 8


def test_many_equal_scores_go_to_the_smallest_ids():
    ids, asked = np.arange(0, 20_000, 2), np.array([0, 6])
    queries, vectors = np.ones((2, 2), np.float32), np.ones((10_000, 2), np.float32)
    query, found, score = vector_search._multiply(
        asked, queries, np.full(2, -np.inf, np.float32), ids, vectors, 3)
    assert list(zip(query, found, score, strict=True)) == [(0, 2, 2), (0, 4, 2), (0, 6, 2), (6, 0, 2), (6, 2, 2), (6, 4, 2)]
