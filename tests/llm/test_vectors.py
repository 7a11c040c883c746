"""Vector searches against brute force, with odd and repeated vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm.inner_products import highest_products
from shelfwatch.llm.nearest_vectors import nearest_vectors


@pytest.fixture(scope="module")
def rows():
    points = np.random.default_rng(3).normal(size=(600, 16)).astype(np.float32)
    points[100:300] = points[100]  # one vector under many ids
    out = [(k, p.tolist(), "x") for k, p in enumerate(points)]
    return [*out, (600, None, "x"), (601, [], "x"), (602, [float("nan")] * 16, "x"), (603, [None] * 16, "x"), (604, [1.0, 2.0], "x")]


def test_products_are_exact(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    found = highest_products(vectors, F.col("vec_id") % 20 == 0, k=20, shard_rows=150).orderBy("query_id", "rank").collect()
    matrix = np.floor(64 * np.array([r[1] for r in rows[:600]], np.float32).astype(float)).astype(int)
    for q in range(0, 600, 20):
        scores = matrix @ matrix[q]
        want = [k for k in np.lexsort((np.arange(600), -scores)) if k != q][:20]
        own = [r for r in found if r.query_id == q]
        assert [r.vec_id for r in own] == want and [r.score for r in own] == [scores[k] for k in want]


def test_nearest_vectors_are_mostly_found(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    found = nearest_vectors(vectors, F.col("vec_id") % 100 == 0, k=10, shard_rows=150).collect()
    matrix, hits = np.array([r[1] for r in rows[:600]], np.float32).astype(float), 0
    for q in range(0, 600, 100):
        far = np.sqrt(((matrix - matrix[q]) ** 2).sum(axis=1))
        want = [k for k in np.lexsort((np.arange(600), far)) if k != q][:10]
        own = {r.vec_id: r.score for r in found if r.query_id == q}
        assert len(own) == 10 and all(abs(far[k] - s) < 1e-9 for k, s in own.items())
        hits += len(own.keys() & set(want))
    assert hits >= 0.9 * 60
    assert nearest_vectors(vectors.limit(0), F.lit(True)).count() == 0
