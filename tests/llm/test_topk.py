"""Exact search against all products."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import read_rows
from wideload.llm import topk


def plain(vectors, queries, k):
    out = set()
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_all_products(spark, request, folder):
    base = request.getfixturevalue(folder)
    vectors = {
        r["vec_id"]: [math.floor(1024 * x) for x in r["embedding"]]
        for r in read_rows(f"{base}/embeddings.parquet")
        if r["embedding"] is not None and all(x is not None and math.isfinite(x) for x in r["embedding"])
    }
    found = topk.nearest_embeddings(spark, base).collect()
    assert {tuple(r) for r in found} == plain(vectors, [i for i in vectors if i % 100 == 0], 10)


def test_ties_clusters_and_blocks(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(-900, 900, (6, 5))
    vectors = {i: (centres[i % 6] + rng.integers(-3, 4, 5)).tolist() for i in range(400)}
    vectors |= {i: [7, 7, 7, 7, 7] for i in range(400, 480)}
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in vectors.items()], "id long, vector array<double>")
    found = topk.top_products(df, F.col("id") % 7 == 0, k=4, block_rows=90).collect()
    assert {tuple(r) for r in found} == plain(vectors, range(0, 480, 7), 4)


def test_unusable_vectors_and_few_rows(spark):
    rows = [(0, [1.0, 0.5]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]),
            (None, [1.0, 1.0]), (5, [-0.25, 1.0]), (0, [1.0, 0.5]), (6, [1.0])]
    df = spark.createDataFrame(rows, "key long, v array<double>")
    vectors = topk.scaled_vectors(df, "key", "v")
    assert [tuple(r) for r in topk.top_products(vectors, F.col("id") == 0).collect()] == [(0, 1, 5, 1024 * -256 + 512 * 1024)]
    assert topk.top_products(vectors.where("id < 0"), F.col("id") == 0).collect() == []


def test_every_vector_of_an_id_is_searched(spark):
    rows = [(0, [1.0, 0.0]), (0, [0.0, 1.0]), (0, [0.0, 1.0]), (1, [2.0, 0.0]), (1, [0.0, 3.0])]
    vectors = topk.scaled_vectors(spark.createDataFrame(rows, "key long, v array<double>"), "key", "v", scale=1)
    found = topk.top_products(vectors, F.col("id") == 0, k=2).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 2), (0, 1, 1, 3), (0, 2, 0, 0), (0, 2, 0, 0)]


def test_tree_covers_its_points():
    points = np.random.default_rng(4).integers(-50, 50, (700, 3)).astype(float)

    def walk(node):
        away = np.sqrt(((points[node.rows] - points[node.centre]) ** 2).sum(axis=1))
        assert away.max() <= node.radius + 1e-6
        if node.children:
            assert sorted(np.concatenate([c.rows for c in node.children])) == sorted(node.rows)
        for c in node.children:
            walk(c)

    walk(topk.cover_tree(points))
