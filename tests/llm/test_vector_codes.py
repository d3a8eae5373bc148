"""Vector codes against a plain version that compares every part with every entry."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from tests.conftest import read_rows
from wideload.llm import vector_codes


def plain(vectors, parts, entries, rounds):
    """``vectors`` as (id, integers); returns (id, code, error) rows and the codebooks."""
    width = len(vectors[0][1]) // parts
    cut = [(i, [v[p * width:(p + 1) * width] for p in range(parts)]) for i, v in sorted(vectors)]
    books = [[list(v[p]) for _, v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            chosen = defaultdict(list)
            for _, v in cut:
                chosen[nearest(v[p], book)[1]].append(v[p])
            for k, members in chosen.items():
                book[k] = [sum(x) // len(members) for x in zip(*members)]
    rows = []
    for i, v in cut:
        found = [nearest(part, book) for part, book in zip(v, books)]
        rows.append((i, "".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found)))
    return rows, books


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_all_comparisons(spark, request, folder):
    base = request.getfixturevalue(folder)
    kept = [r for r in read_rows(f"{base}/embeddings.parquet")
            if r["embedding"] is not None and all(x is not None and math.isfinite(x) for x in r["embedding"])]
    rows, books = plain([(r["vec_id"], [math.floor(256 * x) for x in r["embedding"]]) for r in kept], 16, 64, 2)
    by_label = defaultdict(int)
    labels = {r["vec_id"]: r["label"] for r in kept}
    for i, _, error in rows:
        by_label[labels[i]] += error
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    digest = hashlib.sha256(text.encode()).hexdigest()
    found = vector_codes.compressed_embeddings(spark, base).collect()
    assert sorted(map(tuple, found)) == [(i, code, e, by_label[labels[i]], digest) for i, code, e in rows]


def test_search_finds_the_lowest_of_equal_entries():
    rng = np.random.default_rng(5)
    entries = rng.integers(-4, 5, (40, 2))
    points = rng.integers(-9, 10, (3000, 2))
    every = np.square(points[:, None] - entries[None]).sum(axis=2)
    best, distance = vector_codes.nearest_entries(points, entries)
    assert (best == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_unusable_vectors_repeats_and_other_columns(spark):
    rows = [(3, [1.0, 0.5], "a", "x"), (1, None, "a", "x"), (2, [1.0, None], "a", "x"), (4, [float("nan"), 1.0], "a", "x"),
            (5, [float("-inf"), 1.0], None, "x"), (None, [0.0, 0.25], None, "x"), (3, [1.0, 0.5], "a", "x"),
            (6, [1.0, 0.5, 0.0, 0.0], "a", "x"), (7, [-1e30, 0.5], "b", "x")]
    df = spark.createDataFrame(rows, "key long, v array<double>, kind string, code string")
    codes, books = vector_codes.compress(df, "key", "v", "kind", parts=2, entries=2, rounds=1)
    found = sorted(map(tuple, codes.collect()), key=str)
    assert [r[:2] for r in found] == [(3, "a"), (3, "a"), (7, "b"), (None, None)]
    assert [len(b) for b in books] == [2, 2]


def test_no_vectors(spark):
    df = spark.createDataFrame([(1, None, 0)], "vec_id long, embedding array<float>, label int")
    codes, books = vector_codes.compress(df)
    assert codes.collect() == [] and books == []


def test_length_must_fit_the_parts(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0, 3.0], 0)], "vec_id long, embedding array<float>, label int")
    with pytest.raises(ValueError):
        vector_codes.compress(df, parts=2)
