"""Two copies of a table agree after a repair that writes only what differs."""

import random

import pytest

from wideload.operators.cells import latest_cells
from wideload.session import scratch_path
from wideload.sinks.reconcile import COLUMNS, ServingCopy, differences, digests, differing_keys, narrow, reconcile

CELL = "row_key string, family string, qualifier string, value string, seq long"


class Copy:
    """A table in memory that remembers what was merged into it."""

    def __init__(self, spark, name, cells):
        self.spark, self.cells, self.merged = spark, cells, []
        self.copy = ServingCopy(name, self.read, self.merge)

    def read(self):
        return latest_cells(self.spark.createDataFrame(self.cells, CELL)).select(*COLUMNS)

    def merge(self, cells):
        self.merged += map(tuple, cells.collect())
        self.cells = self.cells + self.merged


def newest(cells):
    best = {}
    for *key, value, seq in cells:
        best[tuple(key)] = max(best.get(tuple(key), (-1, b"", "")), (seq, value.encode(), value))
    return {(*key, value, seq) for key, (seq, _, value) in best.items()}


@pytest.mark.parametrize("ranges", [1, 50])
def test_both_copies_get_the_newest_cells(spark, ranges):
    rng = random.Random(ranges)
    every = [(f"V{rng.randrange(9)}", "cf1", str(rng.randrange(40)), rng.choice(["a", "b", "é", "z", ""]), rng.randrange(4))
             for _ in range(600)]
    a = Copy(spark, "a", [c for c in every if rng.random() < 0.9])
    b = Copy(spark, "b", [c for c in every if rng.random() < 0.9])
    before = newest(a.cells), newest(b.cells)
    found = reconcile(a.copy, b.copy, scratch_path(spark, "report"), ranges).collect()
    assert {tuple(r[:3]) for r in found} == {c[:3] for c in before[0] ^ before[1]}
    expected = newest([*before[0], *before[1]])
    assert {tuple(r) for r in a.read().collect()} == {tuple(r) for r in b.read().collect()} == expected
    assert set(a.merged) == expected - before[0] and set(b.merged) == expected - before[1]
    for r in found:
        seqs = [next((c[4] for c in side if c[:3] == tuple(r[:3])), None) for side in before]
        winner = before["ab".index(r.newest)]
        assert [r.a_seq, r.b_seq] == seqs and (*r[:3], r.value, r.seq) in winner & expected
    a.merged, b.merged = [], []
    assert reconcile(a.copy, b.copy, scratch_path(spark, "report"), ranges).isEmpty() and not a.merged + b.merged


def test_empty_tables_and_equal_ranges(spark):
    none = spark.createDataFrame([], CELL)
    some = spark.createDataFrame([("V", "cf1", str(i), "x", i) for i in range(20)], CELL)
    assert differing_keys(none, none).isEmpty() and differing_keys(some, some).isEmpty()
    assert differing_keys(some, none).count() == differing_keys(none, some).count() == 20
    assert digests(narrow(some, 1)).first() == digests(narrow(some.orderBy("seq").repartition(3), 1)).first()


def test_texts_are_filtered_before_they_move(spark):
    a, b = (Copy(spark, name, [("V", "cf1", str(i), name * (i == 7), i) for i in range(20)]) for name in "ab")
    found = differences(a.copy, b.copy)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # Each semi-join with the differing keys is below the aggregate that picks the visible cell.
    assert plan.count("Join LeftSemi") == 2
    assert [(r.qualifier, r.newest, r.value) for r in found.collect()] == [("7", "b", "b")]
