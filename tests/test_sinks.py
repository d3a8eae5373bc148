"""Sinks: replays change nothing, replaced tables never show partial content,
partition writes touch only their partitions, and the batch load keeps every
row."""

import uuid

import pytest

from wideload.operators.cells import latest_cells
from wideload.session import configure, scratch_path
from wideload.sinks.cells import CellTable
from wideload.sinks.keyed import KeyedTable
from wideload.sinks.partitions import (
    append_partitions,
    create_partitioned_table,
    overwrite_dynamic_partitions,
    overwrite_static_partition,
)
from wideload.sinks.tables import replace_table
from wideload.sources.tables import read_partitioned, scan_partition_list

CELL = "row_key string, family string, qualifier string, value string, seq bigint"
# Cell writes in two batches: (row_key, family, qualifier, value, seq).
BATCH0 = [("A", "cf1", "r1", "first", 1), ("A", "cf1", "r2", "other", 2), ("B", "cf1", "r1", "newer", 5)]
BATCH1 = [("A", "cf1", "r1", "second", 4), ("B", "cf1", "r1", "stale", 3)]
CURRENT = {("A", "cf1", "r1", "second", 4), ("A", "cf1", "r2", "other", 2), ("B", "cf1", "r1", "newer", 5)}


def name(prefix):
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def test_cell_table_resolves_latest_and_replays(spark):
    configure(spark)
    t = CellTable(spark, scratch_path(spark, "cells"), writer="w")
    t.write_batch(spark.createDataFrame(BATCH0, CELL), 0)
    t.write_batch(spark.createDataFrame(BATCH1, CELL), 1)
    t.write_batch(spark.createDataFrame(BATCH1, CELL), 1)
    assert {tuple(r) for r in t.current().collect()} == CURRENT
    for _ in range(2):
        t.compact()
        assert sorted(tuple(r) for r in t.versions().collect()) == sorted(CURRENT)
    t.write_batch(spark.createDataFrame(BATCH0, CELL), 0)
    assert {tuple(r) for r in t.current().collect()} == CURRENT
    t.write_batch(spark.createDataFrame([("B", "cf1", "r1", "latest", 9)], CELL), 2)
    assert ("B", "cf1", "r1", "latest", 9) in {tuple(r) for r in t.current().collect()}


class Interrupted(CellTable):
    """Runs something else between two steps of its own."""

    meanwhile = None

    def _batch_path(self, generation, batch_id):
        if self.meanwhile:
            step, self.meanwhile = self.meanwhile, None
            step()
        return super()._batch_path(generation, batch_id)


def test_batches_written_during_a_compaction_stay(spark):
    configure(spark)
    root = scratch_path(spark, "cells")
    compactor, writer = Interrupted(spark, root, writer="a"), Interrupted(spark, root, writer="b")
    writer.write_batch(spark.createDataFrame(BATCH0, CELL), 0)
    late = [[("L", "cf1", f"r{i}", "late", i)] for i in range(3)]
    # A whole batch before the snapshot is written.
    compactor.meanwhile = lambda: writer.write_batch(spark.createDataFrame(late[0], CELL), 1)
    compactor.compact()
    # A batch that began before a whole compaction and ends after it.
    writer.meanwhile = compactor.compact
    writer.write_batch(spark.createDataFrame(late[1], CELL), 2)
    expected = sorted([*BATCH0, *late[0], *late[1]])
    assert sorted({tuple(r) for r in compactor.current().collect()}) == expected
    # A compaction that fails leaves all cells in place, and the next one takes them up.
    compactor.meanwhile = lambda: 1 / 0
    with pytest.raises(ZeroDivisionError):
        compactor.compact()
    writer.write_batch(spark.createDataFrame(late[2], CELL), 3)
    expected = sorted([*expected, *late[2]])
    assert sorted({tuple(r) for r in compactor.current().collect()}) == expected
    compactor.compact()
    assert sorted(tuple(r) for r in compactor.versions().collect()) == expected


def test_keyed_table_merge_is_idempotent_and_order_free(spark):
    configure(spark)
    t = KeyedTable(spark, name("keyed"), scratch_path(spark, "keyed"), CELL,
                   key=("row_key", "family", "qualifier"), order=("seq", "value"), buckets=4)
    for i, b in enumerate([BATCH1, BATCH0, BATCH1, BATCH0]):
        t.merge_batch(spark.createDataFrame(b, CELL), i)
    assert {tuple(r) for r in t.read().collect()} == CURRENT


def test_latest_cells_breaks_seq_ties_by_value(spark):
    df = spark.createDataFrame([("A", "cf1", "q", "a", 1), ("A", "cf1", "q", "b", 1)], CELL)
    assert latest_cells(df).select("value").first()[0] == "b"


def test_replace_table_twice_gives_one_copy(spark):
    configure(spark)
    n = name("t")
    root = scratch_path(spark, "tbl")
    df = spark.createDataFrame(BATCH0, CELL)
    replace_table(spark, df, n, root)
    replace_table(spark, df, n, root)
    assert sorted(tuple(r) for r in spark.table(n).collect()) == sorted(BATCH0)


FAULT = "vin string, dtc_code string, ds string, region string"
# Made-up fault rows with a leading-zero region, an empty region and a null one.
FAULT_ROWS = [("V1", "P1", "20260301", "01"), ("V2", "P2", "20260301", "02"), ("V3", "P3", "20260302", "01"),
              ("V4", "P4", "20260302", ""), ("V5", "P5", "20260302", None), ("V1", "P1", "20260301", "01")]


def partitioned(spark):
    n = name("faults")
    create_partitioned_table(spark, n, scratch_path(spark, "fp"), FAULT, ("ds", "region"))
    append_partitions(spark, spark.createDataFrame(FAULT_ROWS, FAULT), n)
    return n


def test_partition_values_keep_their_text(spark):
    configure(spark)
    n = partitioned(spark)
    regions = {r.region for r in spark.table(n).collect()}
    assert regions == {"01", "02", None}


def test_partition_list_reads_only_matching_partitions(spark):
    configure(spark)
    n = partitioned(spark)
    df = scan_partition_list(spark.table(n), [{"ds": "20260301"}, {"ds": "20260301", "region": "01"}, {"ds": "20991231"}])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "20260301" in plan
    assert sorted(r.vin for r in df.collect()) == ["V1", "V1", "V2"]


def test_read_partitioned_path_keeps_text(spark):
    configure(spark)
    path = scratch_path(spark, "fpath")
    spark.createDataFrame(FAULT_ROWS, FAULT).write.partitionBy("ds", "region").parquet(path)
    df = read_partitioned(spark, path)
    assert {r.region for r in df.collect()} == {"01", "02", None}


def test_static_overwrite_replaces_one_partition(spark):
    configure(spark)
    n = partitioned(spark)
    incoming = spark.createDataFrame([("V9", "P9", "x", "y")], FAULT)
    overwrite_static_partition(spark, incoming, n, {"ds": "20260301", "region": "01"})
    rows = sorted((r.vin, r.ds, r.region) for r in spark.table(n).collect() if r.region is not None)
    assert rows == [("V2", "20260301", "02"), ("V3", "20260302", "01"), ("V9", "20260301", "01")]


def test_dynamic_overwrite_leaves_other_partitions(spark):
    configure(spark)
    n = partitioned(spark)
    overwrite_dynamic_partitions(spark, spark.createDataFrame([("V8", "P8", "20260302", "01")], FAULT), n)
    rows = sorted((r.vin, r.ds, r.region or "") for r in spark.table(n).collect())
    assert rows == [("V1", "20260301", "01"), ("V1", "20260301", "01"), ("V2", "20260301", "02"),
                    ("V4", "20260302", ""), ("V5", "20260302", ""), ("V8", "20260302", "01")]


def test_merge_statement_keeps_the_greater_version():
    """The MERGE issued for table formats, run by an in-process engine on
    replayed and reordered batches."""
    import duckdb

    from wideload.sinks.keyed import MergeIntoKeyedTable

    m = MergeIntoKeyedTable.__new__(MergeIntoKeyedTable)
    m.name, m.key, m.order = "serving", ("row_key", "family", "qualifier"), ("seq", "value")
    con = duckdb.connect()
    con.execute("CREATE TABLE serving (row_key VARCHAR, family VARCHAR, qualifier VARCHAR, value VARCHAR, seq BIGINT)")
    for batch in (BATCH1, BATCH0, BATCH1, BATCH0, [("A", "cf1", "r2", "other2", 2)]):
        con.execute("CREATE OR REPLACE TABLE stg (row_key VARCHAR, family VARCHAR, qualifier VARCHAR, value VARCHAR, seq BIGINT)")
        con.executemany("INSERT INTO stg VALUES (?, ?, ?, ?, ?)", batch)
        con.execute(m.merge_sql("stg"))
    got = set(con.execute("SELECT * FROM serving").fetchall())
    assert got == {("A", "cf1", "r1", "second", 4), ("A", "cf1", "r2", "other2", 2), ("B", "cf1", "r1", "newer", 5)}
