"""Jobs over the existing serving table and its merge with the report stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideload.operators.cells import CELL_KEY, merge_versions
from wideload.plans.common import cell_writes, current_cells, table_name
from wideload.plans.faults import fault_events
from wideload.session import configure, scratch_path
from wideload.sinks.clustered import ClusteredCells
from wideload.sources.tables import scan_table


def serving_cells(spark: SparkSession, base: str) -> DataFrame:
    """Stored cell versions of the serving table."""
    configure(spark)
    return scan_table(spark, base, "serving_cells")


def serving_latest_versions(spark: SparkSession, base: str) -> DataFrame:
    """Current value of each stored cell: greatest seq, then greatest value,
    then latest write time; with the number of stored versions."""
    store = serving_cells(spark, base)
    best = store.groupBy(*CELL_KEY).agg(
        F.max(F.struct("seq", "value", "write_ts")).alias("b"), F.count(F.lit(1)).alias("versions")
    )
    return best.select(*CELL_KEY, F.col("b.value").alias("value"), F.col("b.seq").alias("seq"),
                       F.col("b.write_ts").alias("write_ts"), "versions")


def merged_serving_cells(spark: SparkSession, base: str) -> DataFrame:
    """Stored versions and the stream's cell writes merged per cell key; the
    greatest (seq, value) wins and a full tie keeps the stored cell."""
    store = serving_cells(spark, base).select(*CELL_KEY, "value", "seq")
    return merge_versions(store, cell_writes(spark, base))


def serving_change_set(spark: SparkSession, base: str) -> DataFrame:
    """What merging the stream does to each cell key: insert, update, same,
    kept or untouched, with the stored and incoming seq.

    Both sides are reduced on the cell key first, so the full outer join
    reuses their partitioning.
    """
    old = serving_latest_versions(spark, base).select(*CELL_KEY, F.col("value").alias("old_value"), F.col("seq").alias("old_seq"))
    new = current_cells(spark, base).select(*CELL_KEY, F.col("value").alias("new_value"), F.col("seq").alias("new_seq"))
    j = old.join(new, list(CELL_KEY), "full")
    stream_wins = (F.col("new_seq") > F.col("old_seq")) | (
        (F.col("new_seq") == F.col("old_seq")) & (F.col("new_value") > F.col("old_value"))
    )
    change = (
        F.when(F.col("old_seq").isNull(), F.lit("insert"))
        .when(F.col("new_seq").isNull(), F.lit("untouched"))
        .when(stream_wins & (F.col("new_value") != F.col("old_value")), F.lit("update"))
        .when(stream_wins, F.lit("same"))
        .otherwise(F.lit("kept"))
    )
    return j.select(*CELL_KEY, change.alias("change"), "old_seq", "new_seq")


def merged_vehicle_wide_rows(spark: SparkSession, base: str) -> DataFrame:
    """Each (row_key, family) of the merged serving table as one map row."""
    merged = merged_serving_cells(spark, base)
    return merged.groupBy("row_key", "family").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("cells"),
        F.count(F.lit(1)).alias("cell_count"),
        F.sum(F.when(F.col("source") == "stream", 1).otherwise(0)).cast("bigint").alias("from_stream"),
    )


# How many vehicles the look-up job asks for.
WATCHED_VEHICLES = 10


def lookup_vehicle_reports(spark: SparkSession, base: str) -> DataFrame:
    """All stored cells of the vehicles with the most fault events, read by key from a
    serving table that is stored for look-ups."""
    events = fault_events(spark, base).groupBy("vin").count()
    watched = [r.vin for r in events.orderBy(F.desc("count"), "vin").limit(WATCHED_VEHICLES).collect()]
    table = ClusteredCells(spark, table_name("serving_by_vehicle"), scratch_path(spark, "serving-by-vehicle"))
    table.store(merged_serving_cells(spark, base).drop("source"))
    return table.lookup(watched)


# Equivalent SQL (DuckDB dialect, tables as views under their names).
SERVING_LATEST_VERSIONS_SQL = """
SELECT row_key, family, qualifier, value, seq, write_ts, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY seq DESC, value DESC, write_ts DESC) AS rn,
         count(*) OVER (PARTITION BY row_key, family, qualifier)::BIGINT AS versions
  FROM serving_cells)
WHERE rn = 1
"""
