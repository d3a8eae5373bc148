"""Jobs over the warehouse fault-event table, partitioned by (ds, region)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideload.functions.report import ascii_upper, strip_spaces
from wideload.plans.common import table_name
from wideload.session import configure, scratch_path
from wideload.sinks.partitioned import PartitionedTable
from wideload.sources.tables import scan_table

FAULT_COLUMNS = ("vin", "report_id", "dtc_code", "dtc_status", "ecu", "mileage_km", "event_ts", "ds", "region")
FAULT_DDL = ("vin string, report_id string, dtc_code string, dtc_status string, ecu string, "
             "mileage_km double, event_ts timestamp, ds string, region string")


def fault_events(spark: SparkSession, base: str) -> DataFrame:
    """The fault-event table with its nine columns."""
    configure(spark)
    return scan_table(spark, base, "fault_events").select(*FAULT_COLUMNS)


def fault_events_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Distinct rows over all nine columns, with how often each occurs."""
    return fault_events(spark, base).groupBy(*FAULT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def fault_events_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per (ds, ecu), over distinct rows: events, vehicles, current events and
    mean mileage."""
    distinct_rows = fault_events(spark, base).distinct()
    return distinct_rows.groupBy("ds", "ecu").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("vin").alias("vehicles"),
        F.sum(F.when(F.col("dtc_status") == "current", 1).otherwise(0)).cast("bigint").alias("current_events"),
        F.avg("mileage_km").alias("avg_mileage_km"),
    )


def fault_code_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events per code, with codes trimmed of ASCII spaces and upper-cased."""
    fe = fault_events(spark, base).select(ascii_upper(strip_spaces(F.col("dtc_code"))).alias("code"), "vin", "event_ts")
    return fe.groupBy("code").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("vin").alias("vehicles"),
        F.min("event_ts").alias("first_event"),
        F.max("event_ts").alias("last_event"),
    )


def fault_partition_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Partitions (ds, region) with row count, distinct vins and time range;
    a null region and an empty one are separate partitions."""
    return fault_events(spark, base).groupBy("ds", "region").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("vin").alias("vins"),
        F.min("event_ts").alias("first_event"),
        F.max("event_ts").alias("last_event"),
    )


# The day read by the single-partition example jobs.
EXAMPLE_DAY = "20260315"
EXAMPLE_REGION = "03"
# Specs read together: overlapping ones, an empty-text region and a day
# with no rows.
EXAMPLE_SPECS = (
    {"ds": "20260310"},
    {"ds": "20260310", "region": "05"},
    {"ds": "20260312", "region": "01"},
    {"region": ""},
    {"ds": "20260401"},
)


def partitioned_fault_events(spark: SparkSession, base: str, *partition_columns: str) -> PartitionedTable:
    """Store all fault events in a new warehouse table with these partition columns."""
    table = PartitionedTable(spark, table_name("fault_events"), partition_columns)
    table.create(scratch_path(spark, "fault-events"), FAULT_DDL)
    table.append(fault_events(spark, base))
    return table


def read_day_partition(spark: SparkSession, base: str) -> DataFrame:
    """Rows of one day, read from a table partitioned by day (exact text match on ds)."""
    table = partitioned_fault_events(spark, base, "ds")
    return table.read_partitions([{"ds": EXAMPLE_DAY}]).select(*FAULT_COLUMNS)


def read_day_region_partition(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the partition named by a spec over both partition columns."""
    table = partitioned_fault_events(spark, base, "ds", "region")
    return table.read_partitions([{"ds": EXAMPLE_DAY, "region": EXAMPLE_REGION}]).select(*FAULT_COLUMNS)


def read_partition_specs(spark: SparkSession, base: str) -> DataFrame:
    """Rows matching any of several partition specs, each row once."""
    table = partitioned_fault_events(spark, base, "ds", "region")
    return table.read_partitions(EXAMPLE_SPECS).select(*FAULT_COLUMNS)


# Equivalent SQL (DuckDB dialect, tables as views under their names) for the
# jobs above; the tests compare each job with its statement.
FAULT_EVENTS_DEDUP_SQL = """
SELECT vin, report_id, dtc_code, dtc_status, ecu, mileage_km, event_ts, ds, region,
       count(*)::BIGINT AS copies
FROM fault_events
GROUP BY vin, report_id, dtc_code, dtc_status, ecu, mileage_km, event_ts, ds, region
"""

FAULT_EVENTS_DAILY_SUMMARY_SQL = """
SELECT ds, ecu, count(*)::BIGINT AS events, count(DISTINCT vin)::BIGINT AS vehicles,
       sum(CASE WHEN dtc_status = 'current' THEN 1 ELSE 0 END)::BIGINT AS current_events,
       avg(mileage_km) AS avg_mileage_km
FROM (SELECT DISTINCT * FROM fault_events)
GROUP BY ds, ecu
"""

FAULT_CODE_COUNTS_SQL = """
SELECT translate(trim(dtc_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code,
       count(*)::BIGINT AS events, count(DISTINCT vin)::BIGINT AS vehicles,
       min(event_ts) AS first_event, max(event_ts) AS last_event
FROM fault_events
GROUP BY 1
"""

FAULT_PARTITION_INVENTORY_SQL = """
SELECT ds, region, count(*)::BIGINT AS row_count, count(DISTINCT vin)::BIGINT AS vins,
       min(event_ts) AS first_event, max(event_ts) AS last_event
FROM fault_events
GROUP BY ds, region
"""

READ_DAY_PARTITION_SQL = """
SELECT vin, report_id, dtc_code, dtc_status, ecu, mileage_km, event_ts, ds, region
FROM fault_events WHERE ds = '20260315'
"""

READ_DAY_REGION_PARTITION_SQL = """
SELECT vin, report_id, dtc_code, dtc_status, ecu, mileage_km, event_ts, ds, region
FROM fault_events WHERE ds = '20260315' AND region = '03'
"""

READ_PARTITION_SPECS_SQL = """
SELECT vin, report_id, dtc_code, dtc_status, ecu, mileage_km, event_ts, ds, region
FROM fault_events
WHERE ds = '20260310' OR (ds = '20260310' AND region = '05') OR (ds = '20260312' AND region = '01')
   OR region = '' OR ds = '20260401'
"""
