"""Jobs between current reports and the warehouse: typed reports for analysts,
fault events with their report, and a backfill of missing fault events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideload.functions.json import strict_variant
from wideload.functions.report import ascii_upper, local_day, report_instant, strip_spaces
from wideload.operators.asof import asof_join
from wideload.operators.cells import DEFAULT_FAMILY
from wideload.operators.reports import code_entries, current_members, number_member, string_member
from wideload.plans.common import accepted_messages
from wideload.plans.current import current_systems
from wideload.plans.faults import FAULT_COLUMNS, fault_events
from wideload.plans.serving import serving_cells
from wideload.plans.streams import table_name
from wideload.plans.warehouse import result_rows
from wideload.session import scratch_path
from wideload.sinks.partitions import append_partitions, create_partitioned_table, overwrite_all_partitions
from wideload.sinks.tables import replace_table

REPORT_TABLE_DDL = ("vin string, report_id string, report_ts timestamp, lat double, lng double, "
                    "mileage_km double, battery double, soft_ver string, seq bigint, ds string")


def typed_reports(spark: SparkSession, base: str) -> DataFrame:
    """Current reports with their main members as typed columns.

    A malformed member is NULL and loses no report. ``ds`` is the local day of the
    report time, or of the message where that is missing or malformed.
    """
    report = F.col("report")
    reports = current_members(
        accepted_messages(spark, base, keep_report=True),
        report_ts=report_instant(string_member(report, "reportTime")),
        lat=number_member(report, "lat"), lng=number_member(report, "lng"),
        mileage_km=number_member(report, "mileage"), battery=number_member(report, "battery"),
        soft_ver=string_member(report, "softVer"))
    return reports.withColumn("ds", local_day(F.coalesce("report_ts", "msg_ts"))).drop("first_seq", "msg_ts")


def publish_reports_to_warehouse(spark: SparkSession, base: str) -> DataFrame:
    """Load the typed reports into a table partitioned by day and return the table."""
    name = table_name("reports")
    create_partitioned_table(spark, name, scratch_path(spark, "reports"), REPORT_TABLE_DDL, ("ds",))
    overwrite_all_partitions(spark, typed_reports(spark, base), name)
    return spark.table(name)


def serving_report_members(spark: SparkSession, base: str) -> DataFrame:
    """Software version and position from the serving table's reports after the stream is
    merged in: vin, report_id, report_seq, soft_ver, lat and lng.

    The members are read where the texts lie, so no text moves. Only if two different
    texts of a cell share the greatest seq are these compared.
    """
    report = F.col("report")
    stored = serving_cells(spark, base).where(F.col("family") == DEFAULT_FAMILY).select(
        F.col("row_key").alias("vin"), F.col("qualifier").alias("report_id"), "seq", "value",
        strict_variant(F.col("value")).alias("report"))
    sent = accepted_messages(spark, base, keep_report=True).select(
        "vin", F.col("id").alias("report_id"), F.col("msg_seq").alias("seq"), "value", "report")
    members = F.struct(string_member(report, "softVer").alias("soft_ver"), number_member(report, "lat").alias("lat"),
                       number_member(report, "lng").alias("lng"))
    key = ["vin", "report_id"]
    versions = stored.unionByName(sent).select(*key, "seq", "value", members.alias("members"))
    path = scratch_path(spark, "report-members")
    versions.select(*key, "seq", F.xxhash64("value").alias("text"), "members").groupBy(*key).agg(
        F.max(F.struct("seq", "text", "members")).alias("last"), F.min(F.struct(-F.col("seq"), "text")).alias("other"),
    ).withColumn("tied", F.col("last.text") != F.col("other.text")).write.parquet(path)
    newest = spark.read.parquet(path)
    tied = newest.where("tied").select(*key)
    found = newest.where("NOT tied").select(*key, F.col("last.seq").alias("report_seq"), "last.members.*")
    if tied.isEmpty():
        return found
    compared = versions.join(tied, key, "left_semi").groupBy(*key).agg(
        F.max(F.struct("seq", "value", "members")).alias("last"))
    return found.unionByName(compared.select(*key, F.col("last.seq").alias("report_seq"), "last.members.*"))


def fault_events_with_reports(spark: SparkSession, base: str) -> DataFrame:
    """Every fault event with the software version and position in its report.

    The report is the serving table's cell of the event's vin and report id after
    the stream is merged in. Events without one keep their row.
    """
    events = fault_events(spark, base).select("vin", "report_id", "dtc_code", "ecu", "event_ts", "ds")
    return events.join(serving_report_members(spark, base), ["vin", "report_id"], "left").select(
        *events.columns, "report_seq", "soft_ver", "lat", "lng")


def reported_fault_events(spark: SparkSession, base: str) -> DataFrame:
    """The fault codes in current reports as rows of the fault-event table."""
    report = F.col("report")
    reports = current_systems(spark, base, mileage_km=number_member(report, "mileage"),
                              report_ts=report_instant(string_member(report, "reportTime")))
    entries = code_entries(reports.withColumn("event_ts", F.coalesce("report_ts", "msg_ts")), "mileage_km", "event_ts")
    return entries.where("sys is not null and code is not null").select(
        "vin", "report_id", F.col("code").alias("dtc_code"), F.col("status").alias("dtc_status"),
        F.col("sys").alias("ecu"), "mileage_km", "event_ts", local_day(F.col("event_ts")).alias("ds"),
        F.lit(None).cast("string").alias("region"))


def backfill_fault_events(spark: SparkSession, reported: DataFrame, table: str) -> DataFrame:
    """Append the ``reported`` fault events that ``table`` lacks; returns them.

    An event is known when a row has its vin, report, control unit and code, the
    code without outer spaces and in upper case. Running again appends nothing.
    """
    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumn("code_key", ascii_upper(strip_spaces(F.col("dtc_code"))))

    key = ["vin", "report_id", "ecu", "code_key"]
    missing = keyed(reported).join(keyed(spark.table(table)).select(*key), key, "left_anti").select(*FAULT_COLUMNS)
    # Written first: the rows must not be computed anew once the table holds them.
    path = scratch_path(spark, "missing-events")
    missing.write.parquet(path)
    missing = spark.read.schema(missing.schema).parquet(path)
    append_partitions(spark, missing, table)
    return missing


def fault_events_as_of_report(spark: SparkSession, base: str) -> DataFrame:
    """Each fault event with its vehicle's latest accepted report at that moment, which
    tells the software then installed. Later reports and corrections do not count."""
    path = scratch_path(spark, "sent-reports")
    accepted_messages(spark, base, keep_report=True).select(
        "vin", F.col("id").alias("latest_id"), F.col("msg_seq").alias("latest_seq"), F.col("msg_ts").alias("latest_ts"),
        string_member(F.col("report"), "softVer").alias("soft_ver"),
    ).write.parquet(path)
    joined = asof_join(fault_events(spark, base), spark.read.parquet(path), "vin", "event_ts", "latest_ts",
                       order=("latest_seq",))
    return joined.select("vin", "report_id", "dtc_code", "ecu", "event_ts", "ds", "latest.latest_id", "latest.latest_seq",
                         "latest.latest_ts", "latest.soft_ver")


def vehicle_records(spark: SparkSession, base: str) -> DataFrame:
    """One record per vehicle with stored reports or fault events: its names, number of
    reports, last report, last known position and fault history."""
    usable = F.expr("lat IS NOT NULL AND lng IS NOT NULL AND NOT (lat = 0 AND lng = 0)")
    reports = serving_report_members(spark, base).groupBy("vin").agg(
        F.count(F.lit(1)).alias("reports"), F.max(F.struct("report_seq", "report_id")).alias("last"),
        F.max(F.when(usable, F.struct("report_seq", "report_id", "lat", "lng"))).alias("place"))
    faults = fault_events(spark, base).select("vin", ascii_upper(strip_spaces(F.col("dtc_code"))).alias("code"), "event_ts")
    history = faults.groupBy("vin").agg(
        F.count_distinct("code").alias("fault_codes"), F.max("event_ts").alias("last_fault_ts"))
    names = result_rows(spark, base).where("name IS NOT NULL").select(F.col("id").alias("vin"), "name").distinct()
    named = names.groupBy("vin").agg(F.array_sort(F.collect_list("name")).alias("names"))
    zero = F.lit(0).cast("bigint")
    return reports.join(history, "vin", "full").join(named, "vin", "left").select(
        "vin", F.coalesce("names", F.array().cast("array<string>")).alias("names"),
        F.coalesce("reports", zero).alias("reports"), F.col("last.report_id").alias("last_report_id"),
        F.col("last.report_seq").alias("last_seq"), "place.lat", "place.lng",
        F.coalesce("fault_codes", zero).alias("fault_codes"), "last_fault_ts")


def publish_vehicle_records(spark: SparkSession, base: str) -> DataFrame:
    """Replace the table of vehicle records that the data service reads, and read it."""
    name = table_name("vehicle_records")
    replace_table(spark, vehicle_records(spark, base), name, scratch_path(spark, "vehicle-records"))
    return spark.table(name)
