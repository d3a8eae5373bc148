"""Jobs over the report message feed: validation outcomes, parsed keys, cell
writes and monitoring profiles.

Messages redelivered after consumer restarts repeat a whole row with the same
``msg_seq``. Profiles that count each message once deduplicate narrow
projections (seq plus a few small columns), never the payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from wideload.functions.json import variant_string
from wideload.functions.report import (
    cell_message,
    id_form,
    key_mismatch_kind,
    report_lag_seconds,
    report_time_kind,
    utc_day,
    vin_kind,
)
from wideload.operators.validate import ACCEPTED, OUTCOMES, rejected
from wideload.plans.common import accepted_messages, cell_writes, classified, messages, with_text, with_zero_rows
from wideload.operators.sketches import heavy_hitters
from wideload.operators.sessions import sessionize


def classify_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every message with the first validation check it fails, or 'accepted'."""
    return classified(spark, base).select("msg_seq", "reason", "vin", "id")


def reject_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    """Messages and distinct log positions per outcome, all five outcomes listed."""
    counts = classified(spark, base).groupBy("reason").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("msg_seq").alias("distinct_seq")
    )
    return with_zero_rows(spark, counts, "reason", OUTCOMES)


def parse_report_keys(spark: SparkSession, base: str) -> DataFrame:
    """Accepted messages as (seq, vin, id, raw); raw is the text as received."""
    return accepted_messages(spark, base).select(
        F.col("msg_seq").alias("seq"), "vin", "id", F.col("value").alias("raw")
    )


def report_cell_writes(spark: SparkSession, base: str) -> DataFrame:
    """One cell write per accepted message: vin row, family cf1, id column."""
    return cell_writes(spark, base)


def cell_json_message_frame(spark: SparkSession, base: str) -> DataFrame:
    """Each cell write as (seq, message), the JSON the topic sink publishes."""
    cells = cell_writes(spark, base)
    return cells.select(
        "seq", cell_message(F.col("row_key"), F.col("family"), F.col("qualifier"), F.col("value")).alias("message")
    )


def report_id_form_audit(spark: SparkSession, base: str) -> DataFrame:
    """Accepted messages by how the id is written, with id texts that two
    forms map to the same column name."""
    acc = accepted_messages(spark, base, keep_report=True)
    forms = acc.select(
        "msg_seq", "id", id_form(F.variant_get(F.col("report"), "$.id", "variant"), F.col("id")).alias("form")
    ).distinct()
    per_form_id = forms.groupBy("id", "form").agg(F.count(F.lit(1)).alias("m"))
    per_id = per_form_id.groupBy("id").agg(
        F.count(F.lit(1)).alias("nforms"), F.collect_list(F.struct("form", "m")).alias("fm")
    )
    flat = per_id.select("id", "nforms", F.inline("fm"))
    counts = flat.groupBy("form").agg(
        F.sum("m").cast("bigint").alias("messages"),
        F.count(F.lit(1)).alias("ids"),
        F.sum(F.when(F.col("nforms") > 1, 1).otherwise(0)).cast("bigint").alias("colliding"),
    )
    return with_zero_rows(spark, counts, "form", ("digits", "string", "integer", "decimal", "other"))


def vin_format_audit(spark: SparkSession, base: str) -> DataFrame:
    """Accepted messages and distinct vins by vin form: standard, fixable, other."""
    seqs = accepted_messages(spark, base).select("msg_seq", "vin").distinct()
    kinds = seqs.groupBy("vin").agg(F.count(F.lit(1)).alias("m")).select("vin", "m", vin_kind(F.col("vin")).alias("kind"))
    counts = kinds.groupBy("kind").agg(F.sum("m").cast("bigint").alias("messages"), F.count(F.lit(1)).alias("vins"))
    return with_zero_rows(spark, counts, "kind", ("standard", "fixable", "other"))


def message_key_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Accepted messages whose topic key is null or differs from the payload vin."""
    acc = accepted_messages(spark, base)
    kind = key_mismatch_kind(F.col("msg_key"), F.col("vin"))
    return acc.select("msg_seq", "msg_key", "vin", kind.alias("kind")).where(F.col("kind").isNotNull()).distinct()


def vehicle_message_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct accepted messages per vin."""
    acc = accepted_messages(spark, base).select("vin", "msg_seq")
    return acc.groupBy("vin").agg(F.count_distinct("msg_seq").alias("messages"))


def hot_vehicle_share(spark: SparkSession, base: str) -> DataFrame:
    """The ten busiest vehicles by accepted messages and their share of traffic.

    Top ten by a distributed ordered take; the total is a scalar subquery over
    the same per-vin counts.
    """
    per_vin = vehicle_message_counts(spark, base)
    total = per_vin.select(F.sum("messages")).scalar()
    top = per_vin.orderBy(F.col("messages").desc(), F.col("vin").asc()).limit(10)
    w = Window.orderBy(F.col("messages").desc(), F.col("vin").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "vin",
        "messages",
        (F.col("messages") / total).cast("double").alias("share"),
    )


def shared_report_ids(spark: SparkSession, base: str) -> DataFrame:
    """Report ids that occur under two or more vins."""
    pairs = accepted_messages(spark, base).select("id", "vin", "msg_seq").distinct()
    per_vin = pairs.groupBy("id", "vin").agg(F.count(F.lit(1)).alias("m"))
    return (
        per_vin.groupBy("id")
        .agg(F.count(F.lit(1)).alias("vins"), F.sum("m").cast("bigint").alias("messages"))
        .where(F.col("vins") >= 2)
    )


def approx_daily_vehicles(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day: exact distinct accepted messages, approximate distinct vins
    (HyperLogLog++, 1% relative standard deviation).

    Messages are made distinct first (a message has one vin), so the sketch
    is kept once per day and task, not once per message as a distinct count
    beside it would force.
    """
    acc = accepted_messages(spark, base).select(utc_day(F.col("msg_ts")).alias("day"), "msg_seq", "vin").distinct()
    return acc.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("vin", 0.01).cast("double").alias("vehicles"),
    )


def approx_heavy_vehicles(spark: SparkSession, base: str) -> DataFrame:
    """Vehicles sending a large share of accepted messages, found with bounded
    per-task summaries (see :func:`wideload.operators.sketches.heavy_hitters`)."""
    seqs = accepted_messages(spark, base).select("msg_seq", "vin").distinct()
    return heavy_hitters(seqs, "vin", report_share=0.015, error_share=0.0025).select(
        "vin", F.col("estimate").alias("est_messages")
    )


def payload_size_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day: messages, total and largest UTF-8 size, and count over 16 KiB."""
    sized = (
        messages(spark, base)
        .where(F.col("value").isNotNull())
        .select("msg_seq", utc_day(F.col("msg_ts")).alias("day"), F.octet_length("value").alias("bytes"))
        .distinct()
    )
    return sized.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("bytes").cast("bigint").alias("total_bytes"),
        F.max("bytes").cast("bigint").alias("max_bytes"),
        F.sum(F.when(F.col("bytes") > 16384, 1).otherwise(0)).cast("bigint").alias("over_16k"),
    )


def daily_accepted_volume(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day: rows, distinct messages, accepted and rejected, distinct vins."""
    per_seq = (
        classified(spark, base)
        .select(utc_day(F.col("msg_ts")).alias("day"), "msg_seq", "reason", "vin")
        .groupBy("day", "msg_seq", "reason", "vin")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    is_acc = F.col("reason") == ACCEPTED
    return per_seq.groupBy("day").agg(
        F.sum("copies").cast("bigint").alias("messages"),
        F.count(F.lit(1)).alias("distinct_messages"),
        F.sum(F.when(is_acc, 1).otherwise(0)).cast("bigint").alias("accepted"),
        F.sum(F.when(is_acc, 0).otherwise(1)).cast("bigint").alias("rejected"),
        F.count_distinct(F.when(is_acc, F.col("vin"))).alias("vehicles"),
    )


def quarantine_by_partition(spark: SparkSession, base: str) -> DataFrame:
    """Rejected messages per topic partition and reason."""
    rej = (
        rejected(classified(spark, base))
        .select("msg_partition", "reason", "msg_seq", F.col("msg_key").isNull().alias("null_key"))
        .distinct()
    )
    return rej.groupBy("msg_partition", "reason").agg(
        F.count(F.lit(1)).alias("rejects"),
        F.min("msg_seq").alias("first_seq"),
        F.max("msg_seq").alias("last_seq"),
        F.sum(F.when(F.col("null_key"), 1).otherwise(0)).cast("bigint").alias("null_keys"),
    )


def redelivery_audit(spark: SparkSession, base: str) -> DataFrame:
    """Log positions delivered more than once, with their copy count."""
    m = messages(spark, base).select("msg_seq", "msg_partition", "msg_ts")
    return (
        m.groupBy("msg_seq")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("msg_partition").alias("msg_partition"), F.min("msg_ts").alias("msg_ts"))
        .where(F.col("copies") >= 2)
    )


def correction_history(spark: SparkSession, base: str) -> DataFrame:
    """Cells written with two or more distinct values, with send counts, log
    range and current value.

    Values are compared by hash within a cell; only the current text of a
    corrected cell is fetched.
    """
    sends = accepted_messages(spark, base).select(
        F.col("vin").alias("row_key"), F.col("id").alias("qualifier"), "msg_seq", "msg_partition",
        F.xxhash64("value").alias("text_hash")).distinct()
    cells = sends.groupBy("row_key", "qualifier", "text_hash").agg(
        F.count(F.lit(1)).alias("sends"), F.min("msg_seq").alias("first_seq"),
        F.max(F.struct("msg_seq", "msg_partition")).alias("last"))
    corrected = cells.groupBy("row_key", "qualifier").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("sends").alias("sends"), F.min("first_seq").alias("first_seq"),
        F.max("last").alias("last")).where("versions >= 2")
    return with_text(spark, base, corrected.select("*", "last.*")).select(
        "row_key", "qualifier", "versions", "sends", "first_seq", F.col("msg_seq").alias("last_seq"),
        F.col("value").alias("current_value"))


def vehicle_last_report(spark: SparkSession, base: str) -> DataFrame:
    """Per vin, its most recent accepted message and its count of distinct ids."""
    latest = F.max(F.struct("msg_seq", "msg_partition", "msg_ts", "id"))
    per_id = accepted_messages(spark, base).groupBy("vin", "id").agg(latest.alias("last"))
    per_vin = per_id.groupBy("vin").agg(F.count(F.lit(1)).alias("reports"), F.max("last").alias("last"))
    return with_text(spark, base, per_vin.select("vin", "reports", "last.*")).select(
        "vin", "id", "msg_ts", "value", "reports")


def vehicle_diagnostic_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each vehicle's accepted reports grouped into sessions split by more than
    30 minutes of silence."""
    acc = accepted_messages(spark, base).select("vin", "msg_ts", "msg_seq", "id")
    return sessionize(acc, key="vin", ts="msg_ts", seq="msg_seq", item="id", gap_seconds=1800)


def report_time_parse_audit(spark: SparkSession, base: str) -> DataFrame:
    """Accepted messages and vins by the state of their reportTime member."""
    acc = accepted_messages(spark, base, keep_report=True)
    kinds = acc.select(
        "msg_seq", "vin", report_time_kind(F.variant_get(F.col("report"), "$.reportTime", "variant")).alias("kind")
    ).distinct()
    counts = kinds.groupBy("kind").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("vin").alias("vehicles")
    )
    return with_zero_rows(spark, counts, "kind", ("missing", "null", "empty", "valid", "malformed"))


def report_lags(spark: SparkSession, base: str) -> DataFrame:
    """(day, msg_seq, lag) for accepted messages with a valid reportTime."""
    acc = accepted_messages(spark, base, keep_report=True)
    text = variant_string(F.variant_get(F.col("report"), "$.reportTime", "variant"))
    return (
        acc.select(
            utc_day(F.col("msg_ts")).alias("day"), "msg_seq", report_lag_seconds(F.col("msg_ts"), text).alias("lag")
        )
        .where(F.col("lag").isNotNull())
        .distinct()
    )


def upload_lag_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day: count, approximate p50/p90/p99 and exact maximum of upload lag."""
    lags = report_lags(spark, base)
    return lags.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("lag", 0.5, 10000).alias("p50"),
        F.percentile_approx("lag", 0.9, 10000).alias("p90"),
        F.percentile_approx("lag", 0.99, 10000).alias("p99"),
        F.max("lag").alias("max_lag"),
    )


def late_report_share(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day: reports, those over a day late, those ahead of their own time."""
    lags = report_lags(spark, base)
    agg = lags.groupBy("day").agg(
        F.count(F.lit(1)).alias("reports"),
        F.sum(F.when(F.col("lag") > 86400, 1).otherwise(0)).cast("bigint").alias("late"),
        F.sum(F.when(F.col("lag") < 0, 1).otherwise(0)).cast("bigint").alias("ahead"),
    )
    return agg.withColumn("late_share", (F.col("late") / F.col("reports")).cast("double"))


def payload_member_profile(spark: SparkSession, base: str) -> DataFrame:
    """Top-level member names of accepted reports: how many messages carry each,
    and how often its (last) value is null or a string."""
    acc = accepted_messages(spark, base, keep_report=True)
    members = acc.select(
        "msg_seq", F.explode(F.variant_get(F.col("report"), "$", "map<string,variant>")).alias("member", "v")
    )
    typed = members.select(
        "msg_seq", "member", F.schema_of_variant(F.col("v")).alias("t")
    ).select(
        "msg_seq", "member", (F.col("t") == "VOID").alias("is_null"), (F.col("t") == "STRING").alias("is_string")
    ).distinct()
    return typed.groupBy("member").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("is_null").cast("int")).cast("bigint").alias("null_values"),
        F.sum(F.col("is_string").cast("int")).cast("bigint").alias("string_values"),
    )


def reject_reason_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day and reject reason: distinct rejected messages, rows including
    redeliveries, and the number of topic partitions they came from. A bad
    producer shows as a reason that jumps on one day."""
    rej = rejected(classified(spark, base)).select(
        utc_day(F.col("msg_ts")).alias("day"), "reason", "msg_seq", "msg_partition"
    )
    per_seq = rej.groupBy("day", "reason", "msg_seq", "msg_partition").agg(F.count(F.lit(1)).alias("copies"))
    return per_seq.groupBy("day", "reason").agg(
        F.count(F.lit(1)).alias("rejects"),
        F.sum("copies").cast("bigint").alias("rows"),
        F.count_distinct("msg_partition").alias("partitions"),
    )


def reject_frame(spark: SparkSession, base: str) -> DataFrame:
    """Rejected messages, unchanged, with their reason."""
    return rejected(classified(spark, base)).select(
        "msg_seq", "msg_partition", "msg_ts", "msg_key", "value", "reason"
    )



# Equivalent SQL (DuckDB dialect, tables as views under their names) for the
# jobs above that do not depend on strict JSON validation.
REDELIVERY_AUDIT_SQL = """
SELECT msg_seq, count(*)::BIGINT AS copies, min(msg_partition) AS msg_partition, min(msg_ts) AS msg_ts
FROM report_messages GROUP BY msg_seq HAVING count(*) >= 2
"""

PAYLOAD_SIZE_PROFILE_SQL = """
SELECT day, count(*)::BIGINT AS messages, sum(b)::BIGINT AS total_bytes, max(b)::BIGINT AS max_bytes,
       sum(CASE WHEN b > 16384 THEN 1 ELSE 0 END)::BIGINT AS over_16k
FROM (SELECT DISTINCT msg_seq, CAST(timezone('UTC', msg_ts) AS DATE) AS day, strlen(value) AS b
      FROM report_messages WHERE value IS NOT NULL)
GROUP BY day
"""
