"""Vehicles that fall silent, as a stream that keeps a table of stretches.

Messages of a vehicle that follow each other closely form a stretch. The table keeps
where each stretch starts and its last message, not the messages between. A message may
arrive at any time: it starts a stretch, extends one or joins two, which withdraws the
silence between them. Redelivered messages change nothing. So the table stays small,
and its final content does not depend on batches, order or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wideload.operators.reports import scanned_systems
from wideload.operators.validate import classify

SILENT_HOURS = 72
# A stretch: its first time, then time, log position and current fault codes of its
# last message. Times are microseconds.
STRETCH = ("started", "last_ts", "last_seq", "current_entries")
STRETCHES_DDL = ", ".join(f"{name} bigint" for name in STRETCH)
# Stands for the messages without a vehicle, which only move the clock.
NO_VEHICLE = ""


def joined(stretches: DataFrame, hours: int = SILENT_HOURS) -> DataFrame:
    """Stretches of each vehicle, those at most ``hours`` apart made one.

    Where a vehicle has stretches of several runs of the stream, the latest run counts.
    """
    gap = hours * 3_600_000_000
    vehicle = ["bucket", "vin"]
    started, batch = F.min("started").alias("started"), F.max("_batch").alias("_batch")
    # Stretches that start in the same span of this length always belong together. Made one
    # before the shuffle, they leave few rows even of a vehicle with very many messages.
    span = (F.col("started") - F.pmod("started", F.lit(gap))).alias("span")
    near = stretches.groupBy(*vehicle, "_run", span).agg(started, F.max(F.struct(*STRETCH[1:])).alias("last"), batch)
    every = Window.partitionBy(*vehicle)
    earlier = every.orderBy("started").rowsBetween(Window.unboundedPreceding, -1)
    apart = F.col("started") - F.max("last.last_ts").over(earlier) > gap
    numbered = (
        near.withColumn("latest_run", F.max("_run").over(every)).where("_run = latest_run")
        .withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
        .withColumn("number", F.sum("apart").over(every.orderBy("started").rowsBetween(Window.unboundedPreceding, 0)))
    )
    return numbered.groupBy(*vehicle, "_run", "number").agg(started, F.max("last").alias("last"), batch).select(
        *vehicle, "started", "last.*", "_run", "_batch")


def vehicle_stretches(messages: DataFrame) -> DataFrame:
    """Each message as a stretch of its own, for :func:`joined`."""
    entries = F.flatten(F.transform(scanned_systems(F.col("report")), lambda s: s["entries"]))
    current = F.size(F.filter(entries, lambda e: e["status"] == "current"))
    ts = F.unix_micros("msg_ts")
    return classify(messages, keep_report=True).select(
        F.coalesce("vin", F.lit(NO_VEHICLE)).alias("vin"), ts.alias("started"), ts.alias("last_ts"),
        F.col("msg_seq").cast("bigint").alias("last_seq"),
        F.when(F.col("report").isNotNull(), current).otherwise(0).cast("bigint").alias("current_entries"))


def silences(vehicles: DataFrame, hours: int = SILENT_HOURS) -> DataFrame:
    """The silences that follow a message with a current fault code, from the latest
    stretches of every vehicle.

    A silence is open, without ``resumed_at``, while the vehicle sends nothing; it counts
    once the latest message of the whole feed is more than ``hours`` later.
    """
    clock = vehicles.agg(F.max("last_ts").alias("clock"))
    following = F.lead("started").over(Window.partitionBy("vin").orderBy("started"))
    last = vehicles.where(F.col("vin") != NO_VEHICLE).withColumn("next_ts", following)
    long_ago = F.col("clock") - F.col("last_ts") > hours * 3_600_000_000
    # The clock is a single row.
    return last.where("current_entries > 0").join(F.broadcast(clock)).where(F.col("next_ts").isNotNull() | long_ago).select(
        "vin", "last_seq", F.timestamp_micros("last_ts").alias("silent_since"), "current_entries",
        F.timestamp_micros("next_ts").alias("resumed_at"))
