"""Sessionization by inactivity gap that stays balanced when one key is hot.

A plain window partitioned by key sorts all of a hot key's rows in one task.
Instead, sessions are first found inside (key, time bucket) partitions. Only
the first and last session of each bucket can continue across a bucket edge,
so a second, tiny window over those edge sessions per key stitches them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def sessionize(
    df: DataFrame,
    key: str,
    ts: str,
    seq: str,
    item: str,
    gap_seconds: int,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Sessions per key: maximal runs, ordered by (ts, seq), in which each row is
    at most ``gap_seconds`` after the previous one.

    Rows repeating an event (same key and seq) count once: copies sit next
    to each other in the window order and are dropped there, without a
    separate deduplication shuffle. Rows without a key or an item are left out.
    Returns ``key, session_start,
    session_end, messages, reports`` where reports counts distinct ``item``
    values.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    micros = F.unix_micros(F.col(ts))
    rows = df.select(
        F.col(key).alias("k"), F.col(ts).alias("ts"), F.col(seq).alias("seq"), F.col(item).alias("item"),
        micros.alias("us"), F.floor(micros / F.lit(bucket_seconds * 1_000_000)).alias("bucket"),
    ).where(F.col("k").isNotNull())
    in_bucket = Window.partitionBy("k", "bucket").orderBy("us", "seq")
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("us").over(in_bucket)
    flagged = rows.withColumn("_new", F.when(prev.isNull() | ((F.col("us") - prev) > gap), 1).otherwise(0))
    # Each row learns its local session (number and start) in the same window.
    marked = (
        flagged.withColumn("lsid", F.sum("_new").over(running))
        .withColumn("lstart", F.max(F.when(F.col("_new") == 1, F.col("ts"))).over(running))
        .withColumn("_prev_seq", F.lag("seq").over(in_bucket))
        .where(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("seq")))
        # Both uses below then need the same columns, and Spark computes this once.
        .where(F.col("item").isNotNull())
    )

    # Only the first and last session of a bucket can continue across its edges.
    local = marked.groupBy("k", "bucket", "lsid").agg(
        F.min("us").alias("lstart_us"), F.max("us").alias("lend_us"), F.min("ts").alias("lstart")
    )
    local = local.withColumn("_last", F.max("lsid").over(Window.partitionBy("k", "bucket")))
    edges = local.where((F.col("lsid") == 1) | (F.col("lsid") == F.col("_last")))
    by_key = Window.partitionBy("k").orderBy("lstart_us", "bucket", "lsid")
    prev_end = F.lag("lend_us").over(by_key)
    edges = edges.withColumn("_new", F.when(prev_end.isNull() | ((F.col("lstart_us") - prev_end) > gap), 1).otherwise(0))
    edges = edges.withColumn("gid", F.sum("_new").over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    mapping = edges.withColumn("gstart", F.min("lstart").over(Window.partitionBy("k", "gid"))).select(
        "k", "bucket", "lsid", "gstart"
    )

    # Rows of interior sessions keep their local start; edge rows take the
    # stitched start. Adaptive execution broadcasts the mapping when its
    # measured size is small.
    placed = marked.join(mapping, ["k", "bucket", "lsid"], "left").select(
        "k", F.coalesce("gstart", "lstart").alias("gstart"), "ts", "item"
    )
    out = placed.groupBy("k", "gstart").agg(
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("item").alias("reports"),
    )
    return out.select(
        F.col("k").alias(key),
        F.col("gstart").alias("session_start"),
        "session_end",
        F.col("messages").cast("bigint").alias("messages"),
        F.col("reports").cast("bigint").alias("reports"),
    )
