"""Approximate summaries with bounded memory per task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, report_share: float, error_share: float) -> DataFrame:
    """Keys holding more than ``report_share`` of the rows, with estimated counts.

    One pass keeps a frequent-items sketch per task and merges the sketches. Its
    counters are many enough that an estimate is off by less than ``error_share`` of
    all rows. Memory does not depend on the number of distinct keys.
    """
    reported = math.ceil(1 / report_share)
    counters = max(10_000, reported, math.ceil(4 / error_share))
    rows = df.where(F.col(key).isNotNull())
    found = rows.agg(F.count("*").alias("total"), F.expr(f"approx_top_k({key}, {reported}, {counters})").alias("top"))
    return found.select("total", F.inline("top")).where(F.col("count") > report_share * F.col("total")).select(
        F.col("item").alias(key), F.col("count").cast("double").alias("estimate"))
