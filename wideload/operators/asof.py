"""As-of joins: each row with the latest earlier row of its key in another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W


def asof_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
              order: Sequence[str] = (), slice_seconds: int = 86_400, name: str = "latest") -> DataFrame:
    """Every row of ``left`` with a struct ``name``: the ``right`` row with the same
    ``key`` and the greatest ``right_time`` that is not after ``left_time``.

    Among equal times the greatest ``order`` columns win. Rows without such a match, a
    NULL key or a NULL time among them, get a NULL struct. ``left`` keeps all its rows
    and columns.

    Both tables are put in one order and each row takes the last ``right`` row before it,
    so no pairs are formed. A key's rows are sorted in slices of time. The last ``right``
    row of each slice, one narrow row, is carried over to the next ones. So the rows of a
    busy key spread over as many tasks as it has slices. Keep ``right`` narrow.
    """
    def sliced(rows: DataFrame, row: str, time: str, is_left: bool) -> DataFrame:
        return rows.select(
            F.col(key).alias("key"), F.col(time).alias("time"), F.lit(is_left).alias("is_left"),
            F.floor(F.unix_seconds(F.col(time).cast("timestamp")) / slice_seconds).alias("slice"),
            F.struct(*rows.columns).alias(row))

    earlier = sliced(right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()), "right", right_time, False)
    both = sliced(left, "left", left_time, True).unionByName(earlier, allowMissingColumns=True)
    ordered = W.partitionBy("key", "slice").orderBy("time", "is_left", *[f"right.{c}" for c in order])
    within = F.last("right", ignorenulls=True).over(ordered.rowsBetween(W.unboundedPreceding, W.currentRow))
    found = both.withColumn("within", within).where("is_left")
    newest = F.max_by("right", F.struct("time", *[F.col(f"right.{c}") for c in order]))
    ends = earlier.groupBy("key", "slice").agg(newest.alias("end"))
    # Slices with rows of either side, each with the last earlier end.
    slices = found.where("within IS NULL AND key IS NOT NULL").select("key", "slice").distinct()
    before = W.partitionBy("key").orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    carried = slices.withColumn("asked", F.lit(True)).join(ends, ["key", "slice"], "full").withColumn(
        "carried", F.last("end", ignorenulls=True).over(before)).where("asked").select("key", "slice", "carried")
    return found.join(carried, ["key", "slice"], "left").select("left.*", F.coalesce("within", "carried").alias(name))
