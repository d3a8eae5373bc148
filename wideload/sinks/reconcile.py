"""Find and mend the cells in which two copies of a keyed table disagree.

The tables are compared by digests first: each range of keys has the number of its
cells and a sum over their hashes, whatever their order. Only ranges with different
digests are looked at cell by cell, on keys, seqs and hashes of the values. These small
columns and the differing keys are stored, so each copy is resolved once for them. Texts
are read for the differing cells alone; when these are few, no other text is moved.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wideload.operators.cells import CELL_KEY
from wideload.session import scratch_path

COLUMNS = (*CELL_KEY, "value", "seq")
RANGES = 4096


@dataclass
class ServingCopy:
    """One copy of the table: how to read its current cells, one per key, and how to
    merge newer ones into it."""

    name: str
    read: Callable[[], DataFrame]
    merge: Callable[[DataFrame], None]


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def narrow(cells: DataFrame, ranges: int) -> DataFrame:
    """Keys with their range, seq and a hash that stands for seq and value."""
    return cells.select(*CELL_KEY, "seq", F.pmod(F.xxhash64(*CELL_KEY), F.lit(ranges)).alias("range"),
                        F.xxhash64(*COLUMNS).alias("hash"))


def digests(cells: DataFrame) -> DataFrame:
    """Per range of keys the number of cells and the sum of their hashes."""
    total = F.sum(F.col("hash").cast("decimal(20,0)"))
    return cells.groupBy("range").agg(F.count(F.lit(1)).alias("n"), total.alias("total"))


def differing_keys(a: DataFrame, b: DataFrame, ranges: int = RANGES) -> DataFrame:
    """Keys of the cells that only one table has or whose seq or value differ, with
    ``a_seq`` and ``b_seq``. Each table holds one cell per key."""
    a, b = (stored(narrow(side, ranges), "narrow") for side in (a, b))
    both = digests(a).alias("a").join(digests(b).alias("b"), "range", "full")
    same = F.col("a.n").eqNullSafe(F.col("b.n")) & F.col("a.total").eqNullSafe(F.col("b.total"))
    # At most ``ranges`` small numbers.
    differing = F.broadcast(both.where(~same).select("range"))
    left, right = (
        side.join(differing, "range").select(*CELL_KEY, F.col("seq").alias(f"{name}_seq"), F.col("hash").alias(f"{name}_hash"))
        for side, name in ((a, "a"), (b, "b"))
    )
    compared = left.join(right, list(CELL_KEY), "full")
    return compared.where(~F.col("a_hash").eqNullSafe(F.col("b_hash"))).select(*CELL_KEY, "a_seq", "b_seq")


def newer(seq: str, value: str, other_seq: str, other_value: str) -> Column:
    """Whether the first write wins: greater seq, then greater value; a missing one loses."""
    return F.coalesce(
        (F.col(seq) > F.col(other_seq)) | ((F.col(seq) == F.col(other_seq)) & (F.col(value) > F.col(other_value))),
        F.col(seq).isNotNull())


def differences(a: ServingCopy, b: ServingCopy, ranges: int = RANGES) -> DataFrame:
    """The differing cells: key, ``a_seq``, ``b_seq``, the name of the ``newest`` copy,
    and that copy's ``value`` and ``seq``."""
    cells = {"a": a.read(), "b": b.read()}
    found = keys = stored(differing_keys(cells["a"], cells["b"], ranges), "differing")
    for name, side in cells.items():
        # A short list of keys is broadcast, and then filters the cells where they are read.
        texts = side.join(keys.select(*CELL_KEY), list(CELL_KEY), "left_semi")
        found = found.join(texts.select(*CELL_KEY, F.col("value").alias(f"{name}_value")), list(CELL_KEY), "left")
    a_wins = newer("a_seq", "a_value", "b_seq", "b_value")
    return found.select(
        *CELL_KEY, "a_seq", "b_seq", F.when(a_wins, a.name).otherwise(b.name).alias("newest"),
        F.when(a_wins, F.col("a_value")).otherwise(F.col("b_value")).alias("value"),
        F.when(a_wins, F.col("a_seq")).otherwise(F.col("b_seq")).alias("seq"))


def reconcile(a: ServingCopy, b: ServingCopy, report: str, ranges: int = RANGES) -> DataFrame:
    """Bring both copies to the newest write of every cell.

    The differences are kept in the folder ``report`` before anything is merged, and
    returned from there. Each copy receives only the cells that the other has newer, so
    cells that agree are not written, and a run that stopped half-way can be repeated.
    """
    differences(a, b, ranges).write.parquet(report)
    found = a.read().sparkSession.read.parquet(report)
    for copy, other in ((a, b), (b, a)):
        missed = found.where(F.col("newest") == other.name).select(*COLUMNS)
        if not missed.isEmpty():
            copy.merge(missed)
    return found
