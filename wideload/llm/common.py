"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wideload.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputation
    of what came before, and no step is evaluated twice.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filter_before_joins(spark: SparkSession) -> None:
    """Let Spark filter the large side of a join by a Bloom filter of the small
    side's keys, before it moves any text. By default it does so only from 10 GB."""
    prefix = "spark.sql.optimizer.runtime.bloomFilter"
    spark.conf.set(f"{prefix}.applicationSideScanSizeThreshold", "1m")
    spark.conf.set(f"{prefix}.creationSideThreshold", "64m")


def text_bytes(column: str = "text") -> Column:
    """The UTF-8 bytes of a text column; a null text is empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """A join key per row that also works for null and repeated ids.

    Rows that share it have the same id and the same text.
    """
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("hash"))


def block_pairs(rows: DataFrame, key: str, block_rows: int) -> DataFrame:
    """Deal rows into groups of at most about ``2 * block_rows`` rows so that any
    two rows with the same ``key`` meet in at least one group.

    Adds the columns ``block_a`` and ``block_b``; (key, block_a, block_b) names a
    group. A key with few rows forms the single group (0, 0). A frequent key is
    cut into blocks by row hash, and every pair of its blocks forms a group.
    """
    frequent = rows.groupBy(key).count().where(F.col("count") > block_rows).withColumn(
        "n_blocks", F.ceil(F.col("count") / block_rows).cast("int"))
    dealt = join_split(rows, frequent, key, "count", how="left").withColumn("n_blocks", F.coalesce("n_blocks", F.lit(1)))
    own = F.pmod(F.xxhash64(*rows.columns), F.col("n_blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    return (
        dealt.withColumn("own_block", own).withColumn("other_block", other)
        .withColumn("block_a", F.least("own_block", "other_block"))
        .withColumn("block_b", F.greatest("own_block", "other_block"))
        .drop("own_block", "other_block", "n_blocks")
    )


def join_split(rows: DataFrame, table: DataFrame, key: str, count: str, most: int = 100_000,
               how: str = "inner") -> DataFrame:
    """Join ``rows`` with the narrow rows that ``table`` holds, one for each key; ``how``
    is inner or left.

    ``count`` names the column of ``table`` that says how often a key occurs in
    ``rows``. Keys with more than a ``most``-th part of all occurrences, of which there
    are fewer than ``most``, go to all tasks. Only rows with rarer keys are dealt by
    key, so no task gets all rows of a frequent one.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    frequent = F.col(count) * most > total
    known = F.broadcast(table.where(frequent).drop(count))
    rare = table.where(~frequent).drop(count)
    if rare.isEmpty():
        return rows.join(known, key, how)
    others = rows.join(known.select(key), key, "left_anti")
    return rows.join(known, key).unionByName(others.join(rare, key, how))


def whole_groups(
    batches: Iterator[pa.RecordBatch], keys: list[str], enough_rows: int
) -> Iterator[pa.Table]:
    """Regroup Arrow batches sorted by ``keys`` into tables that never cut a group.

    A table is handed on once it holds ``enough_rows`` rows, so memory stays
    within that plus one group and one batch.
    """
    held: list[pa.RecordBatch] = []
    held_rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        held_rows += batch.num_rows
        if held_rows < enough_rows:
            continue
        table = pa.Table.from_batches(held)
        starts = group_starts(table, keys)
        cut = int(starts[-1])
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
            held_rows = table.num_rows - cut
    if held:
        yield pa.Table.from_batches(held)


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Row numbers at which a new group begins in a table sorted by ``keys``."""
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)
