"""Render logged conversations as training text, without their earlier snapshots.

Chat services log a conversation again after every turn, so most logged rows are
beginnings of longer ones. Every turn gets the rolling hash of all turns up to it.
A conversation whose last hash equals a hash inside a longer conversation is a
snapshot of that one and is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from wideload.sources.tables import scan_table

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def rolling_hashes(turns: DataFrame) -> DataFrame:
    """Columns conv_id, position (from 1), length, and the two hashes h1 and h2 of
    the conversation up to that position.

    A turn's own hash covers its position, role and text; the hashes up to a
    position are combined by exclusive-or, which makes them a running aggregate.
    """
    by_turn = W.partitionBy("conv_id").orderBy("turn", "h1", "h2")
    own = turns.select("conv_id", "turn", *[
        F.xxhash64(F.lit(seed), F.struct("role", "text")).alias(name) for seed, name in ((1, "h1"), (2, "h2"))
    ]).distinct()
    placed = own.withColumn("position", F.row_number().over(by_turn))
    up_to = by_turn.rowsBetween(W.unboundedPreceding, W.currentRow)

    def rolled(h: str) -> Column:
        return F.bit_xor(F.xxhash64("position", h)).over(up_to).alias(h)

    return placed.select("conv_id", "position", F.count("*").over(W.partitionBy("conv_id")).alias("length"),
                         rolled("h1"), rolled("h2"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Columns conv_id and n_copies of the conversations that begin no longer one.

    Equal conversations collapse to the smallest conv_id first; ``n_copies``
    counts them. So neither a popular opening nor a conversation logged very
    often puts many rows under one join key.
    """
    hashes = rolling_hashes(turns)
    key = ["position", "h1", "h2"]
    whole = hashes.where("position = length").groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    openings = hashes.where("position < length").select(*key).distinct()
    return whole.join(openings, key, "left_anti").select("conv_id", "n_copies")


def rendered(role: Column, text: Column) -> Column:
    """One turn with its markers. Markers inside a text are broken up by a space."""
    plain = [F.replace(F.coalesce(c, F.lit("")), F.lit("<|"), F.lit("< |")) for c in (role, text)]
    return F.concat(F.lit(TURN_START), plain[0], F.lit("\n"), plain[1], F.lit(TURN_END + "\n"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per maximal conversation: conv_id, n_copies, n_turns and text.

    Turns are ordered by their number, nulls first; turns with equal numbers by a
    hash of their content. Exact repeats of a row count once. Null roles and texts
    render as empty. Rows without a conv_id are left out. Other columns are
    ignored. An empty table gives no rows.
    """
    own = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text")
    kept = maximal_conversations(own)
    content = F.struct("role", "text")
    rows = own.join(kept, "conv_id").select(
        "conv_id", "n_copies",
        F.struct("turn", F.xxhash64(F.lit(1), content).alias("h1"), F.xxhash64(F.lit(2), content).alias("h2"),
                 rendered(F.col("role"), F.col("text")).alias("line")).alias("line"))
    in_order = F.sort_array(F.collect_set("line"))
    return rows.groupBy("conv_id").agg(F.first("n_copies").alias("n_copies"), in_order.alias("lines")).select(
        "conv_id", "n_copies", F.size("lines").alias("n_turns"), F.array_join("lines.line", "").alias("text"))


def formatted_conversations(spark: SparkSession, base: str) -> DataFrame:
    """Render all logged conversations that are not snapshots of longer ones."""
    return format_conversations(scan_table(spark, base, "conversations"))
