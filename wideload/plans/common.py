"""Shared inputs of the jobs: report messages, classified once per job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideload.operators.cells import latest_cells, to_cells
from wideload.operators.validate import accepted, classify
from wideload.session import configure
from wideload.sources.tables import scan_table

MESSAGE_COLUMNS = ("msg_seq", "msg_partition", "msg_ts", "msg_key", "value")


def table_name(prefix: str) -> str:
    """A catalog name not used before in this session."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def messages(spark: SparkSession, base: str) -> DataFrame:
    """The raw topic records."""
    configure(spark)
    return scan_table(spark, base, "report_messages").select(*MESSAGE_COLUMNS)


def classified(spark: SparkSession, base: str, keep_report: bool = False) -> DataFrame:
    """Every message with its validation outcome and the vin and id text."""
    return classify(messages(spark, base), keep_report=keep_report)


def accepted_messages(spark: SparkSession, base: str, keep_report: bool = False) -> DataFrame:
    """Accepted messages, redeliveries included."""
    return accepted(classified(spark, base, keep_report=keep_report))


def cell_writes(spark: SparkSession, base: str) -> DataFrame:
    """One cell write per accepted message, redeliveries included."""
    return to_cells(accepted_messages(spark, base))


def current_cells(spark: SparkSession, base: str) -> DataFrame:
    """Per (vin, id) of accepted messages, the write with the greatest seq."""
    cur = latest_cells(cell_writes(spark, base))
    return cur.select("row_key", "family", "qualifier", "value", "seq")


def with_text(spark: SparkSession, base: str, chosen: DataFrame) -> DataFrame:
    """Add ``value``, the text of the message at each row's (msg_partition, msg_seq).

    For jobs that need few of the texts: they choose messages on narrow columns
    first. Rows must name different messages. Redelivered copies count once.
    """
    position = ["msg_partition", "msg_seq"]
    texts = messages(spark, base).select(*position, "value")
    return chosen.join(texts, position).dropDuplicates(position)


def outcome_frame(spark: SparkSession, name: str, values: tuple[str, ...]) -> DataFrame:
    """A fixed list of labels, so reports show labels that have no rows."""
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def with_zero_rows(spark: SparkSession, counts: DataFrame, name: str, values: tuple[str, ...]) -> DataFrame:
    """Counts for every label in ``values``, zero where ``counts`` has no row.

    The label list is fixed and tiny, so the join broadcasts it.
    """
    labels = F.broadcast(outcome_frame(spark, name, values))
    joined = labels.join(counts, name, "left")
    return joined.select(
        name,
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in counts.columns if c != name],
    )
