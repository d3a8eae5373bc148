"""The report ingestion stream: validate messages and keep current cells in
two serving sinks.

One streaming query reads the topic once. Each micro-batch is classified,
persisted and handed to every sink in turn, then released:

* rejected messages, unchanged and labelled, to the reject table;
* raw, accepted and cell records to the stage-tap audit table;
* cells, reduced to the latest per key within the batch, to the wide-column
  cell table (:class:`wideload.sinks.cells.CellTable`);
* the same cells merged into the keyed SQL table
  (:class:`wideload.sinks.keyed.KeyedTable`), greater seq winning.

Every sink writes a batch idempotently: a folder per (writer, batch id) that
a replay overwrites, or a merge that a replay leaves unchanged. Structured
Streaming replays an uncommitted batch after a failure or restart, so both
sinks end identical whatever point the failure hit. The checkpoint records
read input, so a restart reads only new messages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wideload.operators.cells import latest_cells, to_cells
from wideload.operators.validate import accepted, classify, rejected
from wideload.sinks.cells import CellTable, read_or_empty
from wideload.sinks.export import tap_rows
from wideload.sinks.keyed import KeyedTable

BatchSink = Callable[[DataFrame, int], None]

CELL_DDL = "row_key string, family string, qualifier string, value string, seq bigint"


def writer_name(checkpoint: str) -> str:
    """A short name for a checkpoint, separating the batch folders of runs
    that restart batch ids from zero."""
    return hashlib.sha256(checkpoint.encode("utf-8")).hexdigest()[:16]


class ReportIngest:
    """Sinks of the report stream rooted at ``root`` (a shared folder)."""

    def __init__(self, spark: SparkSession, root: str, sql_table: str, checkpoint: str,
                 record_transform: Callable[[DataFrame], DataFrame] | None = None,
                 sql_sink: object | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.checkpoint = checkpoint
        self.writer = writer_name(checkpoint)
        self.cell_table = CellTable(spark, f"{self.root}/wide", writer=self.writer)
        # Any object with merge_batch(df, batch_id): the bucketed catalog table
        # by default, or a JdbcKeyedTable / MergeIntoKeyedTable in production.
        self.sql_table = sql_sink or KeyedTable(spark, sql_table, f"{self.root}/sql", CELL_DDL,
                                                key=("row_key", "family", "qualifier"), order=("seq", "value"))
        self.record_transform = record_transform
        self._current: tuple[DataFrame, DataFrame] | None = None
        self.sinks: list[tuple[str, BatchSink]] = [
            ("rejects", self._write_rejects),
            ("taps", self._write_taps),
            ("cells", self._write_cells),
            ("sql", self._merge_sql),
        ]

    def _folder(self, kind: str, batch_id: int) -> str:
        return f"{self.root}/{kind}/writer={self.writer}/batch={batch_id}"

    def _write_rejects(self, classified: DataFrame, batch_id: int) -> None:
        rej = rejected(classified).select("msg_seq", "msg_partition", "msg_ts", "msg_key", "value", "reason")
        rej.write.mode("overwrite").parquet(self._folder("rejects", batch_id))

    def _write_taps(self, classified: DataFrame, batch_id: int) -> None:
        tap_rows(classified).write.mode("overwrite").parquet(self._folder("taps", batch_id))

    def _batch_cells(self, classified: DataFrame) -> DataFrame:
        acc = accepted(classified)
        if self.record_transform is not None:
            acc = self.record_transform(acc)
        return latest_cells(to_cells(acc)).select("row_key", "family", "qualifier", "value", "seq")

    def _cells(self, classified: DataFrame) -> DataFrame:
        if self._current is None or self._current[0] is not classified:
            self._current = (classified, self._batch_cells(classified).persist())
        return self._current[1]

    def _write_cells(self, classified: DataFrame, batch_id: int) -> None:
        self.cell_table.write_batch(self._cells(classified), batch_id)

    def _merge_sql(self, classified: DataFrame, batch_id: int) -> None:
        self.sql_table.merge_batch(self._cells(classified), batch_id)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Classify one micro-batch once, resolve its cells once, and hand them
        to every sink."""
        classified = classify(batch).persist()
        try:
            for _, sink in self.sinks:
                sink(classified, batch_id)
        finally:
            if self._current is not None:
                self._current[1].unpersist()
                self._current = None
            classified.unpersist()

    def start(self, messages: DataFrame, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        """Start the stream over ``messages`` (a streaming DataFrame)."""
        writer = messages.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def current_cells(self) -> DataFrame:
        """The wide-column table's visible cells."""
        return self.cell_table.current()

    def sql_rows(self) -> DataFrame:
        """The SQL serving table's rows (for sinks that can be read back)."""
        return self.sql_table.read()

    def rejects(self) -> DataFrame:
        """Every rejected message, each input row once."""
        schema = "msg_seq bigint, msg_partition int, msg_ts timestamp, msg_key string, value string, reason string"
        return read_or_empty(self.spark, f"{self.root}/rejects", schema + ", writer string, batch string").drop(
            "writer", "batch"
        )

    def taps(self) -> DataFrame:
        """Every stage-tap row."""
        schema = "stage string, seq bigint, text string, writer string, batch string"
        return read_or_empty(self.spark, f"{self.root}/taps", schema).drop("writer", "batch")
