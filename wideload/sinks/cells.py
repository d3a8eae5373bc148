"""The wide-column serving table, stored as versioned cells.

Each delivered batch of cell writes lands in its own folder, named by the
writer and the batch id, and is overwritten if the batch is delivered again,
so replays change nothing. Readers resolve the latest version per cell key
(greatest seq, then greatest value), which is what a wide-column store shows
when later writes hide earlier ones.

:meth:`CellTable.compact` starts a new generation of the table with one version per
cell. Reads begin at the latest complete generation, so they stop growing with history.
Batches may arrive meanwhile: a compaction opens its generation before it looks at the
earlier ones, and a batch that finds a newer generation open after its write is written
again there. So every batch is in the snapshot or behind it. Earlier generations stay in
place for readers that still use them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideload.operators.cells import CELL_KEY, latest_cells

CELL_SCHEMA = "row_key string, family string, qualifier string, value string, seq bigint"
GENERATION_SCHEMA = "generation int, complete boolean"


def read_or_empty(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Parquet folder ``path`` read with ``schema_ddl``; an empty table when
    nothing has been written there yet."""
    try:
        return spark.read.schema(schema_ddl).option("basePath", path).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema_ddl)


class CellTable:
    """Cell versions under ``root``; ``writer`` separates independent writers
    (a stream checkpoint restarts batch ids at zero, so each checkpoint is
    its own writer)."""

    def __init__(self, spark: SparkSession, root: str, writer: str = "default"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.writer = writer

    def _batch_path(self, generation: int, batch_id: int | str) -> str:
        return f"{self._cells_path(generation)}/writer={self.writer}/batch={batch_id}"

    def _cells_path(self, generation: int) -> str:
        return f"{self.root}/cells/generation={generation}"

    def _generations(self) -> tuple[int, int]:
        """The latest generation with a complete snapshot, and the latest that is open.

        Two small rows are kept per compaction. The first generation needs no snapshot.
        """
        marks = read_or_empty(self.spark, f"{self.root}/generations", GENERATION_SCHEMA)
        complete = F.max(F.when(F.col("complete"), F.col("generation")))
        found = marks.agg(complete, F.max("generation")).first()
        return found[0] or 0, found[1] or 0

    def _mark(self, generation: int, complete: bool) -> None:
        mark = self.spark.range(1).select(F.lit(generation).alias("generation"), F.lit(complete).alias("complete"))
        mark.write.mode("append").parquet(f"{self.root}/generations")

    def write_batch(self, cells: DataFrame, batch_id: int | str) -> None:
        """Store one batch of cell writes; a repeated batch id replaces itself."""
        written, generation = None, self._generations()[1]
        while written != generation:
            cells.select("row_key", "family", "qualifier", "value", "seq").write.mode("overwrite").parquet(
                self._batch_path(generation, batch_id)
            )
            written, generation = generation, self._generations()[1]

    def bulk_put(self, cells: DataFrame) -> None:
        """Append a bounded set of cells as one new batch."""
        self.write_batch(cells, f"put-{uuid.uuid4().hex}")

    def _versions(self, first: int, last: int) -> DataFrame:
        """The versions stored in generations ``first`` to ``last``."""
        parts = [
            read_or_empty(self.spark, self._cells_path(generation), CELL_SCHEMA + ", writer string, batch string")
            for generation in range(first, last + 1)
        ]
        return reduce(DataFrame.unionByName, parts).select("row_key", "family", "qualifier", "value", "seq")

    def versions(self) -> DataFrame:
        """Every stored cell version that no snapshot replaces (none before the first
        batch)."""
        return self._versions(*self._generations())

    def current(self) -> DataFrame:
        """The visible cells: per cell key the greatest (seq, value)."""
        return latest_cells(self.versions()).select(*CELL_KEY, "value", "seq")

    def compact(self) -> None:
        """Replace the history by one version per cell key.

        Batches may be written meanwhile; run one compaction at a time. The new
        generation counts once its snapshot is complete, so a failure leaves all cells
        as they were. A batch that is delivered again afterwards changes no cell,
        because the greatest seq still wins.
        """
        complete, opened = self._generations()
        self._mark(opened + 1, complete=False)
        snapshot = latest_cells(self._versions(complete, opened)).select("row_key", "family", "qualifier", "value", "seq")
        snapshot.write.parquet(self._batch_path(opened + 1, f"snapshot-{uuid.uuid4().hex}"))
        self._mark(opened + 1, complete=True)
