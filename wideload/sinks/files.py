"""A record writer that keeps its records in Parquet files of a shared folder."""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Row

from wideload.operators.records import RecordWriter


class KeyedFileWriter(RecordWriter):
    """Stores rows of text columns, each under a fresh random key ``row_key``.

    A partition becomes one file, which gets its name once it is complete. A task
    that runs again replaces the file, so every row is stored once.
    """

    batch_size = 10_000

    def __init__(self, folder: str, columns: list[str]):
        self.folder = folder
        self.schema = pa.schema([(c, pa.string()) for c in ["row_key", *columns]])

    def open(self, partition_id: int) -> None:
        self.files, root = FileSystem.from_uri(self.folder)
        self.files.create_dir(root)
        self.target = f"{root}/part-{partition_id}.parquet"
        # Readers skip names with a leading underscore.
        self.partial = f"{root}/_part-{partition_id}-{uuid.uuid4().hex}"
        self.out = pq.ParquetWriter(self.partial, self.schema, filesystem=self.files)

    def write(self, rows: list[Row]) -> None:
        records = [{"row_key": str(uuid.uuid4()), **row.asDict()} for row in rows]
        self.out.write_table(pa.Table.from_pylist(records, self.schema))

    def close(self, error: BaseException | None) -> None:
        self.out.close()
        if error is None:
            self.files.move(self.partial, self.target)
