"""A table whose loads are published as a whole or not at all.

A load is written by the executors through Spark's Python data source interface. Every
file gets a name of its own and is unknown to readers until the load commits: then one
small list of all its files appears, by a rename, as the next version. Readers take the
latest version, so they see the earlier rows during a load, and still do if it fails.
Earlier versions stay for readers that still use them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

ROWS_AT_ONCE = 50_000
ATTEMPTS = 3


@dataclass
class Written(WriterCommitMessage):
    """The files that one task has written."""

    files: list[str]


class PublishedWriter(DataSourceWriter):
    """Writes rows of text columns. Rows are held until their file is complete, so a
    share that fails is written again; only then does the task fail."""

    def __init__(self, folder: str, columns: list[str]):
        self.folder = folder
        self.schema = pa.schema([(c, pa.string()) for c in columns])

    def store(self, files: FileSystem, path: str, share: pa.Table) -> None:
        """Write one file. A subclass can deliver to another store."""
        pq.write_table(share, path, filesystem=files)

    def write(self, iterator: Iterator[Row]) -> Written:
        files, root = FileSystem.from_uri(self.folder)
        files.create_dir(f"{root}/data")
        written = []
        while rows := list(islice(iterator, ROWS_AT_ONCE)):
            share = pa.Table.from_pylist([row.asDict() for row in rows], self.schema)
            for attempt in range(1, ATTEMPTS + 1):
                name = f"data/{uuid.uuid4().hex}.parquet"
                try:
                    self.store(files, f"{root}/{name}", share)
                except OSError:
                    if attempt == ATTEMPTS:
                        raise
                else:
                    written.append(name)
                    break
        return Written(written)

    def commit(self, messages: list[Written | None]) -> None:
        files, root = FileSystem.from_uri(self.folder)
        files.create_dir(f"{root}/versions")
        names = [name for m in messages if m for name in m.files]
        partial = f"{root}/_version-{uuid.uuid4().hex}"
        with files.open_output_stream(partial) as out:
            out.write(json.dumps(names).encode())
        files.move(partial, f"{root}/versions/{latest_version(files, root) + 1}.json")


class PublishedTable(DataSource):
    """The format ``published``; its option ``path`` names the table's folder."""

    writer_class = PublishedWriter

    @classmethod
    def name(cls) -> str:
        return "published"

    def writer(self, schema: StructType, overwrite: bool) -> PublishedWriter:
        if not overwrite:
            raise ValueError("a load replaces the table: use mode('overwrite')")
        return self.writer_class(self.options["path"], schema.fieldNames())


def latest_version(files: FileSystem, root: str) -> int:
    """The number of the latest complete load; 0 before the first."""
    found = files.get_file_info(FileSelector(f"{root}/versions", allow_not_found=True))
    return max((int(f.base_name.split(".")[0]) for f in found if f.type == FileType.File), default=0)


def publish(rows: DataFrame, folder: str, source: type[PublishedTable] = PublishedTable) -> None:
    """Replace the table in ``folder``, a shared one, by ``rows``. Run one load at a time."""
    rows.sparkSession.dataSource.register(source)
    rows.write.format(source.name()).option("path", folder).mode("overwrite").save()


def read_published(spark: SparkSession, folder: str, schema_ddl: str) -> DataFrame:
    """The rows of the latest complete load."""
    files, root = FileSystem.from_uri(folder)
    version = latest_version(files, root)
    names = []
    if version:
        with files.open_input_stream(f"{root}/versions/{version}.json") as listed:
            names = json.loads(listed.read())
    if not names:
        return spark.createDataFrame([], schema_ddl)
    return spark.read.schema(schema_ddl).parquet(*[f"{folder.rstrip('/')}/{name}" for name in names])
