"""Tables partitioned by text columns in which NULL and empty text stay apart.

Spark writes a NULL and an empty partition value to the same folder. Here the stored
partition columns hold encoded text: empty text becomes the mark ``~``, and a value that
starts with the mark gets one more in front. A partition spec is encoded in the same
way before it meets the stored columns, so Spark lists and reads only the partitions
that match.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wideload.sinks.partitions import append_partitions, create_partitioned_table
from wideload.sources.tables import scan_partition_list

MARK = "~"


def encoded(column: str) -> Column:
    """A partition value as it is stored."""
    value = F.col(column)
    return F.when((value == "") | value.startswith(MARK), F.concat(F.lit(MARK), value)).otherwise(value)


def decoded(column: str) -> Column:
    """A partition value as it was before it was stored."""
    value = F.col(column)
    return F.when(value.startswith(MARK), F.substring(value, 2, 2**31 - 1)).otherwise(value)


def encoded_spec(spec: Mapping[str, str | None]) -> dict[str, str | None]:
    """A partition spec in terms of the stored columns."""
    return {c: MARK + v if v is not None and (not v or v.startswith(MARK)) else v for c, v in spec.items()}


class PartitionedTable:
    """Catalog table ``name`` whose text columns ``partition_columns`` name partitions."""

    def __init__(self, spark: SparkSession, name: str, partition_columns: Sequence[str]):
        self.spark = spark
        self.name = name
        self.partition_columns = tuple(partition_columns)

    def create(self, location: str, schema_ddl: str) -> None:
        """Register the table, empty, at ``location``."""
        create_partitioned_table(self.spark, self.name, location, schema_ddl, self.partition_columns)

    def append(self, rows: DataFrame) -> None:
        """Store rows, each in the partition that its values select."""
        stored = rows.withColumns({c: encoded(c) for c in self.partition_columns})
        append_partitions(self.spark, stored, self.name)

    def _decoded(self, stored: DataFrame) -> DataFrame:
        return stored.withColumns({c: decoded(c) for c in self.partition_columns})

    def read(self) -> DataFrame:
        """All rows."""
        return self._decoded(self.spark.table(self.name))

    def read_partitions(self, specs: Iterable[Mapping[str, str | None]]) -> DataFrame:
        """Rows of the partitions that match any of the specs, each row once.

        A spec gives exact texts for some or all partition columns; None selects NULL.
        Without specs there are no rows.
        """
        specs = [dict(spec) for spec in specs]
        unknown = {c for spec in specs for c in spec}.difference(self.partition_columns)
        if unknown:
            raise ValueError(f"not partition columns of {self.name}: {sorted(unknown)}")
        return self._decoded(scan_partition_list(self.spark.table(self.name), map(encoded_spec, specs)))
