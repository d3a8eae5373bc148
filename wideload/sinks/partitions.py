"""Writes into tables partitioned by columns such as (ds, region).

Partition values are text; a table read through the catalog keeps '07' as
'07'. Spark stores a NULL and an empty-text partition value alike, in the
default partition, so both read back as NULL.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@contextmanager
def overwrite_mode(spark: SparkSession, mode: str) -> Iterator[None]:
    """Use ``mode`` ('static' or 'dynamic') for partition overwrites within the block."""
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, "STATIC")
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def create_partitioned_table(spark: SparkSession, name: str, location: str, schema_ddl: str,
                             partition_cols: Sequence[str]) -> None:
    """Register a Parquet table partitioned by ``partition_cols`` at ``location``."""
    spark.sql(
        f"CREATE TABLE {name} ({schema_ddl}) USING parquet PARTITIONED BY ({', '.join(partition_cols)}) "
        f"LOCATION '{location}'"
    )


def _ordered(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    cols = spark.table(name).columns
    return df.select(*cols)


def _partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def _clustered(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Rows grouped by target partition before writing, so each partition gets
    a few well-sized files instead of one small file per writing task.
    Adaptive execution splits a hot partition over several tasks and merges
    small ones (the rebalance hint)."""
    return _ordered(spark, df, name).hint("rebalance", *_partition_columns(spark, name))


def append_partitions(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Append rows, each to the partition its values select; new partitions
    are created as needed."""
    _clustered(spark, df, name).write.mode("append").insertInto(name)
    spark.catalog.refreshTable(name)


def overwrite_dynamic_partitions(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Replace exactly the partitions the incoming rows select; others stay."""
    with overwrite_mode(spark, "dynamic"):
        _clustered(spark, df, name).write.mode("overwrite").insertInto(name)
    spark.catalog.refreshTable(name)


def overwrite_static_partition(spark: SparkSession, df: DataFrame, name: str,
                               spec: Mapping[str, str]) -> None:
    """Replace one named partition with ``df``'s rows; the spec supplies the
    partition values, whatever the rows held."""
    cols = [c for c in spark.table(name).columns if c not in spec]
    view = f"_incoming_{abs(hash((name, tuple(spec.items())))) % 10**8}"
    df.select(*cols).createOrReplaceTempView(view)
    part = ", ".join(f"{k} = '{v}'" for k, v in spec.items())
    spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({part}) SELECT {', '.join(cols)} FROM {view}")
    spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(name)


def overwrite_all_partitions(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Replace the whole content of a partitioned table. Writing the same rows
    again gives the same content."""
    with overwrite_mode(spark, "static"):
        _clustered(spark, df, name).write.mode("overwrite").insertInto(name)
    spark.catalog.refreshTable(name)
