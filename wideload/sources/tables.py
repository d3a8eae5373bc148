"""Batch reads of warehouse tables and of chosen partitions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a whole table; Spark splits the files across tasks."""
    return spark.read.parquet(table_path(base, name))


def spec_condition(spec: Mapping[str, str | None]) -> Column:
    """One partition spec as a conjunction of exact text equalities.

    ``None`` as a value selects the null partition.
    """
    if not spec:
        raise ValueError("a partition spec names at least one column")
    parts = [F.col(c).isNull() if v is None else (F.col(c) == F.lit(v)) for c, v in spec.items()]
    return reduce(lambda a, b: a & b, parts)


def scan_partition_list(df: DataFrame, specs: Iterable[Mapping[str, str | None]]) -> DataFrame:
    """Rows matching any of several specs, each row once.

    One filter with an OR of the specs, not a union: overlapping specs would
    otherwise repeat rows. Catalyst turns the equalities on partition columns
    into partition filters, so unmatched partitions are never listed or read.
    """
    conds = [spec_condition(s) for s in specs]
    if not conds:
        return df.where(F.lit(False))
    return df.where(reduce(lambda a, b: a | b, conds))


def read_partitioned(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a ``partitionBy`` layout keeping partition values as text.

    Without a schema Spark infers partition column types and turns '01' into
    1; the text form is kept by switching inference off.
    """
    reader = spark.read.option("basePath", path)
    if schema is not None:
        return reader.schema(schema).parquet(path)
    key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    previous = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        # The file index, with its partition values, is built by this call.
        return reader.parquet(path)
    finally:
        spark.conf.set(key, previous)
