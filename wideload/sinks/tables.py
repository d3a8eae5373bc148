"""Named tables replaced without a window in which readers see partial data.

Each write goes to a fresh version folder; only when it is complete does the
catalog entry switch to it. Readers keep seeing the previous content until
then, and a failed write leaves the table as it was. Earlier version folders
are left in place for readers still using them; removing them is a retention
task outside the load.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def _new_version(root: str) -> str:
    return f"{root.rstrip('/')}/v-{uuid.uuid4().hex}"


def point_table(spark: SparkSession, name: str, location: str, schema_ddl: str,
                partition_cols: tuple[str, ...] = (), properties: dict[str, str] | None = None) -> None:
    """Create the catalog entry for ``name`` at ``location``, or move it there."""
    props = ""
    if properties:
        props = " TBLPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in properties.items()) + ")"
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{location}'")
        if properties:
            spark.sql(f"ALTER TABLE {_quote(name)} SET{props}")
    else:
        parts = f" PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
        spark.sql(f"CREATE TABLE {_quote(name)} ({schema_ddl}) USING parquet{parts} LOCATION '{location}'{props}")
    spark.catalog.refreshTable(name)


def replace_table(spark: SparkSession, df: DataFrame, name: str, root: str,
                  properties: dict[str, str] | None = None) -> str:
    """Replace the content of table ``name`` with ``df``; returns the new folder.

    Writing the same rows twice gives the same content, never two copies.
    """
    location = _new_version(root)
    df.write.mode("errorifexists").parquet(location)
    point_table(spark, name, location, df.schema.toDDL(), properties=properties)
    return location


def recreate_empty_table(spark: SparkSession, name: str, root: str, schema_ddl: str,
                         properties: dict[str, str] | None = None) -> str:
    """Drop the table's current content and leave it existing and empty."""
    location = _new_version(root)
    empty = spark.createDataFrame([], schema_ddl)
    empty.write.mode("errorifexists").parquet(location)
    point_table(spark, name, location, schema_ddl, properties=properties)
    return location
