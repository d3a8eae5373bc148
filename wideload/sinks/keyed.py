"""A keyed SQL serving table kept current by one merge per delivered batch.

The table is a catalog table (Parquet) hash-partitioned on its key into a
fixed number of buckets. A batch is first written to a staging folder (the
staging table). The merge then reads only the buckets the batch touches,
resolves each key to the greatest order tuple, writes the merged buckets once to
a new folder and points exactly those partitions at it. Replaying a batch changes
nothing, because the merge keeps the greater row, and a failure before the switch
leaves the table as it was. Earlier folders stay for readers that still use them.

For an external database the same behaviour comes from :class:`JdbcKeyedTable`,
which stages with ``write.jdbc`` and runs the database's MERGE.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideload.operators.cells import latest_cells


class KeyedTable:
    """Catalog table ``name`` at ``root`` keyed on ``key``; rows with the greater
    ``order`` tuple win.

    With ``combine``, a merge keeps what this function makes of the stored and the
    delivered rows instead. It gets all rows of a key together, with their ``bucket``, which
    it must keep. Its result may not depend on how often or in which order rows come.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        root: str,
        schema_ddl: str,
        key: Sequence[str],
        order: Sequence[str],
        buckets: int = 64,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.root = root.rstrip("/")
        self.key = tuple(key)
        self.order = tuple(order)
        self.buckets = buckets
        self.combine = combine or self._latest
        self.columns = [f.name for f in spark.createDataFrame([], schema_ddl).schema.fields]
        if not spark.catalog.tableExists(name):
            spark.sql(
                f"CREATE TABLE {name} ({schema_ddl}, bucket int) USING parquet "
                f"PARTITIONED BY (bucket) LOCATION '{self.root}/table'"
            )

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.key]), F.lit(self.buckets)).cast("int")

    def _latest(self, rows: DataFrame) -> DataFrame:
        carry = [c for c in self.columns if c not in self.key and c not in self.order]
        return latest_cells(rows, keys=(*self.key, "bucket"), order=self.order, carry=carry)

    def read(self) -> DataFrame:
        """The table's rows, without the bucket column."""
        return self.spark.table(self.name).select(*self.columns)

    def merge_batch(self, batch: DataFrame, batch_id: int | str) -> None:
        """Merge one delivered batch into the table."""
        run = f"{batch_id}-{uuid.uuid4().hex[:8]}"
        staging = f"{self.root}/staging/{run}"
        batch.select(*self.columns).withColumn("bucket", self._bucket()).write.mode("overwrite").parquet(staging)
        staged = self.spark.read.parquet(staging)
        # At most ``buckets`` small integers: the partitions this batch touches.
        touched = [r[0] for r in staged.select("bucket").distinct().collect()]
        if not touched:
            return
        current = self.spark.table(self.name).where(F.col("bucket").isin(touched))
        merged = self.combine(current.unionByName(staged)).select(*self.columns, "bucket")
        location = f"{self.root}/merged/{run}"
        merged.write.partitionBy("bucket").parquet(location)
        self._point_at(location, touched)

    def _point_at(self, location: str, buckets: list[int]) -> None:
        """Switch the catalog's partitions for ``buckets`` to their folders under
        ``location``. Readers see a bucket's old rows or its new ones."""
        known = {int(r[0].split("=")[1]) for r in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()}
        added = [f"PARTITION (bucket={b}) LOCATION '{location}/bucket={b}'" for b in buckets if b not in known]
        if added:
            self.spark.sql(f"ALTER TABLE {self.name} ADD " + " ".join(added))
        for b in known.intersection(buckets):
            self.spark.sql(f"ALTER TABLE {self.name} PARTITION (bucket={b}) SET LOCATION '{location}/bucket={b}'")
        self.spark.catalog.refreshTable(self.name)


class JdbcKeyedTable:
    """The same merge against a database reached over JDBC.

    Each batch is written to a staging table with ``write.jdbc`` (batched
    inserts from the executors), then one MERGE statement, issued on the
    Spark driver through the JVM's JDBC driver manager, applies it. The
    statement text is supplied by the caller because MERGE dialects differ.
    """

    def __init__(self, spark: SparkSession, url: str, staging_table: str, merge_sql: str,
                 properties: dict[str, str] | None = None, batch_size: int = 1000):
        self.spark = spark
        self.url = url
        self.staging_table = staging_table
        self.merge_sql = merge_sql
        self.properties = dict(properties or {})
        self.batch_size = batch_size

    def merge_batch(self, batch: DataFrame, batch_id: int | str) -> None:
        props = {**self.properties, "batchsize": str(self.batch_size), "truncate": "true"}
        batch.write.mode("overwrite").jdbc(self.url, self.staging_table, properties=props)
        jvm = self.spark.sparkContext._jvm
        jprops = jvm.java.util.Properties()
        for k, v in self.properties.items():
            jprops.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, jprops)
        try:
            stmt = conn.createStatement()
            stmt.executeUpdate(self.merge_sql)
            stmt.close()
        finally:
            conn.close()


class MergeIntoKeyedTable:
    """The same merge on a table format that supports ``MERGE INTO`` (such as
    Delta Lake or Apache Iceberg): only files holding matched keys are
    rewritten, so a batch costs what it touches, not the table size.

    The batch is resolved to one row per key, registered as the staging view,
    and merged with the greater (seq, value) winning. Needs the format's
    package on the classpath and a catalog table created with it.
    """

    def __init__(self, spark: SparkSession, name: str, key: Sequence[str] = ("row_key", "family", "qualifier"),
                 order: Sequence[str] = ("seq", "value")):
        self.spark = spark
        self.name = name
        self.key = tuple(key)
        self.order = tuple(order)

    def merge_sql(self, staging_view: str) -> str:
        """The MERGE statement for one staged batch."""
        on = " AND ".join(f"t.{k} = s.{k}" for k in self.key)
        newer = " OR ".join(
            "(" + " AND ".join([*(f"s.{p} = t.{p}" for p in self.order[:i]), f"s.{c} > t.{c}"]) + ")"
            for i, c in enumerate(self.order)
        )
        return (
            f"MERGE INTO {self.name} t USING {staging_view} s ON {on} "
            f"WHEN MATCHED AND ({newer}) THEN UPDATE SET * "
            f"WHEN NOT MATCHED THEN INSERT *"
        )

    def merge_batch(self, batch: DataFrame, batch_id: int | str) -> None:
        carry = [c for c in batch.columns if c not in self.key and c not in self.order]
        staged = latest_cells(batch, keys=self.key, order=self.order, carry=carry).select(*batch.columns)
        view = f"_staged_{abs(hash((self.name, str(batch_id)))) % 10**9}"
        staged.createOrReplaceTempView(view)
        try:
            self.spark.sql(self.merge_sql(view))
        finally:
            self.spark.catalog.dropTempView(view)
