"""A cell table stored for look-ups by row key.

Rows are dealt to shards by a hash of their row key, and each shard is a partition.
Within it, files hold ranges of row keys in order, with Bloom filters on the key. A
look-up names the shards of its keys, so Spark lists only these, and then skips the row
groups whose range or filter excludes every key. A row key with very many cells spreads
over several files of its shard.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wideload.sinks.tables import point_table

SHARD_KEY = "row_key"


class ClusteredCells:
    """Catalog table ``name`` under ``root`` whose rows are found by ``row_key``."""

    def __init__(self, spark: SparkSession, name: str, root: str, shards: int = 64):
        self.spark = spark
        self.name = name
        self.root = root.rstrip("/")
        self.shards = shards

    def _shard(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.shards)).cast("int")

    def store(self, cells: DataFrame) -> None:
        """Write all cells as the new table."""
        dealt = cells.withColumn("shard", self._shard(F.col(SHARD_KEY)))
        order = ["shard", SHARD_KEY, *[c for c in ("family", "qualifier") if c in cells.columns]]
        location = f"{self.root}/cells"
        (dealt.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("shard")
         .option(f"parquet.bloom.filter.enabled#{SHARD_KEY}", "true").parquet(location))
        point_table(self.spark, self.name, location, dealt.schema.toDDL(), ("shard",))
        self.spark.sql(f"MSCK REPAIR TABLE {self.name}")

    def lookup(self, keys: Collection[str]) -> DataFrame:
        """The cells of the given row keys (exact text), each once. The keys become part
        of the query, so give a short list; for a long one, join instead."""
        wanted = sorted(set(keys))
        table = self.spark.table(self.name)
        shards = [self._shard(F.lit(key)) for key in wanted]
        found = F.col("shard").isin(shards) & F.col(SHARD_KEY).isin(wanted) if wanted else F.lit(False)
        return table.where(found).drop("shard")
