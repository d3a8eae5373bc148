"""Erase vehicles on request, and keep them erased.

The requests stay in a list of their own. Whoever loads a table again from a source that
still holds an erased vehicle, such as a replayed feed, passes the rows through
:meth:`Erasures.keep` first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wideload.functions.report import ascii_upper, strip_spaces
from wideload.sinks.cells import read_or_empty


def vehicle_form(column: str) -> Column:
    """A vehicle id without outer spaces and in upper case, as requests compare it."""
    return ascii_upper(strip_spaces(F.col(column)))


class Erasures:
    """The list of erased vehicles in a shared ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def vehicles(self) -> DataFrame:
        """Every requested vehicle once, as column ``vin``."""
        return read_or_empty(self.spark, self.folder, "vin string").distinct()

    def request(self, vehicles: DataFrame, column: str) -> None:
        """Add vehicles to the list. NULL asks for nothing."""
        vehicles.select(vehicle_form(column).alias("vin")).where("vin IS NOT NULL").distinct().write.mode(
            "append").parquet(self.folder)

    def keep(self, rows: DataFrame, column: str) -> DataFrame:
        """The rows of all other vehicles, unchanged; rows with a NULL id stay."""
        erased = self.vehicles().withColumnRenamed("vin", "_erased")
        return rows.join(erased, vehicle_form(column) == F.col("_erased"), "left_anti")

    def matching(self, rows: DataFrame, column: str, name: str) -> DataFrame:
        """How many rows each requested vehicle has: vin and the count ``name``."""
        counts = rows.groupBy(vehicle_form(column).alias("vin")).agg(F.count(F.lit(1)).alias(name))
        found = F.coalesce(name, F.lit(0).cast("bigint")).alias(name)
        return self.vehicles().join(counts, "vin", "left").select("vin", found)
