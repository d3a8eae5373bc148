"""Loads appear as a whole or not at all."""

import pytest
from pyspark.errors import PySparkException

from wideload.session import scratch_path
from wideload.sinks.published import PublishedTable, PublishedWriter, publish, read_published

TEXTS = "a string, b string"


class FailingLater(PublishedWriter):
    """Stores the rows of some tasks and then fails in one."""

    def store(self, files, path, share):
        super().store(files, path, share)
        if "7" in share["a"].to_pylist():
            raise OSError("made to fail")


class FailingTable(PublishedTable):
    writer_class = FailingLater


def test_readers_see_whole_loads_only(spark):
    folder = scratch_path(spark, "published")
    first = [(str(i), None if i % 3 else "é") for i in range(10)]
    seen = lambda: sorted(map(tuple, read_published(spark, folder, TEXTS).collect()), key=str)
    assert seen() == []
    publish(spark.createDataFrame(first, TEXTS).repartition(4), folder)
    assert seen() == sorted(first, key=str)
    with pytest.raises(PySparkException):
        publish(spark.createDataFrame(first * 2, TEXTS).repartition(4), folder, FailingTable)
    assert seen() == sorted(first, key=str)
    publish(spark.createDataFrame([("x", "y")], TEXTS), folder, FailingTable)
    assert seen() == [("x", "y")]
    publish(spark.createDataFrame([], TEXTS), folder)
    assert seen() == []
