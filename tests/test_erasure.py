"""Erased vehicles leave every table and stay out."""

from tests.util import bag
from wideload.session import scratch_path
from wideload.sinks.erasure import Erasures


def test_only_requested_vehicles_go(spark):
    # Made-up vehicle ids.
    rows = [("A1", 1), (" a1 ", 2), ("A1\t", 3), ("B2", 4), (None, 5), ("", 6), ("A1", 1), ("é1", 7), ("É1", 8)]
    df = spark.createDataFrame(rows, "vin string, n int")
    erasures = Erasures(spark, scratch_path(spark, "erased"))
    assert bag(erasures.keep(df, "vin").collect()) == bag(rows)
    asked = spark.createDataFrame([("a1",), ("A1 ",), (None,), ("é1",), ("C3",)], "asked string")
    erasures.request(asked, "asked")
    erasures.request(asked, "asked")
    left = [("A1\t", 3), ("B2", 4), (None, 5), ("", 6), ("É1", 8)]
    assert bag(erasures.keep(df, "vin").collect()) == bag(left)
    assert bag(erasures.matching(df, "vin", "gone").collect()) == bag([("A1", 3), ("é1", 1), ("C3", 0)])
    assert bag(erasures.matching(erasures.keep(df, "vin"), "vin", "gone").collect()) == bag(
        [("A1", 0), ("é1", 0), ("C3", 0)])
