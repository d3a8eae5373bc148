"""Look-ups by row key find the same cells as a search of the whole table."""

import re
from collections import Counter

import pytest

from tests.conftest import read_rows
from tests.util import bag
from wideload.plans import serving
from wideload.plans.common import table_name
from wideload.session import scratch_path
from wideload.sinks.clustered import ClusteredCells


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_vehicles_with_most_events(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    events = Counter(r["vin"] for r in read_rows(f"{base}/fault_events.parquet"))
    watched = sorted(events, key=lambda vin: (-events[vin], vin.encode()))[:10]
    every = serving.merged_serving_cells(spark, base).drop("source").collect()
    found = serving.lookup_vehicle_reports(spark, base)
    assert bag(found.collect()) == bag(r for r in every if r.row_key in watched)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[shard#\d+ IN", plan) and "In(row_key" in plan


def test_reads_only_shards_of_the_keys(spark):
    cells = [(k, "cf1", str(i), "text", i) for i in range(4) for k in ("A", "a", "A ", "", "é", "é")]
    table = ClusteredCells(spark, table_name("by_key"), scratch_path(spark, "by-key"), shards=32)
    table.store(spark.createDataFrame(cells, "row_key string, family string, qualifier string, value string, seq long"))
    for keys in (["A"], ["", "é", "A", "A"], ["nowhere"], []):
        found = table.lookup(keys)
        assert bag(found.collect()) == bag(c for c in cells if c[0] in keys)
        shards = {re.search(r"shard=(\d+)", f).group(1) for f in found.inputFiles()}
        assert len(shards) <= len(set(keys))
