"""Partitioned tables keep NULL, empty and marked texts apart and prune their reads."""

import os
import re
from collections import Counter

import pytest

from tests.util import bag
from wideload.plans import faults
from wideload.plans.common import table_name
from wideload.session import scratch_path
from wideload.sinks.partitioned import PartitionedTable

ROWS = [(i, a, b) for i, (a, b) in enumerate(
    [(x, y) for x in ("1", "01", "", None, "~", "~~", "~a") for y in ("", None, "b ", "/=%")] + [("1", "")] * 2)]


@pytest.fixture(scope="module")
def table(spark):
    made = PartitionedTable(spark, table_name("kept_apart"), ("a", "b"))
    made.create(scratch_path(spark, "kept-apart"), "i long, a string, b string")
    made.append(spark.createDataFrame(ROWS[:9], "i long, a string, b string"))
    made.append(spark.createDataFrame(ROWS[9:], "i long, a string, b string"))
    return made


def test_values_come_back_unchanged(table):
    assert bag(table.read().collect()) == Counter(ROWS)


@pytest.mark.parametrize("specs", [
    [{"a": ""}], [{"a": None}], [{"b": ""}], [{"a": "~", "b": None}], [{"a": "1"}, {"a": "1", "b": ""}, {"b": "/=%"}],
    [{"a": "2"}], [],
])
def test_specs_select_exact_texts(table, specs):
    values = [(r, {"a": r[1], "b": r[2]}) for r in ROWS]
    expected = Counter(r for r, own in values if any(all(own[c] == v for c, v in spec.items()) for spec in specs))
    assert bag(table.read_partitions(specs).collect()) == expected


def test_specs_name_partition_columns_only(table):
    with pytest.raises(ValueError):
        table.read_partitions([{"i": "1"}])


@pytest.mark.parametrize("job, columns", [
    (faults.read_day_partition, ["ds"]),
    (faults.read_day_region_partition, ["ds", "region"]),
    (faults.read_partition_specs, ["ds", "region"]),
])
def test_jobs_read_only_matching_partitions(spark, data_root, job, columns):
    found = job(spark, os.path.join(data_root, "odd"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    filters = re.search(r"PartitionFilters: \[(.*)", plan).group(1)
    assert all(f"{c}#" in filters for c in columns)
    found.collect()
    read = {os.path.dirname(f) for f in found.inputFiles()}
    assert read and all("ds=202603" in f or "region=~" in f for f in read)
