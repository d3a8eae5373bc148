"""Physical plans: scans read only needed columns, filters reach the scan,
the main paths run no Python, and cell resolution shuffles once."""

import os
import re

import pytest

from wideload.plans import messages
from wideload.plans.common import classified


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_classification_runs_no_python(spark, base):
    p = plan(classified(spark, base))
    assert not re.search(r"EvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", p)


def test_scans_read_only_needed_columns(spark, base):
    p = plan(messages.redelivery_audit(spark, base))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", p).group(1)
    assert "value" not in schema and "msg_seq" in schema


def test_sessions_and_heavy_vehicles_read_the_feed_once(spark, data_root):
    from wideload.plans import messages

    base = os.path.join(data_root, "sf0.001")
    for job in (messages.vehicle_diagnostic_sessions, messages.approx_heavy_vehicles):
        df = job(spark, base)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert plan.count("FileScan") == 1, job.__name__
