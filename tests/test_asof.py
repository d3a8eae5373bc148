"""As-of joins against a plain search."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import read_rows
from tests.model import classify as model_classify
from tests.util import bag
from wideload.operators.asof import asof_join
from wideload.plans import reports_warehouse

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("slice_seconds", [7, 3600])
def test_matches_a_search_of_all_rows(spark, slice_seconds):
    rng = random.Random(slice_seconds)
    key = lambda: rng.choice(["hot"] * 6 + ["a", "b", None])
    time = lambda: None if rng.random() < 0.05 else START + dt.timedelta(seconds=rng.randrange(120))
    left = [(key(), time(), rng.randrange(3)) for _ in range(300)]
    right = [(key(), time(), rng.randrange(9), rng.choice(["x", None])) for _ in range(80)]
    # ``key`` and ``slice`` are also names that the join uses itself.
    found = asof_join(spark.createDataFrame(left, "key string, at timestamp, slice int"),
                      spark.createDataFrame(right, "key string, made timestamp, seq int, note string"),
                      "key", "at", "made", order=("seq", "note"), slice_seconds=slice_seconds)

    def latest(k, at):
        before = [r for r in right if k is not None and r[0] == k and at and r[1] and r[1] <= at]
        return max(before, key=lambda r: (r[1], r[2], r[3] is not None, r[3]), default=(None,) * 4)

    assert bag(found.select("key", "at", "slice", "latest.made", "latest.seq", "latest.note").collect()) == bag(
        (*row, *latest(row[0], row[1])[1:]) for row in left)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_software_at_the_time_of_a_fault(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    sent = {}
    for m in read_rows(f"{base}/report_messages.parquet"):
        reason, vin, rid, body = model_classify(m["value"])
        if reason == "accepted":
            soft = body.get("softVer")
            sent.setdefault(vin, []).append(
                (m["msg_ts"], m["msg_seq"], rid, soft if isinstance(soft, str) else None))
    expected = []
    for e in read_rows(f"{base}/fault_events.parquet"):
        before = [m for m in sent.get(e["vin"], []) if m[0] <= e["event_ts"]]
        ts, seq, rid, soft = max(before, key=lambda m: m[:2], default=(None,) * 4)
        expected.append((*[e[c] for c in ("vin", "report_id", "dtc_code", "ecu", "event_ts", "ds")], rid, seq, ts, soft))
    found = reports_warehouse.fault_events_as_of_report(spark, base)
    assert bag(found.collect()) == bag(expected)


def test_a_busy_key_is_dealt_by_time(spark):
    rows = spark.range(1000).select(F.lit("hot").alias("key"), F.timestamp_seconds("id").alias("at"))
    plan = asof_join(rows, rows, "key", "at", "at")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(key" in plan and "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
