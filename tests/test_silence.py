"""Silent vehicles: any order, batching and restart gives what a plain search finds."""

import datetime as dt
import random
from tests.model import Feed
from tests.util import bag
from wideload.session import configure
from wideload.streaming.silence import STRETCHES_DDL, joined, vehicle_stretches

GAP = dt.timedelta(hours=72)


def expected(rows):
    feed = Feed(rows)
    clock = max(r["msg_ts"] for r in feed.rows)
    by_vin = {}
    for r in feed.accepted_once():
        by_vin.setdefault(r["vin"], []).append(r)
    out = []
    for vin, own in by_vin.items():
        own.sort(key=lambda r: (r["msg_ts"], r["msg_seq"]))
        for r, following in zip(own, [*own[1:], None]):
            systems = r["obj"].get("sysList")
            codes = [e for s in (systems if isinstance(systems, list) else []) if isinstance(s, dict)
                     for e in (s.get("dtcs") if isinstance(s.get("dtcs"), list) else []) if isinstance(e, dict)]
            current = sum(e.get("status") == "current" for e in codes)
            until = following["msg_ts"] if following else clock
            if current and until - r["msg_ts"] > GAP:
                out.append((vin, r["msg_seq"], r["msg_ts"], current, following and following["msg_ts"]))
    return bag(out)


def test_stretches_join_across_the_gap_only(spark):
    hour, rng = 3_600_000_000, random.Random(7)
    # Times on whole hours, so that many are exactly the gap apart; some messages come twice.
    messages = [("V" + str(rng.randrange(4)), rng.randrange(-300, 900) * hour, seq) for seq in range(120)]
    messages += messages[:20]
    rows = [(vin, ts, ts, seq, seq % 3, 1, 0, 5) for vin, ts, seq in messages]
    # Of a vehicle that an earlier run stored too, only the latest run counts.
    rows += [("V1", -999 * hour, 5000 * hour, 999, 1, 0, 9, 5), ("old", 0, hour, 1, 1, 0, 9, 5)]
    schema = f"vin string, {STRETCHES_DDL}, _run bigint, _batch bigint, bucket int"
    expected = [("old", 0, hour, 1, 1)]
    for vin in {m[0] for m in messages}:
        own = sorted({(ts, seq) for v, ts, seq in messages if v == vin})
        starts = [i for i, m in enumerate(own) if i == 0 or m[0] - own[i - 1][0] > 24 * hour]
        for i, end in zip(starts, [*starts[1:], len(own)]):
            expected.append((vin, own[i][0], *own[end - 1], own[end - 1][1] % 3))
    once = joined(spark.createDataFrame(rows, schema), 24)
    for found in (once, joined(once.union(once), 24)):
        assert bag(found.drop("_run", "_batch", "bucket").collect()) == bag(expected)


def test_stretches_need_no_python(spark, data_root):
    configure(spark)
    feed = spark.read.parquet(f"{data_root}/sf0.001/report_messages.parquet")
    plan = vehicle_stretches(feed)._jdf.queryExecution().executedPlan().toString()
    assert "Pandas" not in plan and "Exchange" not in plan
