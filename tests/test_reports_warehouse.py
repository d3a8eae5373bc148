"""Jobs between reports and the warehouse against the plain-Python model."""

import datetime as dt
import os
from collections import Counter

import pytest

from tests.conftest import read_rows
from tests.model import Feed, merge_serving, strict_json, utc
from tests.util import assert_same
from wideload.plans import reports_warehouse

LOCAL = dt.timezone(dt.timedelta(hours=8))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    base = os.path.join(data_root, request.param)
    return base, Feed(read_rows(f"{base}/report_messages.parquet"))


def number(obj, name):
    v = obj.get(name)
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def text(obj, name):
    return obj[name] if isinstance(obj.get(name), str) else None


def report_time(feed, obj):
    if feed.report_time_kind(obj) != "valid":
        return None
    return dt.datetime.strptime(obj["reportTime"], "%Y-%m-%d %H:%M:%S").replace(tzinfo=LOCAL)


def day(instant):
    return instant.astimezone(LOCAL).strftime("%Y%m%d")


def test_published_reports(spark, case):
    base, feed = case
    expected = Counter()
    for (vin, rid), r in feed.current().items():
        o, made = r["obj"], report_time(feed, r["obj"])
        expected[(vin, rid, made, number(o, "lat"), number(o, "lng"), number(o, "mileage"), number(o, "battery"),
                  text(o, "softVer"), r["msg_seq"], day(made or r["msg_ts"]))] += 1
    assert_same(reports_warehouse.publish_reports_to_warehouse(spark, base).collect(), expected)


def test_fault_events_with_reports(spark, case):
    base, feed = case
    cells = {(k[0], k[2]): k for k in merge_serving(read_rows(f"{base}/serving_cells.parquet"), feed) if k[1] == "cf1"}
    expected = Counter()
    for e in read_rows(f"{base}/fault_events.parquet"):
        cell = cells.get((e["vin"], e["report_id"]))
        o = strict_json(cell[3])[1] if cell else None
        o = o if isinstance(o, dict) else {}
        expected[(e["vin"], e["report_id"], e["dtc_code"], e["ecu"], e["event_ts"] and utc(e["event_ts"]), e["ds"],
                  cell and cell[4], text(o, "softVer"), number(o, "lat"), number(o, "lng"))] += 1
    assert_same(reports_warehouse.fault_events_with_reports(spark, base).collect(), expected)


def test_reported_fault_events(spark, case):
    base, feed = case
    current, expected = feed.current(), Counter()
    for vin, rid, _, _, sys_, code, status, _ in feed.dtc_entries():
        if sys_ is not None and code is not None:
            r = current[(vin, rid)]
            at = report_time(feed, r["obj"]) or r["msg_ts"]
            expected[(vin, rid, code, status, sys_, number(r["obj"], "mileage"), at, day(at), None)] += 1
    assert_same(reports_warehouse.reported_fault_events(spark, base).collect(), expected)


def test_vehicle_records(spark, case):
    base, feed = case
    reports, faults, names = {}, {}, {}
    for vin, family, rid, value, seq, *_ in merge_serving(read_rows(f"{base}/serving_cells.parquet"), feed):
        if family == "cf1":
            reports.setdefault(vin, []).append((seq, rid.encode(), rid, value))
    for e in read_rows(f"{base}/fault_events.parquet"):
        faults.setdefault(e["vin"], []).append(e)
    for r in read_rows(f"{base}/result_rows.parquet"):
        if r["value"] is not None:
            names.setdefault(r["id"], set()).add(r["value"])
    expected = Counter()
    for vin in reports.keys() | faults.keys():
        own, events = sorted(reports.get(vin, []), reverse=True), faults.get(vin, [])
        objects = (strict_json(value)[1] for *_, value in own)
        places = [(number(o, "lat"), number(o, "lng")) for o in objects if isinstance(o, dict)]
        place = next((p for p in places if None not in p and p != (0, 0)), (None, None))
        expected[(
            vin, tuple(sorted(names.get(vin, ()), key=str.encode)), len(own), own[0][2] if own else None,
            own[0][0] if own else None, *place, len({e["dtc_code"].strip(" ").upper() for e in events}),
            max((utc(e["event_ts"]) for e in events), default=None))] += 1
    found = reports_warehouse.publish_vehicle_records(spark, base).collect()
    assert_same([(r.vin, tuple(r.names), *r[2:]) for r in found], expected)
