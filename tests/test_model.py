"""The report jobs against a plain-Python model, on the smallest scale and
on the table copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from tests.conftest import read_rows
from tests.model import Feed, merge_serving
from tests.util import assert_same
from wideload.plans import messages, serving

SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SETS)
def case(request, data_root):
    base = os.path.join(data_root, request.param)
    return base, Feed(read_rows(f"{base}/report_messages.parquet"))


def test_classify_messages(spark, case):
    base, feed = case
    assert_same(messages.classify_messages(spark, base).collect(), feed.classify_messages())


def test_reject_reason_counts(spark, case):
    base, feed = case
    assert_same(messages.reject_reason_counts(spark, base).collect(), feed.reject_reason_counts())


def test_vehicle_last_report(spark, case):
    base, feed = case
    assert_same(messages.vehicle_last_report(spark, base).collect(), feed.vehicle_last_report())


def test_message_key_mismatch(spark, case):
    base, feed = case
    assert_same(messages.message_key_mismatch(spark, base).collect(), feed.message_key_mismatch())


def test_vin_format_audit(spark, case):
    base, feed = case
    assert_same(messages.vin_format_audit(spark, base).collect(), feed.vin_format_audit())


def test_report_id_form_audit(spark, case):
    base, feed = case
    assert_same(messages.report_id_form_audit(spark, base).collect(), feed.report_id_form_audit())


def test_report_time_parse_audit(spark, case):
    base, feed = case
    assert_same(messages.report_time_parse_audit(spark, base).collect(), feed.report_time_parse_audit())


def test_late_report_share(spark, case):
    base, feed = case
    assert_same(messages.late_report_share(spark, base).collect(), feed.late_report_share())


def test_upload_lag_quantiles(spark, case):
    base, feed = case
    by_day = {}
    for d, lag in feed.lags():
        by_day.setdefault(d, []).append(lag)
    got = {r.day: r for r in messages.upload_lag_quantiles(spark, base).collect()}
    assert set(got) == set(by_day)
    for d, lags in by_day.items():
        r, lags = got[d], sorted(lags)
        n = len(lags)
        assert r.n == n and abs(r.max_lag - lags[-1]) < 1e-6
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in lags if x < v - 1e-6)
            hi = sum(1 for x in lags if x <= v + 1e-6)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_payload_member_profile(spark, case):
    base, feed = case
    assert_same(messages.payload_member_profile(spark, base).collect(), feed.payload_member_profile())


def test_vehicle_diagnostic_sessions(spark, case):
    base, feed = case
    assert_same(messages.vehicle_diagnostic_sessions(spark, base).collect(), feed.sessions())


def test_sessions_with_small_buckets_agree(spark, case):
    """Sessions stitched across many small buckets equal the whole-key answer."""
    from wideload.operators.sessions import sessionize
    from wideload.plans.common import accepted_messages

    base, feed = case
    acc = accepted_messages(spark, base).select("vin", "msg_ts", "msg_seq", "id")
    out = sessionize(acc, key="vin", ts="msg_ts", seq="msg_seq", item="id", gap_seconds=1800, bucket_seconds=600)
    assert_same(out.collect(), feed.sessions())


def test_correction_history(spark, case):
    base, feed = case
    assert_same(messages.correction_history(spark, base).collect(), feed.correction_history())


def test_merge_with_serving(spark, case):
    base, feed = case
    stored = read_rows(f"{base}/serving_cells.parquet")
    assert_same(serving.merged_serving_cells(spark, base).collect(), merge_serving(stored, feed))


def test_hot_vehicle_share(spark, case):
    base, feed = case
    from collections import Counter

    counts = Counter(r["vin"] for r in feed.accepted_once())
    total = sum(counts.values())
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    expected = Counter((i, v, n, n / total) for i, (v, n) in enumerate(ranked, 1))
    assert_same(messages.hot_vehicle_share(spark, base).collect(), expected)


def test_approx_heavy_vehicles(spark, case):
    base, feed = case
    from collections import Counter

    counts = Counter(r["vin"] for r in feed.accepted_once())
    n = sum(counts.values())
    got = {r.vin: r.est_messages for r in messages.approx_heavy_vehicles(spark, base).collect()}
    for vin, c in counts.items():
        if c > 0.02 * n:
            assert vin in got
        if c < 0.01 * n:
            assert vin not in got
    for vin, est in got.items():
        assert abs(est - counts[vin]) <= 0.005 * n


def test_approx_daily_vehicles(spark, case):
    base, feed = case
    days = {}
    for r in feed.accepted_once():
        d = days.setdefault(r["msg_ts"].date(), [0, set()])
        d[0] += 1
        d[1].add(r["vin"])
    got = {r.day: r for r in messages.approx_daily_vehicles(spark, base).collect()}
    assert set(got) == set(days)
    for d, (m, vins) in days.items():
        assert got[d].messages == m
        assert abs(got[d].vehicles - len(vins)) <= 0.05 * len(vins)


def test_reject_reason_trend(spark, case):
    from collections import Counter

    base, feed = case
    groups = {}
    for r in feed.rows:
        if r["reason"] == "accepted":
            continue
        g = groups.setdefault((r["msg_ts"].date(), r["reason"]), [set(), 0, set()])
        g[0].add(r["msg_seq"])
        g[1] += 1
        g[2].add(r["msg_partition"])
    expected = Counter((d, reason, len(g[0]), g[1], len(g[2])) for (d, reason), g in groups.items())
    assert_same(messages.reject_reason_trend(spark, base).collect(), expected)
