"""Validation of single messages: each check, its order and the member text."""

import re

import pytest
from pyspark.sql import functions as F

from tests.model import classify as model_classify
from wideload.operators.validate import classify
from wideload.session import configure

# Made-up messages covering every check; none comes from a real vehicle.
CASES = [
    ('{"id":"1","vin":"A"}', "accepted", "A", "1"),
    ('{ "vin": "A", "id": "2", "lat": 22.50 }', "accepted", "A", "2"),
    ('{"id":3,"vin":"A"}', "accepted", "A", "3"),
    ('{"id":1.50,"vin":"A"}', "accepted", "A", "1.5"),
    ('{"id":123.50,"vin":"A"}', "accepted", "A", "123.5"),
    ('{"id":100.0,"vin":"A"}', "accepted", "A", "100.0"),
    ('{"id":"4","vin":" "}', "accepted", " ", "4"),
    ('{"id":"5","vin":"车A"}', "accepted", "车A", "5"),
    ('{"id":"15","vin":{"b":1,"a":2}}', "accepted", '{"b":1,"a":2}', "15"),
    ('{"id":"14","vin":"A","vin":"B"}', "accepted", "B", "14"),
    ('{"id":true,"vin":"A"}', "accepted", "A", "true"),
    ('{"id":2e23,"vin":"A"}', "accepted", "A", "2.0E23"),
    ('{"id":-1.25e-7,"vin":"1E5"}', "accepted", "1E5", "-1.25E-7"),
    ('{"id":1e7,"vin":"A"}', "accepted", "A", "1.0E7"),
    ('{"id":"6","vin":""}', "empty_vin", None, None),
    ('{"id":"7"}', "empty_vin", None, None),
    ('{"id":"8","vin":null}', "empty_vin", None, None),
    ("{}", "empty_vin", None, None),
    ('{"ID":"13","VIN":"A"}', "empty_vin", None, None),
    ('[{"id":"10","vin":"A"}]', "empty_vin", None, None),
    ("42", "empty_vin", None, None),
    ('{"id":"","vin":"A"}', "empty_id", None, None),
    ('{"vin":"A"}', "empty_id", None, None),
    ('{"vin":"A","id":null}', "empty_id", None, None),
    ("null", "null_record", None, None),
    ("  null ", "null_record", None, None),
    ("not json", "not_json", None, None),
    ('{"id":"9","vin":"A"', "not_json", None, None),
    ("", "not_json", None, None),
    (" ", "not_json", None, None),
    (None, "not_json", None, None),
    ('{"id":"11","vin":"A"} x', "not_json", None, None),
    ('{"id":"11","vin":"A"}}', "not_json", None, None),
    ('{"id":"11","vin":"A"}]', "not_json", None, None),
    ("1}x", "not_json", None, None),
    ("1,2", "not_json", None, None),
    ("1],[2", "not_json", None, None),
    ('1,"end":1', "not_json", None, None),
    ('1,"end":1}', "not_json", None, None),
    ('1],"end":1}', "not_json", None, None),
    ("{'id':'12','vin':'A'}", "not_json", None, None),
    ('{"id":"16","vin":"A",}', "not_json", None, None),
    ('{"id":"17","vin":"A","x":NaN}', "not_json", None, None),
    ('﻿{"id":"18","vin":"A"}', "not_json", None, None),
    ('{"id":"19","vin":"A\tB"}', "not_json", None, None),
    ("<report><id>1</id></report>", "not_json", None, None),
]


@pytest.fixture(scope="module")
def results(spark):
    configure(spark)
    df = spark.createDataFrame([(i, v) for i, (v, *_) in enumerate(CASES)], "msg_seq bigint, value string")
    return {r.msg_seq: r for r in classify(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_case(results, i):
    text, reason, vin, rid = CASES[i]
    r = results[i]
    assert (r.reason, r.vin, r.id) == (reason, vin, rid), text


@pytest.mark.parametrize("i", range(len(CASES)))
def test_model_agrees(i):
    text, reason, vin, rid = CASES[i]
    assert model_classify(text)[:3] == (reason, vin, rid)


def test_raw_text_is_kept(spark, results):
    configure(spark)
    df = spark.createDataFrame([(1, CASES[1][0])], "msg_seq bigint, value string")
    assert classify(df).select("value").first()[0] == CASES[1][0]


def test_reason_does_not_depend_on_other_rows(spark):
    configure(spark)
    rows = [(i, v) for i, (v, *_) in enumerate(CASES)]
    one = spark.createDataFrame(rows, "msg_seq bigint, value string").repartition(1)
    many = spark.createDataFrame(rows * 3, "msg_seq bigint, value string").repartition(7)
    a = {(r.msg_seq, r.reason) for r in classify(one).collect()}
    b = {(r.msg_seq, r.reason) for r in classify(many).collect()}
    assert a == b


def test_parses_are_not_repeated_by_filters(spark):
    configure(spark)
    df = spark.createDataFrame([(1, CASES[0][0])], "msg_seq bigint, value string")
    plan = classify(df).where(F.col("reason") == "accepted")._jdf.queryExecution().executedPlan().toString()
    # The two full parses run once per row; the text is read again only in the
    # guarded fallbacks for deep nesting and for members that are not strings or integers.
    assert len(re.findall(r'concat\(\{"k":, value#\d+, \}\)', plan)) == 1
    assert plan.count('concat({"k":[') == 1


# Made-up reportTime members and the kind each should get.
REPORT_TIMES = [
    ('"2026-03-01 10:00:00"', "valid"),
    ('"2024-02-29 23:59:59"', "valid"),
    ('"2026-02-29 10:00:00"', "malformed"),
    ('"2026-03-01 24:00:00"', "malformed"),
    ('"2026-03-01 10:60:00"', "malformed"),
    ('"2026-3-01 10:00:00"', "malformed"),
    ('"2026-03-01T10:00:00"', "malformed"),
    ('" 2026-03-01 10:00:00"', "malformed"),
    ('"2026-03-01 10:00:00.5"', "malformed"),
    ('"２０２６-03-01 10:00:00"', "malformed"),
    ("20260301", "malformed"),
    ('["2026-03-01 10:00:00"]', "malformed"),
    ("null", "null"),
    ('""', "empty"),
    (None, "missing"),
]


@pytest.mark.parametrize("member,kind", REPORT_TIMES)
def test_report_time_kind(spark, member, kind):
    from tests.model import Feed
    from wideload.functions.report import report_time_kind

    configure(spark)
    text = '{"vin":"A","id":"1"' + (f',"reportTime":{member}' if member is not None else "") + "}"
    df = classify(spark.createDataFrame([(1, text)], "msg_seq bigint, value string"), keep_report=True)
    got = df.select(report_time_kind(F.variant_get("report", "$.reportTime", "variant"))).first()[0]
    assert got == kind
    assert Feed([]).report_time_kind(model_classify(text)[3]) == kind


# Made-up vehicle ids and their form.
VINS = [
    ("LZZ1BENCH7K000001", "standard"),
    (" lzz1bench7k000001 ", "fixable"),
    ("lzz1bench7k000001", "fixable"),
    ("LZZ1BENCH7K00000I", "other"),
    ("\tLZZ1BENCH7K000001", "other"),
    ("LZZ1BENCH7K0000012", "other"),
    ("车ZZ1BENCH7K000001", "other"),
    ("ｌzz1bench7k000001", "other"),
    (" ", "other"),
]


@pytest.mark.parametrize("vin,kind", VINS)
def test_vin_kind(spark, vin, kind):
    from wideload.functions.report import vin_kind

    assert spark.range(1).select(vin_kind(F.lit(vin))).first()[0] == kind


KEYS = [
    (None, "LZZ1BENCH7K000001", "null_key"),
    ("LZZ1BENCH7K000001", "LZZ1BENCH7K000001", None),
    ("lzz1bench7k000001", "LZZ1BENCH7K000001", "case_only"),
    (" LZZ1BENCH7K000001", "LZZ1BENCH7K000001", "different"),
    ("车a", "车A", "case_only"),
    ("É", "é", "different"),
]


@pytest.mark.parametrize("key,vin,kind", KEYS)
def test_key_mismatch_kind(spark, key, vin, kind):
    from wideload.functions.report import key_mismatch_kind

    df = spark.createDataFrame([(key, vin)], "k string, v string")
    assert df.select(key_mismatch_kind(F.col("k"), F.col("v"))).first()[0] == kind


def test_valid_reports_of_any_size_are_accepted(spark):
    """Size, nesting and number length never make a report invalid."""
    long_text = '{"vin":"V","id":"1","note":"' + "x" * 21_000_000 + '"}'
    deep = '{"vin":"V","id":"2","a":' + "[" * 1100 + "]" * 1100 + "}"
    number = '{"vin":"V","id":"3","n":' + "7" * 1100 + "}"
    df = spark.createDataFrame(list(enumerate([long_text, deep, number])), "msg_seq bigint, value string")
    assert [r.reason for r in classify(df).select("reason").collect()] == ["accepted"] * 3


def test_patterns_do_not_pass_a_final_line_break(spark):
    from pyspark.sql import functions as F

    from wideload.functions.report import id_form, vin_kind

    row = spark.range(1).select(
        vin_kind(F.lit("LZZ1AAAA7K0000012\n")).alias("vin"),
        id_form(F.parse_json(F.lit('"12\\n"')), F.lit("12\n")).alias("id")).first()
    assert (row.vin, row.id) == ("other", "string")


@pytest.mark.parametrize("levels", [900, 20_000, 200_000])
def test_deeply_nested_messages_are_messages_like_others(spark, levels):
    configure(spark)
    nested = "[" * levels + "]" * levels
    # Made-up messages; each deep one stands among ordinary ones.
    cases = [
        (f'{{"vin":"A","id":"1","x":{nested}}}', "accepted", "A", "1"),
        (f'{{"x":{{"y":{nested}}},"vin":7,"id":2.50}}', "accepted", "7", "2.5"),
        (f'{{"id":"1","x":{nested}}}', "empty_vin", None, None),
        (nested, "empty_vin", None, None),
        (nested[:-1], "not_json", None, None),
        (nested + "]", "not_json", None, None),
        (nested + ",1", "not_json", None, None),
        (f'{{"vin":"A","id":"1","x":{nested}}} x', "not_json", None, None),
        ('{"vin":"A","id":"2"}', "accepted", "A", "2"),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "msg_seq bigint, value string")
    for keep_report in (False, True):
        found = classify(df, keep_report=keep_report).orderBy("msg_seq").collect()
        assert [(r.reason, r.vin, r.id) for r in found] == [c[1:] for c in cases]


def test_infinite_number_as_id(spark):
    configure(spark)
    df = spark.createDataFrame([('{"vin":"A","id":1e400}',)], "value string")
    assert classify(df).first().id == "Infinity"
