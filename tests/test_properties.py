"""Generated messages: the Spark classifier agrees with the plain-Python model
on every row, and accepted plus rejected is the whole input."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.model import classify as model_classify
from wideload.operators.validate import classify
from wideload.session import configure

# Made-up report members and values; nothing here is real vehicle data.
KEYS = ["vin", "id", "VIN", "ID", "lat", "lng", "reportTime", "sysList", "note", ""]
scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(10**30), max_value=10**30),
    st.decimals(min_value=-10**6, max_value=10**6, places=2, allow_nan=False, allow_infinity=False).map(float),
    st.text(max_size=12),
    st.sampled_from(["", " ", "LZZ1BENCH7K000001", "车A", " lgna3besr00000034 ", "700000000000000001"]),
)
values = st.recursive(scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=3), st.dictionaries(st.sampled_from(KEYS), inner, max_size=3)), max_leaves=6)
spaces = st.sampled_from(["", " ", "\n", "\t ", "  "])


@st.composite
def report_text(draw):
    members = draw(st.lists(st.tuples(st.sampled_from(KEYS), values), max_size=6))
    sp = draw(spaces)
    body = "{" + sp + ("," + sp).join(f"{json.dumps(k)}{sp}:{sp}{json.dumps(v, ensure_ascii=draw(st.booleans()))}"
                                       for k, v in members) + sp + "}"
    if draw(st.integers(0, 9)) == 0:
        body = json.dumps(draw(values))
    return draw(spaces) + body + draw(spaces)


@st.composite
def message(draw):
    text = draw(report_text())
    how = draw(st.integers(0, 11))
    if how == 1 and len(text) > 1:
        text = text[: draw(st.integers(0, len(text) - 1))]
    elif how == 2:
        text = text + draw(st.sampled_from([" x", "}", "]", ",", "{}", "null", "\x00"]))
    elif how == 3:
        text = text.replace('"', "'")
    elif how == 4 and text.rstrip().endswith("}"):
        text = text.rstrip()[:-1] + ",}"
    elif how == 5:
        text = "﻿" + text
    elif how == 6:
        text = text.replace("1", "NaN", 1)
    elif how == 7:
        text = "[" + text + "]"
    elif how == 8:
        return draw(st.sampled_from([None, "", "null", " null\n", "42", "[]", "{}"]))
    return text


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(message(), min_size=40, max_size=120))
def test_classifier_agrees_with_model(spark, texts):
    configure(spark)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "msg_seq bigint, value string")
    got = {r.msg_seq: (r.reason, r.vin, r.id) for r in classify(df).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        expected = model_classify(t)[:3]
        assert got[i][0] == expected[0], repr(t)
        for have, want in zip(got[i][1:], expected[1:]):
            assert same_member_text(have, want), repr(t)


def same_member_text(have, want) -> bool:
    """Equal text; for objects and arrays, which may escape characters either
    way in compact JSON, equal parsed values."""
    if have == want:
        return True
    if have is None or want is None or not want[:1] in ("{", "["):
        return False
    return json.loads(have) == json.loads(want)
