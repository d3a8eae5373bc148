"""Secrets and personal data: fixed patterns against Python's regular expressions,
and what the learned and measured candidates add. All credentials, addresses and
numbers here are made up for the tests."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from tests.conftest import read_rows
from wideload.llm import pii, secrets
from wideload.llm.spans import with_matches


def luhn(number):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_secrets(text):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.I | re.A)
    return {
        "assign": [m.span() for m in assign.finditer(text) if len(m[2]) >= 8],
        "access": [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
        "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
    }


def plain_personal(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    ip = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
    return {
        "email": [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)],
        "ip": [m.span() for m in re.finditer(ip, text) if all(int(p) <= 255 for p in m[0].split("."))],
        "card": [m.span() for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
                 if 13 <= len(digits(m)) <= 19 and luhn(digits(m))],
        "phone": [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15],
    }


def joined(spans, by_start):
    rows = [(a, k, b, kind) for k, (kind, found) in enumerate(spans.items()) for a, b in found]
    rows.sort(key=lambda r: r[:2] if by_start else (r[1], r[0]))
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in rows)


PIECES = [
    "token=", "Password : ", "api_key='", "secret", "passwd", ":", "=", "=", "\"", "'", " ", " ", "abc", "0123456789",
    "deadbeef" * 4, "AKIA", "AKIAQ2W3E4R5T6Y7", "x@y", ".com", "a.b+c@mail.example.org", "@", "1.2.3.4", "256.1.1.1",
    "10.", ".", "4111 1111 1111 1111", "4111-1111", "+1 (555) 010-9999", "+", "+49 30", "(", ")", "-", "é", "\U0001f600",
    "\n", "%", "_", "7" * 12, "00",
]


def made_up_texts():
    rng = random.Random(5)
    return ["".join(rng.choices(PIECES, k=rng.randint(0, 25))) for _ in range(1500)] + [None, "", "z" * 50_000,
            "a@" + "b." * 20_000 + "c", "1 " * 20_000]


@pytest.mark.parametrize("source", ["small", "odd", "made up"])
def test_fixed_patterns(spark, request, documents, source):
    if source == "made up":
        docs = documents(list(enumerate(made_up_texts())))
        texts = dict(enumerate(made_up_texts()))
    else:
        base = request.getfixturevalue(source)
        docs = spark.read.parquet(f"{base}/documents.parquet")
        texts = {r["doc_id"]: r["text"] for r in read_rows(f"{base}/documents.parquet")}
    found = secrets.find_secrets(docs).join(pii.find_personal_data(docs, None).select("doc_id", "pii"), "doc_id")
    rows = found.select("doc_id", "secrets", "pii").collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        for column, expected in (("secrets", plain_secrets(text)), ("pii", plain_personal(text))):
            got = {k: [(s.start, s.end) for s in r[column][k]] for k in expected}
            assert got == expected, text
            assert all(s.found == text[s.start:s.end] for k in r[column].asDict() for s in r[column][k])


def test_registered_columns(spark, odd):
    texts = {r["doc_id"]: r["text"] or "" for r in read_rows(f"{odd}/documents.parquet")}
    for job, plain, by_start in ((secrets.document_secrets, plain_secrets, True),
                                 (pii.document_personal_data, plain_personal, False)):
        for r in job(spark, odd).collect():
            expected = plain(texts[r.doc_id])
            assert {k: r[f"n_{k}"] for k in expected} == {k: len(v) for k, v in expected.items()}
            assert r.base_sha256 == hashlib.sha256(joined(expected, by_start).encode()).hexdigest()
            assert set(filter(None, joined(expected, by_start).split(","))) <= set(r.spans.split(","))


def test_entropy_finds_random_strings_only(documents):
    random_key = "q7Zp0LxV2mKd9TtYc4RwB8nHs3JfG6uA"
    texts = {
        1: f"use {random_key} here", 2: "Donaudampfschifffahrtsgesellschaftskapitaen",
        3: "id 123e4567-e89b-12d3-a456-426614174000", 4: "see src/main/python/package/module_name/file",
        5: f"sha256-{random_key}", 6: "0000000000000000000000000000", 7: "the_example_q7Zp0LxV2mKd9TtYc4RwB8nHs3",
        8: f"token={random_key}", 9: "9f8E7d6C5b4A3f2E1d0C9b8A7f6E5d4C3b2A",
    }
    found = secrets.find_secrets(documents(list(texts.items()))).collect()
    assert {r.doc_id: [s.found for s in r.secrets.entropy] for r in found if r.secrets.entropy} == {1: [random_key]}


@pytest.mark.parametrize("alphabet", ["abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"])
def test_random_keys_of_one_case(spark, alphabet):
    rng = random.Random(9)
    keys = [("".join(rng.choices(alphabet, k=n)), n) for n in (16, 24, 32, 40) for _ in range(300)]
    found = spark.createDataFrame(keys, "key string, n int").groupBy("n").agg(
        F.avg(secrets.looks_random(F.col("key")).cast("int"))).collect()
    shares = dict(map(tuple, found))
    assert shares[16] > 0.8 and min(shares[n] for n in (24, 32, 40)) > 0.93, shares


def test_words_with_numbers_are_no_keys(spark):
    texts = ["covid19vaccination", "word2vecembeddingsforeveryone", "top-10-things-to-do-in-2024-in-berlin", "1234567890123456",
             "release_2024_05_notes_v2", "20240512T123045Z", "1HGCM82633A004352", "DE89370400440532013000",
             "internationalization18n", "Bundesliga2024Ergebnisse"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.t for r in df.where(secrets.looks_random(F.col("t"))).collect()] == []


def test_entropy_of_sliding_windows(spark):
    import math
    from collections import Counter

    rng = random.Random(6)
    texts = ["".join(rng.choices("abcdef0123", k=rng.randint(24, 60))) for _ in range(30)]

    def entropy(w):
        return -sum(c / len(w) * math.log2(c / len(w)) for c in Counter(w).values())

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for t, e in df.select("t", secrets.highest_entropy(F.split("t", ""))).collect():
        assert e == pytest.approx(max(entropy(t[i:i + 24]) for i in range(len(t) - 23)))


def test_redaction(documents):
    rows = [(1, "my password=abcdefgh12 and AKIAQ2W3E4R5T6Y7 end"), (2, None), (3, ""), (4, "clean"),
            (5, "token=" + "ab12" * 10), (5, "token=" + "ab12" * 10)]
    docs = documents(rows)
    texts = [(r.doc_id, r.text) for r in secrets.redact_secrets(docs).collect()]
    assert texts == [(1, "my [SECRET] and [SECRET] end"), (2, None), (3, ""), (4, "clean"), (5, "[SECRET]"),
                     (5, "[SECRET]")]
    private = pii.redact_personal_data(documents([(1, "write to ann@example.org or +1 555 010 9999!")]), None)
    assert private.first().text == "write to [PRIVATE] or [PRIVATE]!"
    assert secrets.redact_secrets(documents([])).collect() == []


def test_boosted_trees_learn_the_form_of_personal_data(documents):
    """Numbers with a card's form are told from order numbers by form and context."""
    rng = random.Random(7)
    rows = []
    for i in range(600):
        phone = f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
        order = f"{rng.randint(100000, 999999)}"
        rows.append((i, f"call me on {phone} about order no. {order} today"))
    judge = pii.fit(documents(rows))
    assert judge is not None and judge.cut >= 0.5
    asked = documents([(1, "phone (415) 555-2671 please"), (2, "order no. 482910"), (3, None)])
    found = {r.doc_id: r.pii.candidate for r in pii.find_personal_data(asked, judge).collect()}
    assert found[2] == [] and found[3] == []
    assert [s.found for s in found[1]] == ["(415) 555-2671"]
    assert pii.fit(documents([])) is None


def test_numbers_without_country_code_are_found_where_they_are_common(documents):
    rng = random.Random(8)
    rows = []
    for i in range(600):
        number = f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
        day = f"2024-{rng.randint(10, 12)}-{rng.randint(10, 28)}"
        rows.append((i, f"call {'+1 ' if i % 3 == 0 else ''}{number} on {day} about order no. {rng.randint(10**5, 10**6)}"))
    docs = documents(rows)
    found = {r.doc_id: r.pii for r in pii.find_personal_data(docs, pii.fit(docs)).collect()}
    for i, text in rows:
        spans = found[i].phone + found[i].candidate
        assert [s.found for s in spans] == [re.search(r"(\+1 )?\(.*?-[0-9]{4}", text)[0]]


def test_trees_learn_from_all_documents(spark):
    """Only four of 40,000 documents hold numbers, those with the greatest hashes."""
    numbers = F.lit("call +1 (415) 555-2671 about order no. 482910 today")
    held_out = F.xxhash64(F.lit("cut"), "doc_id") % 4 == 0
    ids = spark.range(40_000).select(F.col("id").alias("doc_id"))
    chosen = [r.doc_id for part in (held_out, ~held_out)
              for r in ids.where(part).orderBy(F.xxhash64("doc_id").desc()).limit(2).collect()]
    docs = ids.withColumn("text", F.when(F.col("doc_id").isin(chosen), numbers).otherwise("no numbers"))
    assert pii.fit(docs) is not None


def test_matches_in_texts_with_very_many(documents):
    docs = with_matches(documents([(1, "ab1 " * 3000)]), "text", {"m": ("[0-9]", F.lit(True))})
    places = [s.start for s in docs.first().m]
    assert places == list(range(2, 12_000, 4))


def test_long_unbroken_strings(spark, documents):
    rng = random.Random(9)
    letters = string.ascii_letters + string.digits
    noise = "".join(rng.choices(letters, k=300_000))
    # Made-up strings: one random throughout, one only at its end, one nowhere.
    texts = [noise, "a1B" * 4000 + noise[:24], "a1B" * 4000]
    found = secrets.find_secrets(documents(list(enumerate(texts)))).orderBy("doc_id").collect()
    assert [[(s.start, s.end) for s in r.secrets.entropy] for r in found] == [[(0, 300_000)], [(0, 12_024)], []]
