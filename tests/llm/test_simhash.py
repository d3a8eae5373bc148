"""SimHash near-duplicates against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from tests.conftest import read_rows
from wideload.llm import simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest id in reach, over (id, fingerprint) rows."""
    root = {i: i for i, _ in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in prints:
        for j, b in prints:
            if (a ^ b).bit_count() <= 3:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: find(i) for i, _ in prints}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_all_pairs(spark, request, folder):
    base = request.getfixturevalue(folder)
    prints = [(r["doc_id"], plain_fingerprint(r["text"])) for r in read_rows(f"{base}/documents.parquet")]
    expected = plain_components(prints)
    found = simhash.document_near_duplicates(spark, base).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {
        (i, f"{p:016x}", expected[i]) for i, p in prints}


def test_chains_and_blocks(spark, monkeypatch):
    """Chains of near fingerprints join up, also when keys are cut into blocks."""
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 20)
    rng = random.Random(2)
    values = []
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 25)):
            values.append(value)
            for _ in range(rng.randint(1, 5)):
                value ^= 1 << rng.randrange(20)
    values = sorted(set(values))
    expected = plain_components([(v, v) for v in values])
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    back = dict(zip(signed, values))
    fps = spark.createDataFrame([(v,) for v in signed], "fp long")
    groups = {}
    for r in simhash.fingerprint_classes(fps).collect():
        groups.setdefault(r.root, set()).add(back[r.node])
    linked = {}
    for v, root in expected.items():
        linked.setdefault(root, set()).add(v)
    assert sorted(map(sorted, groups.values())) == sorted(sorted(g) for g in linked.values() if len(g) > 1)


def test_one_row_of_each_group_stays(documents):
    text = "one two three four five six seven eight nine ten"
    rows = [(5, text), (3, text.upper()), (3, text.upper()), (None, text), (7, None), (8, "  "), (9, "other words here")]
    docs = documents(rows)
    assert sorted(r.doc_id for r in simhash.keep_one_per_group(docs).collect()) == [3, 7, 9]
    assert simhash.keep_one_per_group(docs).columns == docs.columns
    assert simhash.keep_one_per_group(documents([])).collect() == []
    assert simhash.keep_one_per_group(documents([(None, text), (None, text)])).count() == 1
