"""Removal of repeated byte strings against a search of all windows."""

import hashlib
import random
from collections import Counter

import pytest

from tests.conftest import read_rows
from wideload.llm import suffix_dedup


def plain(texts, length):
    """Per text: removed bytes, runs, and the hash of what stays."""
    data = [(t or "").encode() for t in texts]
    counts = Counter(hash(t[i:i + length]) for t in data for i in range(len(t) - length + 1))
    out = []
    for t in data:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if counts[hash(t[i:i + length])] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_all_windows(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = read_rows(f"{base}/documents.parquet")
    expected = Counter((r["doc_id"], *e) for r, e in zip(rows, plain([r["text"] for r in rows], 400)))
    found = suffix_dedup.documents_without_repeats(spark, base).collect()
    assert Counter(map(tuple, found)) == expected


@pytest.mark.parametrize("seed", range(3))
def test_shared_passages(documents, monkeypatch, seed):
    """Passages of many lengths in many surroundings, in few and in many blocks."""
    monkeypatch.setattr(suffix_dedup, "BLOCK_ROWS", (8192, 5, 30)[seed])
    rng = random.Random(seed)

    def word(n):
        return "".join(rng.choices("abé", k=n))

    passages = [word(rng.randint(15, 70)) for _ in range(6)]
    texts = [word(rng.randint(0, 30)) + rng.choice(passages) + word(rng.randint(0, 30)) for _ in range(40)]
    texts += [texts[0], texts[0], None, "", "a" * 90, passages[0] * 2, passages[1][3:]]
    rows = [(None if i == 3 else i, t) for i, t in enumerate(texts)]
    cut = suffix_dedup.remove_repeats(documents(rows), 24, 8).select("doc_id", "removed_ranges", "kept_bytes").collect()
    got = Counter((r.doc_id, sum(x.end - x.first for x in r.removed_ranges), len(r.removed_ranges),
                   hashlib.sha256(r.kept_bytes).hexdigest()) for r in cut)
    assert got == Counter((r[0], *e[1:]) for r, e in zip(rows, plain(texts, 24)))


def test_no_rows(documents):
    assert suffix_dedup.remove_repeats(documents([])).collect() == []


def test_anchors_do_not_depend_on_segments():
    rng = random.Random(9)
    text = bytes(rng.choices(b"ab", k=3000)) + b"x" * 500 + bytes(rng.choices(b"abc", k=800))
    whole = list(suffix_dedup.Anchors(40, 6).of(text))
    assert whole and whole == list(suffix_dedup.Anchors(40, 6, 64).of(text))
    places = [at for at, _ in whole]
    # Each window of 40 bytes holds one of the grams.
    assert all(any(i <= at <= i + 34 for at in places) for i in range(len(text) - 39))
