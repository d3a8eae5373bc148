"""Similar documents against a comparison of all pairs."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tests.conftest import read_rows
from wideload.llm import jaccard


def plain_sets(rows):
    out = []
    for i, text in rows:
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        n = min(5, len(words))
        out.append((i, frozenset(tuple(words[k:k + n]) for k in range(len(words) - n + 1)) if words else frozenset()))
    return out


def plain(rows, percent=80):
    """(id, size, component) of each row; shared shingles lead to the pairs to compare."""
    sets = plain_sets(rows)
    having = defaultdict(list)
    for k, (_, s) in enumerate(sets):
        for shingle in s:
            having[shingle].append(k)
    root = list(range(len(sets)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for k, (_, s) in enumerate(sets):
        for other, shared in Counter(o for shingle in s for o in having[shingle] if o < k).items():
            if 100 * shared >= percent * (len(s) + len(sets[other][1]) - shared):
                root[find(k)] = find(other)
    least = {}
    for k, (i, _) in enumerate(sets):
        least[find(k)] = min(i, least.get(find(k), i))
    return Counter((i, len(s), least[find(k)]) for k, (i, s) in enumerate(sets))


@pytest.mark.parametrize("folder", ["small", "odd", "middle"])
def test_matches_all_pairs(spark, data_root, folder):
    base = f"{data_root}/" + {"small": "sf0.001", "odd": "odd", "middle": "sf0.01"}[folder]
    rows = [(r["doc_id"], r["text"]) for r in read_rows(f"{base}/documents.parquet")]
    assert Counter(map(tuple, jaccard.document_components(spark, base).collect())) == plain(rows)


def varied_texts(seed, n):
    """Families of texts around the limit: edits, shared passages, short texts."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(100_000)}"
    passage = [word() for _ in range(40)]
    texts = []
    while len(texts) < n:
        base = [word() for _ in range(rng.choice([1, 3, 5, 6, 8, 9, 14, 30, 90, 400]))]
        if rng.random() < 0.4:
            base = passage + base[:rng.choice([4, 9, 15])]
        for _ in range(rng.choice([1, 2, 6, 25])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, len(base) // 50])):
                copy[rng.randrange(len(copy))] = word()
            if rng.random() < 0.3:
                copy = copy[:max(1, int(len(copy) * rng.uniform(0.78, 1)))]
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("block_shingles", [jaccard.BLOCK_SHINGLES, 8000])
def test_families_around_the_limit(spark, documents, block_shingles):
    rows = list(enumerate(varied_texts(1, 1500)))
    docs = documents(rows).repartition(5)
    found = jaccard.similar_documents(docs, block_shingles=block_shingles)
    assert Counter(map(tuple, found.drop("text_hash").collect())) == plain(rows)


def test_odd_rows(spark, documents):
    text = "One two three four five six seven"
    rows = [(5, text), (2, text.lower()), (2, text.lower()), (9, None), (8, ""), (7, " \n\t"), (6, "one two"),
            (4, "ONE  TWO"), (3, "two one"), (None, text), (None, "alone"), (11, "word " * 3000), (10, "word " * 9)]
    docs = documents(rows).withColumnRenamed("lang", "set").withColumnRenamed("source", "row")
    found = jaccard.similar_documents(docs)
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == Counter([
        (5, 3, 2), (2, 3, 2), (2, 3, 2), (9, 0, 9), (8, 0, 8), (7, 0, 7), (6, 1, 4), (4, 1, 4), (3, 1, 3), (None, 3, 2),
        (None, 1, None), (11, 1, 10), (10, 1, 10)])
    assert jaccard.similar_documents(docs.limit(0)).collect() == []
