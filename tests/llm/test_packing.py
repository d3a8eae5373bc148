"""Packing: exact round trip of all tokens, and the number of sequences."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.conftest import read_rows
from wideload.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def check(pieces, texts, capacity):
    """Pieces hold each text's ids in order, and fill sequences without gaps."""
    encode = Tokenizer.from_file(TOKENIZER).encode
    expected = Counter()
    for doc_id, text in texts:
        ids = [*encode(text or "", add_special_tokens=False).ids, 0]
        for i, at in enumerate(range(0, len(ids), capacity)):
            part = ids[at:at + capacity]
            expected[doc_id, i, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    assert Counter((p.doc_id, p.piece, p.start, p.length, p.ids_crc32) for p in pieces) == expected
    places = defaultdict(list)
    for p in pieces:
        places[p.sequence_id].append((p.offset, p.length))
    for place in places.values():
        at = 0
        for offset, length in sorted(place):
            assert offset == at
            at += length
        assert at <= capacity
    return len(places)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_round_trip(spark, request, folder):
    base = request.getfixturevalue(folder)
    texts = [(r["doc_id"], r["text"]) for r in read_rows(f"{base}/documents.parquet")]
    pieces = packing.packed_documents(spark, base).collect()
    least = -(-sum(p.length for p in pieces) // 2048)
    assert check(pieces, texts, 2048) <= least + 1


def test_odd_rows(documents, monkeypatch):
    monkeypatch.setattr(packing, "ROWS_PER_PART", 2)
    rows = [(1, None), (1, None), (None, "It's İstanbul ΣΣ café\x1cx y"), (2, ""), (3, "Hello WORLD " * 30),
            (3, "Hello WORLD " * 30), (4, "word")]
    check(packing.pack(documents(rows), TOKENIZER, 16).collect(), rows, 16)
    assert packing.pack(documents([]), TOKENIZER).collect() == []


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30), max_size=20))
def test_plan_places_every_piece_once(counts):
    plan = packing.plan_bins(counts, 40)
    placed = Counter()
    for times, bin_ in plan:
        assert times >= 1 and sum(bin_) <= 40
        for length in bin_:
            placed[length] += times
    assert placed == Counter(counts)
    numbers = defaultdict(list)
    for length, first, last, *_ in packing.plan_places(plan):
        numbers[length] += range(first, last + 1)
    assert all(sorted(numbers[k]) == list(range(n)) for k, n in counts.items())


def test_two_pieces_replace_the_smallest():
    # Greedy filling gives 6 + 3 with a gap of 1; 2 + 2 in place of the 3 closes it.
    assert packing.plan_bins({6: 1, 3: 1, 2: 2}, 10) == [(1, [6, 2, 2]), (1, [3])]


def test_word_memory_keeps_within_its_bytes():
    words = packing.WordIds(TOKENIZER, most_bytes=200_000)
    fresh = packing.WordIds(TOKENIZER)
    rng = random.Random(1)
    for _ in range(5000):
        word = "".join(rng.choices("abcdefg19-", k=rng.choice([3, 12, 70, 400]))).encode()
        assert words.of(word) == fresh.of(word)
        assert sum(len(k) + len(v) + packing.ENTRY_BYTES for k, v in words.items()) <= 200_000
        assert max(map(len, words), default=0) <= packing.LONGEST_KEPT


def test_texts_have_the_ids_of_the_tokenizer():
    # Made-up texts of all kinds of characters: contractions, composed letters, names of special tokens.
    rng = random.Random(2)
    signs = "aAbesStTlLmMdrRvV''''__--.,0123 \n\tÉ́Σİß \x1c中’<|>"
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 30))) for _ in range(20_000)]
    texts += [form.format(chr(c)) for c in range(0x3100) for form in ("a{}b", "1{} x", "{}'s", "'S{}", "e{}́.")]
    texts += ["<|startoftext|>a <|STARTOFTEXT|> b<|endoftext|>"]
    expected = Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)
    found = packing.TextIds(TOKENIZER).of(pa.array([t.encode() for t in texts]))
    for text, want, got in zip(texts, expected, found, strict=True):
        assert want.ids == np.frombuffer(got, "<u4").tolist(), text


def test_new_words_of_known_letters_need_no_encoding_of_their_own():
    encoder = packing.TextIds(TOKENIZER)
    texts = pa.array(["Wherethnd, l'été's 1998 (дом)".encode(), b"wherethnd\x1cx"])
    assert len(list(encoder.of(texts))) == 2
    assert list(encoder.others) == [b"wherethnd\x1cx"]


def test_slices_hold_all_texts():
    texts = pa.array([b"", b"abc", b"d" * 50, b"", b"ef"])
    for most in (1, 4, 1000):
        assert pa.concat_arrays(packing.byte_slices(texts, most)).equals(texts)
    assert [len(s) for s in packing.byte_slices(texts[:0], 4)] == [0]
