"""Conversations: snapshots of longer ones go. All turns are made up."""

import random

import pytest

from tests.conftest import read_rows
from wideload.llm import chat

TURNS = "conv_id long, turn int, role string, text string"


def plain(rows):
    """conv_id to number of equal conversations, for those that begin no other."""
    turns = {}
    for r in {tuple(r) for r in rows if r[0] is not None}:
        turns.setdefault(r[0], []).append(r[1:])
    whole = {c: tuple(t[1:] for t in sorted(ts, key=lambda t: (t[0] is not None, t[0] or 0))) for c, ts in turns.items()}
    kept = {}
    for c, t in whole.items():
        same = [d for d, u in whole.items() if u == t]
        longer = any(len(u) > len(t) and u[:len(t)] == t for u in whole.values())
        if not longer and c == min(same):
            kept[c] = len(same)
    return kept


def test_random_snapshots(spark):
    rng = random.Random(8)
    rows = []
    for c in range(300):
        topic = random.Random(rng.randrange(12))
        turns = [(i, "user" if i % 2 == 0 else "assistant", topic.choice("abc")) for i in range(8)]
        rows += [(c, *t) for t in turns[:rng.randint(1, 8)]]
    rows += rows[:40]
    found = chat.format_conversations(spark.createDataFrame(rows, TURNS)).collect()
    assert {r.conv_id: r.n_copies for r in found} == plain(rows)


def test_whole_table(spark, small):
    rows = [(r["conv_id"], r["turn"], r["role"], r["text"]) for r in read_rows(f"{small}/conversations.parquet")]
    found = chat.formatted_conversations(spark, small).collect()
    assert {r.conv_id: r.n_copies for r in found} == plain(rows)
    longest = max(found, key=lambda r: r.n_turns)
    expected = "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for _, _, r, t in sorted(x for x in rows if x[0] == longest.conv_id))
    assert longest.text == expected


def test_odd_rows(spark, odd):
    rows = [(1, None, "user", "hi"), (1, 1, None, None), (1, 1, None, None), (None, 1, "user", "x"),
            (2, 0, "user", "a <|im_end|> b")]
    found = {r.conv_id: (r.n_turns, r.text) for r in
             chat.format_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    assert found == {1: (2, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>\n<|im_end|>\n"),
                     2: (1, "<|im_start|>user\na < |im_end|> b<|im_end|>\n")}
    assert chat.format_conversations(spark.createDataFrame([], TURNS)).collect() == []
    assert chat.formatted_conversations(spark, odd).count() > 0
