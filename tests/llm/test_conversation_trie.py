"""The prefix trie against one built in memory, with odd rows and a queue that spills."""

import hashlib
import random
from collections import defaultdict

import pytest

from meterwise.llm import conversation_trie as trie

TURNS = "conv_id bigint, turn int, role string, text string, node string, depth int"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(conversations):
    """Trie rows of {conv_id: tuple of (role, text)}, worked out node by node."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def table(spark, conversations):
    rows = [(c, i, *turn, "x", 1) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, TURNS)


def collected(df):
    return [tuple(row) for row in df.select(COLUMNS).collect()]


@pytest.mark.parametrize("shard_rows", [10, 500_000])
def test_trie_equals_one_built_in_memory(spark, monkeypatch, shard_rows):
    # Made-up turns; few different ones, so that openings are shared.
    monkeypatch.setattr(trie, "SHARD_ROWS", shard_rows)
    draw = random.Random(1)
    turn = lambda: (draw.choice(["user", "assistant"]), draw.choice(["", "hi", "é😀", "one two"]))
    conversations = {c: tuple(turn() for _ in range(draw.randrange(1, 6))) for c in range(-3, 60)}
    conversations |= {c: conversations[0] + (("user", "again"),) * 300 for c in (100, 101)}
    got = collected(trie.conversation_trie(table(spark, conversations)))
    assert len(got) == len(set(got)) and set(got) == expected(conversations)


def test_odd_rows(spark):
    # Made-up turns: NULL roles, texts and turns, a repeated row, no conversation, and conversations without turns.
    rows = [(1, 2, "user", None), (1, None, None, "a"), (2, 1, "", "a"), (2, 1, "", "a"), (None, 1, "user", "lost")]
    turns = spark.createDataFrame([(*row, "x", 1) for row in rows], TURNS)
    extra = spark.createDataFrame([(1,), (9,), (None,)], "conv_id bigint")
    want = expected({1: (("", "a"), ("user", "")), 2: (("", "a"), ("", "a")), 9: ()})
    assert set(collected(trie.conversation_trie(turns, extra))) == want
    assert collected(trie.conversation_trie(turns.limit(0))) == []


def test_ids_longer_than_one_text_are_hashed_whole(spark, monkeypatch):
    monkeypatch.setattr(trie, "IDS_JOINED", 3)
    conversations = {c: (("user", "same"),) for c in range(20)}
    assert set(collected(trie.conversation_trie(table(spark, conversations)))) == expected(conversations)


def test_queue_gives_messages_by_key_after_spilling():
    queue, draw = trie.MessageQueue(held=7), random.Random(2)
    sent = [((draw.randrange(9),), (i,)) for i in range(200)]
    for key, message in sent:
        queue.push(key, message)
    for key in range(9):
        assert sorted(queue.take((key,))) == sorted(m for k, m in sent if k == (key,))
