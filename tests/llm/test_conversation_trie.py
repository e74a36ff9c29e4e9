"""The trie of conversations made up for the test, against one that is built turn by turn."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from belay.llm import conversation_trie
from belay.llm.conversation_trie import prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string, name string, depth string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
            if d:
                children[tuple(turns[:d - 1])].add(turns[d - 1])
        ends[tuple(turns)].append(conv_id)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, ids in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(ids) - 1) * words
    return sorted(((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), leaves[node], saved[node],
                    hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, ids in members.items()),
                  key=lambda row: row[:2])


def made_up(seed: int, deepest: int) -> dict[int, list[tuple[str, str]]]:
    """Conversations that branch off earlier ones at any depth; some are copies, beginnings or empty."""
    draw = random.Random(seed)
    out: dict[int, list[tuple[str, str]]] = {}
    for conv_id in draw.sample(range(-10**6, 10**6), 60):
        old = draw.choice(list(out.values())) if out else []
        new = [(draw.choice(["user", "assistant", ""]), draw.choice(["", "yes", "no, not  now", "é\tü", "a b c d"]))
               for _ in range(draw.choice([0, 1, 2, deepest // 2]))]
        out[conv_id] = (old[: draw.choice([0, len(old), draw.randrange(len(old) + 1)])] + new)[:deepest]
    return out


@pytest.mark.parametrize(("height", "deepest"), [(8, 7), (8, 70), (2, 9), (1, 6)])
def test_equals_plain_trie(spark, monkeypatch, height, deepest):
    monkeypatch.setattr(conversation_trie, "HEIGHT", height)
    monkeypatch.setattr(conversation_trie, "CELL_TURNS", 16)
    known = made_up(deepest, deepest)
    rows = [(c, None if i == 0 else 10 * i, role or None, text or None, "x", "x") for c, turns in known.items() for i, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    found = prefix_trie(spark.createDataFrame([*rows, (None, 1, "user", "lost", "x", "x")], TURNS),
                        spark.createDataFrame([(c,) for c in [*known, None]], "conv_id bigint"))
    assert sorted(map(tuple, found.collect()), key=lambda row: row[:2]) == plain_trie(known)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, 1, "user", "hi", "", ""), (1, 1, "user", "hi", "", ""), (2, 1, "user", "hi", "", "")]
    turns = spark.createDataFrame(rows, TURNS)
    found = prefix_trie(turns, turns.select("conv_id"))
    assert sorted(map(tuple, found.collect()), key=lambda row: row[:2]) == plain_trie({1: [("user", "hi")] * 2, 2: [("user", "hi")]})
    assert prefix_trie(turns.where("false"), turns.select("conv_id").where("false")).collect() == []
    assert [r["n_convs"] for r in prefix_trie(turns.where("false"), turns.select("conv_id")).collect()] == [2]
