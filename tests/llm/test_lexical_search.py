"""Ranked search against SQL on whole tables and against plain counting on texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from belay.llm import lexical_search
from belay.llm.lexical_search import RANKED_DOCUMENTS_SQL, TERM, documents_for_items, search_documents
from tests.oracle import assert_same

DOCS = "doc_id bigint, text string, rank string, score string"
ITEMS = "item_id bigint, text string, doc_id string"


def terms(text: str | None) -> list[str]:
    return re.findall(TERM, re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain_search(docs, items, k):
    """Every document against every item."""
    bags = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n, total = len(bags), sum(sum(b.values()) for _, b in bags)
    holding = Counter(t for _, b in bags for t in b)
    asked: dict[int, set[str]] = {}
    for item_id, text in items:
        if item_id is not None:
            asked.setdefault(item_id, set()).update(terms(text))
    out = []
    for item_id, words in asked.items():
        scores = []
        for doc_id, bag in bags:
            m = 50 + 50 * sum(bag.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 20 * m))
                        for t in words if t in bag)
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


ODD_DOCS = [(None, "ant bee"), (900, None), (901, ""), (902, " .,;\n"), (903, "ANT-bee_ant"), (904, "Äther äther ÄTHER ant"),
            (905, "bee " * 30_000), (906, "ant bee"), (906, "ant bee"), (907, "antbee beeant"), (908, "ключ 7 ключ ant")]
ODD_ITEMS = [(None, "ant"), (50, None), (51, ""), (52, "ANT ant Ant"), (53, "Äther ключ 7"), (54, "nowhere"), (55, "ant"), (55, "bee")]


@pytest.mark.parametrize("block", [100_000, 9])
def test_equals_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block)
    monkeypatch.setattr(lexical_search, "CELLS", 40)
    draw = random.Random(5)
    words = ["ant", "bee", "cat", "dog", "elk", "fox", "gnu", "hen"]
    docs = [(i, " ".join(draw.choices(words, range(1, 9), k=draw.randrange(1, 30)))) for i in range(120)] + ODD_DOCS
    items = [(i, " ".join(draw.sample(words, 3))) for i in range(6)] + ODD_ITEMS
    found = search_documents(spark.createDataFrame([(i, t, "x", "x") for i, t in docs], DOCS),
                             spark.createDataFrame([(i, t, "x") for i, t in items], ITEMS), 7)
    assert sorted(map(tuple, found.collect())) == plain_search(docs, items, 7)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert search_documents(docs, items).collect() == []
    assert search_documents(spark.createDataFrame([(1, "ant", "", "")], DOCS), items).collect() == []
    assert search_documents(docs, spark.createDataFrame([(1, "ant", "")], ITEMS)).collect() == []


def test_equals_sql(spark, sf_dir):
    assert_same(documents_for_items(spark, sf_dir), sf_dir, RANKED_DOCUMENTS_SQL)
