"""Near duplicates against a brute-force version on rows made up for the test."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np

from belay.llm import near_duplicates as nd
from belay.llm.common import connected_components

SCHEMA = "doc_id bigint, text string, head string, task int, bands string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None) -> frozenset:
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def brute_force(rows: list[tuple], percent: int) -> dict[int, int]:
    sets = {i: shingles(text) for i, text in rows}
    up = {i: i for i in sets}

    def root(i: int) -> int:
        return i if up[i] == i else root(up[i])

    for i, j in combinations(sorted(sets), 2):
        a, b = sets[i], sets[j]
        if a and b and 100 * len(a & b) >= percent * len(a | b):
            low, high = sorted((root(i), root(j)))
            up[high] = low
    return {i: root(i) for i in sets}


def made_up_texts() -> list[tuple]:
    """Groups of edited copies around the threshold, exact copies in other case, and odd texts."""
    draw = random.Random(5)
    rows, n = [], 0
    for _ in range(12):
        base = [f"w{draw.randrange(500)}" for _ in range(draw.choice([6, 40, 150]))]
        for _ in range(12):
            copy = list(base)
            for _ in range(draw.randrange(0, 4)):
                copy[draw.randrange(len(copy))] = f"x{draw.randrange(10**6)}"
            rows.append((n, " ".join(copy).upper() if n % 3 == 0 else "\n".join(copy)))
            n += 1
    odd = [None, "", " \t\n", "one", "ONE ", "one two three", "one two three four", "Ä b c d e", "ä b c d e", "x " * 30000]
    return rows + [(n + i, text) for i, text in enumerate(odd)]


def test_groups_equal_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "h", 1, "b") for i, t in rows], SCHEMA)
    for similarity, percent in (("0.8", 80), ("0.85", 85)):
        got = {r.doc_id: r for r in nd.near_duplicates(docs, similarity=similarity).collect()}
        want = brute_force(rows, percent)
        assert {i: r.component_id for i, r in got.items()} == want
        assert {i: r.n_shingles for i, r in got.items()} == {i: len(shingles(t)) for i, t in rows}
        assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_large_groups_are_compared_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(nd, "CHUNK", 5)
    rows = made_up_texts()
    got = nd.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == brute_force(rows, 80)


def test_repeated_rows_and_missing_ids(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(7, text), (7, text), (None, text), (None, "other words here"), (3, text), (9, None)],
                                 "doc_id bigint, text string")
    got = sorted((r.doc_id is None, r.doc_id or 0, r.component_id or 0, r.kept) for r in nd.near_duplicates(docs).collect())
    assert got == [(False, 3, 3, True), (False, 7, 3, False), (False, 7, 3, False), (False, 9, 9, True),
                   (True, 0, 0, False), (True, 0, 3, False)]
    left = nd.without_near_duplicates(docs.union(docs)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in left) == [
        (0, "other words here"), (3, text), (9, "")]


def test_unlike_texts_stay_and_copies_go_whatever_their_ids(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    rows = [(1, one), (1, two), (2, one + " more"), (None, two + " more"), (None, three), (None, three + " more"), (3, None)]
    left = nd.without_near_duplicates(spark.createDataFrame([(i, t, "", 0, "") for i, t in rows], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, (r.text or "-")[0]) for r in left) == [(0, "c"), (1, "a"), (1, "b"), (3, "-")]


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_estimate_is_corrected_for_chance():
    draw = np.random.default_rng(1)
    hashes = 2048
    one = draw.integers(0, 4, (1, hashes), dtype=np.uint64)
    other = np.where(draw.random((1, hashes)) < 0.7, one, draw.integers(0, 4, (1, hashes), dtype=np.uint64))
    assert abs(nd.estimate(nd.pack(one)[0], nd.pack(other), hashes)[0] - 0.7) < 0.05


def test_components_of_a_long_path_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(100, 300)] + [(5000, i) for i in range(1000, 1400)] + [(8, 8)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {i: 100 for i in range(100, 301)} | {i: 1000 for i in [*range(1000, 1400), 5000]}
