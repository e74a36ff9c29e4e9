"""Vector searches against brute force on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from belay.llm import vectors
from belay.llm.inner_product import highest_inner_products
from belay.llm.neighbours import Hashing, nearest_neighbours, probing_sequence

SCHEMA = "vec_id bigint, embedding array<float>, block string, length string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "b", "l") for i, v in rows], SCHEMA)


def made_up(n: int = 600, size: int = 16) -> list[tuple]:
    """Random vectors, many copies of one, and rows that take no part."""
    draw = np.random.default_rng(4)
    rows = [(i, [float(np.float32(x)) for x in draw.standard_normal(size)]) for i in range(n)]
    rows += [(n + i, rows[0][1]) for i in range(50)]
    odd = [None, [], [None] * size, [float("nan")] * size, [float("inf")] * size, [0.0] * size]
    return rows + [(n + 100 + i, v) for i, v in enumerate(odd)] + [rows[3], (None, rows[3][1])]


def by_query(df) -> dict[int, list[tuple]]:
    out: dict[int, list[tuple]] = {}
    for r in df.orderBy("query_id", "rank").collect():
        assert r["rank"] == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


def test_neighbours_are_mostly_found_and_exactly_ranked(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 200)
    rows = made_up()
    data = table(spark, rows)
    got = by_query(nearest_neighbours(data, data.where("vec_id % 20 = 0"), k=10))
    known = {i: np.array(v, dtype=float) for i, v in rows[:650]}
    assert sorted(got) == [i for i in sorted(known) if i % 20 == 0]
    found = 0
    for q, near in got.items():
        distance = {i: float(np.sqrt(((v - known[q]) ** 2).sum())) for i, v in known.items() if i != q}
        assert len(near) == 10 and near == sorted(near, key=lambda x: (x[1], x[0]))
        assert all(abs(distance[i] - s) < 1e-12 for i, s in near)
        found += len({i for i, _ in near} & set(sorted(distance, key=lambda i: (distance[i], i))[:10]))
    assert found >= 0.9 * 10 * len(got)


def test_few_candidates_are_all_returned(spark):
    data = table(spark, [(1, [1.0, 0.0]), (2, [0.0, 9.0]), (3, [5.0, 5.0]), (4, [1.0])])
    tight = Hashing(tables=1, functions=2, width=0.01, probes=1)
    assert {q: [i for i, _ in near] for q, near in by_query(nearest_neighbours(data, data, 10, tight)).items()} == {
        1: [3, 2], 2: [3, 1], 3: [2, 1] if np.hypot(5, 4) < np.hypot(4, 5) else [1, 2]}


def test_probes_start_at_home_and_never_cross_both_borders_of_a_function():
    sequence = probing_sequence(4, 40)
    assert not sequence[0].any() and sequence[1].tolist() == [1, 0, 0, 0, 0, 0, 0, 0]
    assert len({tuple(r) for r in sequence.tolist()}) == 40
    assert all(r[j] + r[7 - j] < 2 for r in sequence for j in range(4))


def test_inner_products_are_exact(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 300)
    monkeypatch.setattr(vectors, "BLOCK_QUERIES", 16)
    rows = made_up()
    data = table(spark, rows)
    got = by_query(highest_inner_products(data, data.where("vec_id % 20 = 0"), k=10))
    known = {i: np.floor(1024 * np.array(v, dtype=float)).astype(int) for i, v in [*rows[:650], rows[655]]}
    assert sorted(got) == [i for i in sorted(known) if i % 20 == 0]
    for q, best in got.items():
        scores = sorted((-int(v @ known[q]), i) for i, v in known.items() if i != q)[:10]
        assert best == [(i, -s) for s, i in scores]


@pytest.mark.parametrize("size", [3e5, 1e6, 1e9, 1e30])
def test_inner_products_of_large_vectors_are_exact(spark, size):
    draw = np.random.default_rng(6)
    rows = [(i, [float(np.float32(x)) for x in size * draw.standard_normal(4)]) for i in range(300)]
    rows += [(300 + i, rows[i][1]) for i in range(5)]
    data = table(spark, rows)
    known = {i: [int(np.floor(1024 * x)) for x in v] for i, v in rows}
    for q, best in by_query(highest_inner_products(data, data.where("vec_id % 20 = 0"), k=10)).items():
        scores = [(max(-2**63, min(2**63 - 1, sum(a * b for a, b in zip(v, known[q], strict=True)))), i) for i, v in known.items() if i != q]
        assert best == [(i, s) for s, i in sorted(scores, key=lambda x: (-x[0], x[1]))[:10]]


def test_empty_tables(spark):
    none = table(spark, [])
    assert nearest_neighbours(none, none).collect() == []
    assert highest_inner_products(none, none).collect() == []
