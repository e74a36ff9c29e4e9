"""Sharding and mixing of documents made up for the test."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from belay.llm.mixing import mix, mixing_plan, water_fill
from belay.llm.sharding import shard_documents

DOCS = "doc_id bigint, text string, source string, size string, shard string, rest string"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, s, "x", "x", "x") for i, t, s in rows], DOCS)


def test_one_more_shard_only_takes_rows_into_itself(spark):
    rows = [(i, "é" * (i % 7) if i % 11 else None, "s") for i in range(3000)] + [(None, "x", "s")] * 3 + [(5, "é" * 5, "s")]
    few = shard_documents(docs(spark, rows), 9).collect()
    more = {r.doc_id: r.shard for r in shard_documents(docs(spark, rows), 10).collect()}
    slots = defaultdict(list)
    for r in few:
        assert r.grown_shard == more[r.doc_id] and r.grown_shard in (r.shard, 9)
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(9)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 1.4 * min(map(len, slots.values()))
    assert 200 < sum(s == 9 for s in more.values()) < 400
    texts = dict((i, t or "") for i, t, _ in rows)
    for r in few:
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32, r.law) == (len(data) + 16, zlib.crc32(data), "key")


def test_water_fill_reshares_what_small_sources_cannot_take():
    assert water_fill([100, 100, 100], [1, 1, 2], 200, 2) == [50, 50, 100]
    assert water_fill([10, 100, 100], [5, 2, 1], 240, 2) == [20, 220 * 2 / 3, 220 / 3]
    assert water_fill([10, 100], [5, 2], 1000, 2) == [20, 200]
    assert water_fill([0, 10], [5, 2], 15, 2) == [0, 15]
    assert water_fill([], [], 0, 2) == []


def test_mix_comes_near_its_targets(spark):
    sources = ["a", "b", "c", "Z", "é", None]
    rows = [(i, " ".join(["w"] * (1 + i * 7 % 40)), sources[i % 6] if i % 3 else "a") for i in range(4000)]
    rows += [(9000, None, "b"), (9001, "", "only empty"), (None, "one two", "c")]
    plan = mixing_plan(docs(spark, rows).drop("size")).collect()
    assert len(plan) == len(rows)
    taken, target, size = Counter(), {}, {}
    for r in plan:
        taken[r.source] += r.repeats * r.size
        target[r.source], size[r.source] = r.target, r.source_size
        assert 0 <= r.repeats <= 2
    order = sorted((s for s in target if s is not None)) + [None]
    want = water_fill([size[s] for s in order], [(5, 2, 1)[i % 3] for i in range(len(order))], 1.5 * sum(size.values()), 2)
    for source, share in zip(order, want, strict=True):
        assert abs(target[source] - share) < 1e-6
        assert abs(taken[source] - share) <= 1 + 0.001 * share


def test_short_documents_fill_the_gap_before_a_long_one(spark):
    """Many short documents lie behind the long one that no longer fits."""
    rows = [(i, "w " * 20000, "a") for i in range(40)] + [(i, "w " * (1 + i % 9), "a") for i in range(100, 8100)]
    rows += [(i, "w", "b") for i in range(10000, 10100)]
    plan = [r for r in mixing_plan(docs(spark, rows).drop("size"), share=0.51).collect() if r.source == "a"]
    assert 0 <= plan[0].target - sum(r.repeats * r.size for r in plan) < 1


def test_mix_repeats_whole_rows_and_reruns_agree(spark):
    rows = [(i, "w " * (i % 9), "s" if i % 2 else None) for i in range(300)]
    data = docs(spark, rows).drop("size")
    one, two = (sorted(map(str, mix(data).collect())) for _ in range(2))
    assert one == two and set(one) <= set(map(str, data.collect()))
    assert mix(data).columns == data.columns


def test_mix_keeps_columns_whatever_their_names(spark):
    rows = [(i, "a b c", "s", f"size{i}", f"target{i}", i) for i in range(20)]
    data = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string, target string, repeats int")
    taken = mix(data, share=1, epochs=1)
    assert taken.columns == data.columns
    assert sorted(map(tuple, taken.collect())) == rows


def test_empty_tables(spark):
    none = docs(spark, [])
    assert shard_documents(none).collect() == []
    assert mix(none.drop("size")).collect() == []
