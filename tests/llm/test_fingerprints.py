"""Fingerprints of texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from belay.llm.fingerprints import fingerprint, likeness, likenesses, phrase_names, text_fingerprints

ODD = ["", " ", "a", "ab", "aaa", "a" * 70_000, "ab" * 3000, "Ж", "漢字かな", "\U0001F600 smile", "\x00\n"]


def prose(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choices("aeinorstlk", k=draw.randrange(2, 9))) for _ in range(words))


def test_equal_texts_alone_have_equal_fingerprints():
    draw = random.Random(1)
    texts = [*ODD, *(prose(draw, n) for n in range(1, 200, 7))]
    found = text_fingerprints(texts)
    assert len(set(found)) == len(set(texts))
    assert found == [f for t in texts for f in text_fingerprints([t])], "neighbours in a batch make no difference"
    assert {len(f) for f in found} == {528}


@pytest.mark.parametrize("offset", [0, 1, 2, 3, 17, 500])
def test_shared_passage_has_the_same_phrases_at_any_offset(offset):
    draw = random.Random(offset)
    passage = prose(draw, 300)
    one, other = prose(draw, 200)[:offset] + passage, passage + prose(draw, 50)
    _, names, owners = phrase_names([passage, one, other])
    inside, a, b = (set(names[owners == i].tolist()) for i in range(3))
    assert len(inside & a) > 0.9 * len(inside)
    assert len(inside & b) > 0.9 * len(inside)


def test_likeness_follows_shared_phrases():
    draw = random.Random(3)
    texts = [prose(draw, 400) for _ in range(40)]
    halves = [a[: len(a) // 2] + b[: len(b) // 2] for a, b in zip(texts, texts[1:] + texts[:1], strict=True)]
    one, half = text_fingerprints(texts), text_fingerprints(halves)
    found = likenesses(one, half)
    exact = []
    for a, b in zip(texts, halves, strict=True):
        _, names, owners = phrase_names([a, b])
        x, y = (set(names[owners == i].tolist()) for i in (0, 1))
        exact.append(len(x & y) / len(x | y))
    assert np.abs(found - exact).max() < 0.2
    assert abs(np.mean(found) - np.mean(exact)) < 0.02
    assert likenesses(one, one[1:] + one[:1]).max() < 0.1
    assert (likenesses(one, one) == 1).all()


def test_columns(spark):
    rows = [(1, "some text", "x"), (2, None, "x"), (3, "", None), (4, "some text", "x"), (4, "some text", "x")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    df = df.withColumn("fingerprint", fingerprint(F.col("text")))
    known = {r["doc_id"]: r["fingerprint"] for r in df.collect()}
    assert known[1] == known[4] != known[2] == known[3]
    first = F.when(F.col("doc_id") != 3, F.lit(known[1]))
    near = df.select("doc_id", likeness(first, F.col("fingerprint")).alias("near")).distinct().collect()
    assert {r["doc_id"]: r["near"] for r in near} == {1: 1.0, 2: 0.0, 3: None, 4: 1.0}
    assert df.where("false").select(fingerprint(F.col("text"))).collect() == []
