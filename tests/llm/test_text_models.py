"""Toxicity, quality and piece encoding on texts made up for the test."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from belay.llm import toxicity
from belay.llm.pieces import Vocabulary, decode_ids, encode_texts, piece_model
from belay.llm.quality import STATISTICS, of_good_quality, quality_scores, text_statistics
from belay.llm.toxicity import Chains, marginals, toxicity_scores, without_toxic

DOCS = "doc_id bigint, text string, score string, statistics string"
LABELS = "doc_id bigint, toxic int, quality int, text string"
COMMON = [a + b for a in ("ba", "do", "ki", "lu", "me", "so") for b in ("n", "rt", "s", "lm", "ta", "ve", "nder")]


def made_up(n: int = 600) -> tuple[list[tuple], list[tuple]]:
    """Plain prose; every fifth text has invented slurs, every seventh is junk."""
    draw = random.Random(2)
    texts, labels = [], []
    for i in range(n):
        words = [draw.choice(COMMON) for _ in range(draw.randrange(20, 120))]
        toxic, poor = i % 5 == 0, i % 7 == 0
        if toxic:
            for _ in range(4):
                words.insert(draw.randrange(len(words)), "grolf" + draw.choice(["", "en", "ish", "s,"]))
        if poor:
            words = [w + "###" for w in words]
        texts.append((i, " ".join(words)))
        labels.append((i, int(toxic), int(not poor)))
    return texts, labels


def frames(spark, texts, labels):
    return (spark.createDataFrame([(i, t, "x", "x") for i, t in texts], DOCS),
            spark.createDataFrame([(*row, "x") for row in labels], LABELS))


ODD = [(None, "plain words only"), (2000, None), (2001, ""), (2002, " \n"), (2003, "grolf " * 5000), (2003, "grolf " * 5000)]


@pytest.mark.parametrize("run", [64, 7, 3, 2])
def test_marginals_equal_all_taggings(monkeypatch, run):
    monkeypatch.setattr(toxicity, "CHAIN", run)
    draw = np.random.default_rng(0)
    scores, steps = draw.normal(size=7), np.array([-0.7, 0.3, 0.9])
    total, toxic, pairs = 0.0, np.zeros(7), np.zeros(3)
    for tags in itertools.product((0, 1), repeat=7):
        kinds = [{(0, 1): 0, (1, 0): 1, (1, 1): 2}.get(p) for p in itertools.pairwise(tags)]
        weight = np.exp(scores @ tags + sum(steps[k] for k in kinds if k is not None) + steps[0] * tags[0])
        total += weight
        toxic += weight * np.array(tags)
        for k in kinds:
            if k is not None:
                pairs[k] += weight
    got, steps_taken = marginals(scores, Chains.of(np.array([7])), steps)
    assert np.allclose(got, toxic / total) and np.allclose(steps_taken, pairs / total)


def test_marginals_do_not_depend_on_runs_or_neighbours(monkeypatch):
    draw = np.random.default_rng(1)
    counts, steps = np.array([150, 0, 64, 1, 700, 65]), np.array([-3.0, -1.0, 1.5])
    scores = draw.normal(-1, 4, size=counts.sum())
    chances, pairs = marginals(scores, Chains.of(counts), steps)
    monkeypatch.setattr(toxicity, "CHAIN", 1000)
    whole, whole_pairs = marginals(scores, Chains.of(counts), steps)
    assert np.allclose(chances, whole) and np.allclose(pairs, whole_pairs)


def test_toxic_texts_and_passages_are_found(spark):
    texts, labels = made_up()
    docs, known = frames(spark, texts + ODD, [*labels, (None, 1, 1), (3, None, None)])
    rows = toxicity_scores(docs, known).collect()
    assert len(rows) == len(texts) + len(ODD)
    truth, content = {i: t for i, t, _ in labels}, dict(texts)
    held = [r for r in rows if r.held_out and r.doc_id in truth]
    assert len(held) > 50 and np.mean([r.predicted == truth[r.doc_id] for r in held]) > 0.97
    spans = [content[r.doc_id][s.start:s.end] for r in held for s in r.spans]
    assert spans and np.mean(["grolf" in s for s in spans]) > 0.95
    odd = {r.doc_id: r.predicted for r in rows if r.doc_id not in truth}
    assert odd == {None: 0, 2000: 0, 2001: 0, 2002: 0, 2003: 1}
    left = {r.doc_id for r in without_toxic(docs, known).collect()}
    assert 2003 not in left and {None, 2000, 2001} < left


def test_long_toxic_texts_teach_too(spark):
    """All toxic texts, with slurs invented for the test, are as long as books."""
    texts, labels = made_up(200)
    toxic = {i for i, t, _ in labels if t}
    texts = [(i, " ".join([t] * (1 + 40000 // len(t))) if i in toxic else t) for i, t in texts]
    docs, known = frames(spark, texts, labels)
    assert {r.doc_id for r in without_toxic(docs, known).collect()} == {i for i, _ in texts} - toxic


def test_without_labels_of_both_classes_no_text_is_toxic(spark):
    texts, labels = made_up(50)
    for some in ([], [(i + 1000, t, q) for i, t, q in labels], [r for r in labels if r[1]], [r for r in labels if not r[1]]):
        docs, known = frames(spark, texts, some)
        assert without_toxic(docs, known).count() == len(texts)
        assert not any(r.predicted or r.spans for r in toxicity_scores(docs, known).collect())


def test_poor_texts_are_found(spark):
    texts, labels = made_up()
    docs, known = frames(spark, texts + ODD, [*labels, (None, 1, 1), (3, None, None)])
    rows = quality_scores(docs, known).collect()
    assert len(rows) == len(texts) + len(ODD) and all(0 <= r.score <= 1 for r in rows)
    truth = {i: q for i, _, q in labels}
    assert all(r.predicted == truth[r.doc_id] for r in rows if r.held_out and r.doc_id in truth)
    left = of_good_quality(docs, known)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} >= {i for i, q in truth.items() if q}


def test_without_labels_of_both_classes_all_texts_are_good(spark):
    texts, labels = made_up(50)
    for some in ([], [(i + 1000, t, q) for i, t, q in labels], [r for r in labels if not r[2]]):
        assert of_good_quality(*frames(spark, texts, some)).count() == len(texts)


def test_statistics_do_not_depend_on_neighbours():
    texts = ["One two two.\nThree!", "", None, "### a###", "two", "two"]
    together = text_statistics(pa.array(texts))
    alone = np.concatenate([text_statistics(pa.array([t], pa.string())) for t in texts])
    assert together.shape == (6, len(STATISTICS)) and np.allclose(together, alone)
    assert not together[1].any() and not together[2].any()


def test_models_without_rows_or_labels(spark):
    docs, labels = frames(spark, [], [])
    assert toxicity_scores(docs, labels).collect() == quality_scores(docs, labels).collect() == []
    some, _ = frames(spark, [(1, "a b c")], [])
    assert len(toxicity_scores(some, labels).collect()) == len(quality_scores(some, labels).collect()) == 1


TEXTS = ["Hello world", "", " ", "  two  spaces ", "tab\tand\nline\r\n", "naïve 日本語 \U0001f600", "<s> <0x0A> </s>",
         "x" * 3000, " " * 50 + "end", "aaaaabaaaab" * 40, "antidisestablishmentarianism antidisestablishment"]


def test_ids_equal_those_of_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    assert [x.tolist() for x in Vocabulary.read(piece_model()).encode(TEXTS)] == library.encode(TEXTS)


def test_words_are_searched_once_whatever_follows_them(monkeypatch):
    vocabulary = Vocabulary.read(piece_model())
    searched = []
    segment = vocabulary.segment
    monkeypatch.setattr(vocabulary, "segment", lambda words: searched.extend(words) or segment(words))
    monkeypatch.setattr("belay.llm.pieces.MEMORY", 4)
    # Half of the words of each text are in the one before.
    for text in ("one two, three", "two three. four!", "three, four five?"):
        vocabulary.encode([text])
    words = [w for w in searched if len(w) > 1]
    assert sorted(words) == ["▁five", "▁four", "▁one", "▁three", "▁two"]


def test_what_is_remembered_does_not_grow_with_the_texts(monkeypatch):
    for limit, most in (("MEMORY", 300), ("NEW", 200), ("STEPS", 2000)):
        monkeypatch.setattr(f"belay.llm.pieces.{limit}", most, raising=False)
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    vocabulary, draw = Vocabulary.read(piece_model()), random.Random(4)

    def entries() -> int:
        tables = [x for x in vars(vocabulary).values() if isinstance(x, dict)]
        return sum(len(y) if isinstance(y, dict) else 1 for x in tables for y in x.values())

    before = entries()
    for _ in range(40):  # made-up words, most of which never come again
        text = " ".join(draw.choice(COMMON) + draw.choice(COMMON) + draw.choice(["", draw.choice(COMMON)]) for _ in range(150))
        assert vocabulary.encode([text])[0].tolist() == library.encode(text)
        assert entries() - before <= 300 + 200 + 2000


def test_unigram_ids_equal_those_of_the_library(tmp_path):
    """A unigram model made of the same pieces, with scores that fall with their number."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(piece_model(), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1
    for i, piece in enumerate(model.pieces):
        if piece.type == 1:
            piece.score = -float(np.log(i + 7.5)) - 1e-5 * (i % 97)
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_file=str(path))
    texts = [t for t in TEXTS if set(t) != {"x"}]
    mine = Vocabulary.read(str(path), merges=False).encode(texts)
    score = {i: library.get_score(i) for i in range(library.vocab_size())}
    for text, ids in zip(texts, mine, strict=True):
        want = library.encode(text)
        assert library.decode(ids.tolist()) == library.decode(want)
        assert sum(score[i] for i in ids.tolist()) == pytest.approx(sum(score[i] for i in want), abs=1e-3)


def test_round_trip(spark):
    vocabulary = Vocabulary.read(piece_model())
    docs = spark.createDataFrame([(i, t, "x", "x") for i, t in enumerate([*TEXTS, None])], DOCS)
    got = {r.doc_id: r for r in decode_ids(encode_texts(docs, vocabulary), vocabulary).collect()}
    assert [got[i].text for i in range(len(got))] == [*TEXTS, None]
    assert got[len(TEXTS)].ids is None and got[1].ids == []
