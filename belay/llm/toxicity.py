"""Toxic documents and passages by a linear-chain conditional random field.

The field tags every word of a text as toxic or not.  It learns from
labelled words, which are derived from labelled documents: a word of a toxic
document counts as toxic when its family (words with the same beginning)
appears in far more contexts of toxic texts than of clean ones.
Forward-backward marginals give each word's chance of being toxic; they add
up to a document's score and name the passages that cause it.
"""

from __future__ import annotations

import pickle
import re
import string
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from belay.llm.common import read_rows, stored, training_fold
from belay.llm.shingles import keep_texts, slices

CHAIN = 64  # words in a run; the runs of a text pass their evidence on to each other
BEGINNINGS = range(3, 10)  # lengths of word beginnings that are features
SAMPLE = 2500  # texts of each class that the model is fitted on at most
SAMPLE_BYTES = 10 << 20  # of each class; the text that reaches it is the last one fitted on
UNTAUGHT = 0.1  # highest score where labelled texts of one class are missing
EVIDENCE = 1.5  # least log odds, two standard errors below the estimate, of a toxic word family
MARKS = string.punctuation + "«»„“”‘’…–—¿¡"


def features(word: str) -> list[str]:
    """A lower-case word's beginnings, shortest first, and the word itself marked by a final space."""
    word = word.strip(MARKS)
    return [word[:n] for n in BEGINNINGS if n < len(word)] + [word + " "] if word else []


def words_of(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Codes of all words in order, the distinct lower-case words they stand for, words per text."""
    parts = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    flat = parts.flatten()
    owner = pc.list_parent_indices(parts).to_numpy(zero_copy_only=False)
    filled = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    encoded = flat.dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)[filled]
    return codes, encoded.dictionary.to_pylist(), np.bincount(owner[filled], minlength=len(texts))


@dataclass
class Chains:
    """Where each word lies in a table of runs of at most ``CHAIN`` words, none across two texts."""

    row: np.ndarray
    column: np.ndarray
    turn: np.ndarray  # of each run: how many runs of the same text lie before it

    @property
    def rows(self) -> int:
        return len(self.turn)

    @classmethod
    def of(cls, counts: np.ndarray) -> Chains:
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        runs = -(-counts // CHAIN)
        first = np.cumsum(runs) - runs
        return cls(np.repeat(first, counts) + place // CHAIN, place % CHAIN, np.arange(runs.sum()) - np.repeat(first, runs))

    def following(self) -> list[np.ndarray]:
        """The second runs of all texts, then the third ones, and so on."""
        order = np.argsort(self.turn, kind="stable")
        return np.split(order, np.cumsum(np.bincount(self.turn))[:-1])[1:] if self.rows else []


def borders(odds: np.ndarray, real: np.ndarray, chains: Chains, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each run learns from the runs of its text before and behind it, as odds of toxic for the words next to it."""
    enter, leave, stay = steps
    # A run maps the weights of the tags before it to those of its last word: two weights for each of the two tags.
    toxic, clean = np.zeros((2, chains.rows)), np.zeros((2, chains.rows))
    toxic[0] = clean[1] = 1
    for t in range(CHAIN):
        a, b = odds[t] * (toxic * stay + clean * enter), toxic * leave + clean
        most = np.maximum(a, b).max(axis=0)
        toxic, clean = np.where(real[t], a / most, toxic), np.where(real[t], b / most, clean)
    before, behind = np.zeros(chains.rows), np.ones(chains.rows)
    following = chains.following()
    for at in following:
        x, i = before[at - 1], at - 1
        before[at] = (toxic[0, i] * x + toxic[1, i]) / (clean[0, i] * x + clean[1, i])
    for at in reversed(following):
        x = behind[at]
        behind[at - 1] = (toxic[0, at] * x + clean[0, at]) / (toxic[1, at] * x + clean[1, at])
    return before, behind


def marginals(scores: np.ndarray, chains: Chains, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's chance of being toxic, and the expected number of steps between tags.

    ``scores`` are the words' log weights for toxic over clean, ``steps`` the
    log weights of the tag pairs clean-toxic, toxic-clean and toxic-toxic
    over clean-clean.
    """
    enter, leave, stay = np.exp(steps)
    odds = np.ones((CHAIN, chains.rows))
    odds[chains.column, chains.row] = np.exp(np.clip(scores, -30, 30))
    real = np.zeros((CHAIN, chains.rows), dtype=bool)
    real[chains.column, chains.row] = True
    before, behind = borders(odds, real, chains, np.exp(steps))
    ahead, back = np.empty_like(odds), np.ones_like(odds)
    ahead[0] = odds[0] * (before * stay + enter) / (before * leave + 1)
    for t in range(1, CHAIN):
        ahead[t] = odds[t] * (ahead[t - 1] * stay + enter) / (ahead[t - 1] * leave + 1)
    back[-1] = behind
    pairs = np.zeros(3)
    for t in range(CHAIN - 2, -1, -1):
        later = odds[t + 1] * back[t + 1]
        back[t] = np.where(real[t + 1], (stay * later + leave) / (enter * later + 1), 1.0)
        step = np.array([enter * later, ahead[t] * leave, ahead[t] * stay * later])
        pairs += (step / (1 + step.sum(axis=0)) * real[t + 1]).sum(axis=1)
    at = np.flatnonzero(chains.turn)
    later, last = odds[0, at] * back[0, at], ahead[-1, at - 1]
    step = np.array([enter * later, last * leave, last * stay * later])
    pairs += (step / (1 + step.sum(axis=0))).sum(axis=1)
    both = ahead[chains.column, chains.row] * back[chains.column, chains.row]
    return both / (1 + both), pairs


@dataclass(frozen=True)
class ToxicityModel:
    """Feature weights and tag steps of the field, and how marginals make a document's score."""

    weights: dict[str, float]
    bias: float
    steps: np.ndarray
    document: np.ndarray

    def word_score(self, word: str) -> float:
        """The word's log weight.  Where one beginning is unknown, so are all longer ones."""
        word, total = word.strip(MARKS), self.bias
        for n in BEGINNINGS:
            weight = self.weights.get(word[:n]) if n < len(word) else None
            if weight is None:
                break
            total += weight
        return total + self.weights.get(word + " ", 0.0)

    def word_scores(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.word_score, words), float, len(words))

    def tag(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each word's chance of being toxic, and the number of words of each text."""
        codes, words, counts = words_of(texts)
        return marginals(self.word_scores(words)[codes], Chains.of(counts), self.steps)[0], counts

    def score(self, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The probability that each document is toxic."""
        return 1 / (1 + np.exp(-np.clip(summary(chances, counts) @ self.document, -500, 500)))


def summary(chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per document: 1, the log of the expected number of toxic words, and the same per word."""
    total = np.bincount(np.repeat(np.arange(len(counts)), counts), chances, minlength=len(counts))
    return np.column_stack([np.ones(len(counts)), np.log(total + 0.01), np.log(total / (counts + 20) + 1e-4)])


def labelled_words(codes: np.ndarray, counts: np.ndarray, toxic: np.ndarray, word: np.ndarray,
                   feature: np.ndarray, sizes: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Which words of the texts are toxic, and which features occur in toxic texts often enough to learn.

    ``word`` and ``feature`` pair distinct words with their features;
    ``sizes`` are the numbers of both.  Evidence counts distinct preceding
    words, so copies of one text are no more evidence than the text.
    """
    bad = np.repeat(toxic == 1, counts)
    before = np.concatenate(([0], codes))[:-1]
    seen = []
    for side in (bad, ~bad):
        contexts = np.unique(before[side].astype(np.int64) * sizes[0] + codes[side]) % sizes[0]
        seen.append(np.bincount(feature, np.bincount(contexts, minlength=sizes[0])[word], minlength=sizes[1]))
    a, b = seen[0] + 0.5, seen[1] + 0.5
    odds = np.log(a / max(bad.sum(), 1)) - np.log(b / max((~bad).sum(), 1)) - 2 * np.sqrt(1 / a + 1 / b)
    best = np.full(sizes[0], -np.inf)
    np.maximum.at(best, word, odds[feature])
    return bad & (best[codes] >= EVIDENCE), seen[0] >= 4


def fit_document_score(rows: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a small penalty."""
    w = np.zeros(rows.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        slope = rows.T @ (weight * (toxic - p)) - 0.1 * w
        curve = (rows * (weight * p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(len(w))
        w = w + np.linalg.solve(curve, slope)
    return w


def fit_toxicity(texts: pa.Array, toxic: np.ndarray, share: float, turns: int = 40) -> ToxicityModel:
    """Fit on labelled texts; ``share`` is that of toxic documents among all labelled ones.

    Without texts of both classes nothing tells them apart: every text gets
    the same score, ``share`` or ``UNTAUGHT`` if that is less, and no word is toxic.
    """
    if not 0 < toxic.sum() < len(toxic):
        same = min(share, UNTAUGHT)
        return ToxicityModel({}, -4.0, np.zeros(3), np.array([np.log(same / (1 - same)), 0.0, 0.0]))
    codes, words, counts = words_of(texts)
    # Only what occurs in toxic texts can be evidence, so other features are never kept.
    names: dict[str, int] = {}
    for i in np.unique(codes[np.repeat(toxic == 1, counts)]).tolist():
        for f in features(words[i]):
            names.setdefault(f, len(names))
    own, flat = array("i"), array("i")
    for w in words:
        found = [names[f] for f in features(w) if f in names]
        own.append(len(found))
        flat.extend(found)
    word, feature = np.repeat(np.arange(len(words)), np.array(own, dtype=np.int64)), np.array(flat, dtype=np.int64)
    tags, known = labelled_words(codes, counts, toxic, word, feature, (max(len(words), 1), len(names)))
    word, feature = word[known[feature]], feature[known[feature]]
    chains = Chains.of(counts)

    # Adaptive gradient steps on the penalised conditional likelihood.
    weights, bias, steps = np.zeros(len(names)), -4.0, np.array([0.0, 0.0, 0.0])
    real_steps = np.zeros(3)
    inner = np.flatnonzero((chains.column > 0) | (chains.turn[chains.row] > 0))
    for i, (x, y) in enumerate(((0, 1), (1, 0), (1, 1))):
        real_steps[i] = ((tags[inner - 1] == x) & (tags[inner] == y)).sum()
    squares, bias_squares, step_squares = np.full(len(names), 1e-8), 1e-8, np.full(3, 1e-8)
    for _ in range(turns if len(codes) else 0):
        scores = bias + np.bincount(word, weights[feature], minlength=len(words))
        chance, expected = marginals(scores[codes], chains, steps)
        missing = np.bincount(codes, tags - chance, minlength=len(words))
        slope = np.bincount(feature, missing[word], minlength=len(names)) - 0.1 * weights
        squares += slope ** 2
        weights += 0.5 * slope / np.sqrt(squares)
        slope = missing.sum()
        bias_squares += slope ** 2
        bias += 0.5 * slope / np.sqrt(bias_squares)
        slope = real_steps - expected - 0.1 * steps
        step_squares += slope ** 2
        steps = steps + 0.2 * slope / np.sqrt(step_squares)
    learned = {f: float(weights[i]) for f, i in names.items() if known[i]}
    model = ToxicityModel(learned, float(bias), steps, np.zeros(3))
    chance, counts = model.tag(texts)
    sampled = max(toxic.mean(), 1e-9) if len(toxic) else 0.5
    weight = np.where(toxic == 1, share / sampled, (1 - share) / max(1 - sampled, 1e-9))
    return ToxicityModel(learned, float(bias), steps, fit_document_score(summary(chance, counts), toxic, weight))


def train(docs: DataFrame, labels: DataFrame, folds: int, held_out: int, sample: int = SAMPLE,
          sample_bytes: int = SAMPLE_BYTES) -> ToxicityModel:
    """Fit on distinct labelled texts of any length, picked by their hash.

    Of each class these are at most ``sample``, and no more once they have
    ``sample_bytes`` together.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & training_fold(F.col("doc_id"), folds, held_out)) \
        .select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic")).distinct()
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    texts = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("name"), F.octet_length("text").alias("bytes"))
    pool = stored(texts.join(known, texts["doc_id"] == known["labelled"]).groupBy("toxic", "name")
                  .agg(F.max("bytes").alias("bytes")), "labelled_texts")
    picked = []
    for c in (0, 1):
        total = 0
        for r in pool.where(F.col("toxic") == c).orderBy("name").limit(sample).collect():
            if total < sample_bytes:
                picked.append((r["name"], c))
            total += r["bytes"]
    both = docs.sparkSession.createDataFrame(picked, "name bigint, toxic int")
    rows = docs.join(F.broadcast(both), F.xxhash64(docs["text"]) == both["name"]).select("text", "toxic").dropDuplicates()
    share = (sizes.get(1, 0) + 1) / (sum(sizes.values()) + 2)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("text", pa.string()), ("toxic", pa.int32())])
        parts = [schema.empty_table(), *(pa.Table.from_batches([batch]).cast(schema) for batch in batches)]
        texts = pa.concat_tables(parts).sort_by([("toxic", "ascending"), ("text", "ascending")])
        model = fit_toxicity(texts["text"].combine_chunks(), texts["toxic"].to_numpy().astype(np.int64), share)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)])], names=["model"])

    # The sample is fitted in one task, whose memory its bounds limit; the driver sees the weights only.
    fitted = rows.repartition(1).mapInArrow(fit, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else fit_toxicity(pa.array([], pa.string()), np.empty(0, np.int64), share)


def offending_spans(text: str, chances: np.ndarray) -> list[dict]:
    """Character offsets of runs of words that are rather toxic than not."""
    spans: list[dict] = []
    last = False
    for word, chance in zip(re.finditer(r"[^\x20\x09-\x0D]+", text), chances, strict=False):
        if chance >= 0.5:
            if last:
                spans[-1]["end"] = word.end()
            else:
                spans.append({"start": word.start(), "end": word.end()})
        last = chance >= 0.5
    return spans


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row of ``docs``: doc_id, score (0 to 1) and spans, the character offsets of toxic passages.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Every
    whole text is read; null texts count as empty.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch["text"]):
                part = batch.slice(start, end - start)
                chances, counts = shipped.value.tag(part["text"])
                ends = np.cumsum(counts)
                spans: list[list[dict]] = [[] for _ in range(len(part))]
                for i in np.unique(np.searchsorted(ends, np.flatnonzero(chances >= 0.5), "right")):
                    spans[i] = offending_spans(part["text"][i].as_py(), chances[ends[i] - counts[i]:ends[i]])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), pa.array(shipped.value.score(chances, counts)),
                     pa.array(spans, spans_type)], names=["doc_id", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        judge, "doc_id bigint, score double, spans array<struct<start: int, end: int>>")


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Learn from ``labels`` and score all of ``docs``.

    ``labels`` needs ``doc_id`` and ``toxic`` (0 or 1).  Returns doc_id,
    held_out, score, predicted (1 from 0.5 on) and spans.  Rows without a
    label or an id teach nothing.
    """
    model = train(docs, labels, folds, held_out)
    held = F.coalesce(~training_fold(F.col("doc_id"), folds, held_out), F.lit(False))
    return score_toxicity(docs, model).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a model learned from ``labels`` does not find toxic."""
    shipped = docs.sparkSession.sparkContext.broadcast(train(docs, labels, folds=5, held_out=0))
    return keep_texts(docs, lambda texts: shipped.value.score(*shipped.value.tag(texts)) < 0.5)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document, with the passages that cause it."""
    return toxicity_scores(read_rows(spark, base, "documents"), read_rows(spark, base, "labels"))
