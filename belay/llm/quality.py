"""Quality classifier: regularised quadratic discriminant over statistics of whole texts.

Both classes are normal densities over a few transformed statistics, each
with its own mean and covariance.  The covariances are shrunk towards the
pooled diagonal, which keeps them invertible with few labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from belay.llm.common import read_rows, stored, training_fold
from belay.llm.shingles import keep_texts, slices

THRESHOLD = 0.7
SHRINKAGE = 0.1
SMOOTHING = 10  # words added to a text's length, so that rates of very short texts stay near zero

SPACE, BREAK, LETTER, CAPITAL, DIGIT, STOP, PAUSE, SYMBOL = range(8)
_KINDS = np.full(256, SYMBOL, dtype=np.uint8)
for _kind, _bytes in ((SPACE, b" \t\x0b\x0c\r"), (BREAK, b"\n"), (DIGIT, b"0123456789"), (STOP, b".?!"), (PAUSE, b",;:'\"-()"),
                      (CAPITAL, bytes(range(65, 91))), (LETTER, bytes(range(97, 123)) + bytes(range(128, 256)))):
    _KINDS[list(_bytes)] = _kind

STATISTICS = ("words", "word_length", "capitals", "digits", "stops", "pauses", "symbols", "lone_symbols",
              "tail_symbols", "doubled_letters", "breaks", "repeated_words")
_PLACES = np.random.default_rng(3).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _repeated_words(joined: np.ndarray, starts: np.ndarray, opening: np.ndarray) -> np.ndarray:
    """How many words of each text equal the word before them."""
    first = np.flatnonzero(opening)
    if not len(first):
        return np.zeros(len(starts))
    word = np.cumsum(opening) - 1
    place = (np.arange(len(joined)) - first[word]) & 255
    letters = np.where(_KINDS[joined] <= BREAK, 0, joined).astype(np.uint64)
    names = np.add.reduceat(letters[first[0]:] * _PLACES[place[first[0]:]], first - first[0])
    owner = np.searchsorted(starts, first, "right") - 1
    again = (names[1:] == names[:-1]) & (owner[1:] == owner[:-1])
    return np.bincount(owner[1:][again], minlength=len(starts)).astype(float)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row per text with the logarithms of its ``STATISTICS``; an empty text has zeros only."""
    out = [np.empty((0, len(STATISTICS)))]
    for start, end in slices(texts, 1 << 20):
        part = pc.fill_null(texts.slice(start, end - start), "")
        sizes = pc.binary_length(part).to_numpy(zero_copy_only=False).astype(np.int64)
        # One space behind each text keeps its last word apart from the next text.
        joined = np.frombuffer((" ".join(part.to_pylist()) + " ").encode(), dtype=np.uint8)
        starts = np.concatenate(([0], np.cumsum(sizes + 1)[:-1]))
        kinds = _KINDS[joined]
        blank = kinds <= BREAK
        after = np.concatenate((blank[1:], [True]))
        before = np.concatenate(([True], blank[:-1]))
        same = np.concatenate(([False], joined[1:] == joined[:-1]))

        def count(flags: np.ndarray, starts: np.ndarray = starts) -> np.ndarray:
            return np.add.reduceat(flags, starts, dtype=np.int64).astype(float)

        symbol = kinds == SYMBOL
        words = count(~blank & after)
        rate = words + SMOOTHING
        counts = [count(kinds == k) for k in (CAPITAL, DIGIT, STOP, PAUSE)] + [
            count(symbol), count(symbol & before & after), count(symbol & after), count(same & ~blank), count(kinds == BREAK),
            _repeated_words(joined, starts, ~blank & before)]
        out.append(np.column_stack([np.log1p(words), np.log1p((sizes + 1 - count(blank)) / np.maximum(words, 1)),
                                    *(np.log1p(100 * c / rate) for c in counts)]))
    return np.concatenate(out)


@dataclass(frozen=True)
class Discriminant:
    """For classes 0 and 1: log prior, mean, inverse Cholesky factor and log determinant of the covariance."""

    priors: np.ndarray
    means: np.ndarray
    whiteners: np.ndarray
    determinants: np.ndarray
    taught: bool  # whether both classes had rows to learn from

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1."""
        density = []
        for c in (0, 1):
            distance = (((rows - self.means[c]) @ self.whiteners[c].T) ** 2).sum(axis=1)
            density.append(self.priors[c] - 0.5 * (distance + self.determinants[c]))
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit_discriminant(counts: np.ndarray, sums: np.ndarray, products: np.ndarray,
                     shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit from each class's number of rows, sum of rows and sum of their outer products.

    A class without rows takes the moments of the other, so that only the
    priors (with one row added to each class) tell them apart.
    """
    n = np.maximum(counts, 1)[:, None]
    means = sums / n
    spread = products / n[:, :, None] - means[:, :, None] * means[:, None, :]
    for c in (0, 1):
        if not counts[c]:
            means[c], spread[c] = means[1 - c], spread[1 - c]
    pooled = np.diag(np.einsum("c,cii->i", (counts + 1) / (counts + 1).sum(), spread) + 1e-3)
    shrunk = (1 - shrinkage) * spread + shrinkage * pooled
    factors = np.linalg.cholesky(shrunk)
    return Discriminant(np.log((counts + 1) / (counts.sum() + 2)), means, np.linalg.inv(factors),
                        2 * np.log(np.einsum("cii->ci", factors)).sum(axis=1), bool(counts.all()))


def measure_texts(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id and the statistics of its whole text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_statistics(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(list(rows), pa.list_(pa.float64()))],
                                             names=["doc_id", "statistics"])

    return stored(docs.select("doc_id", "text").mapInArrow(measure, "doc_id bigint, statistics array<double>"),
                  "statistics")


def train(measured: DataFrame, labels: DataFrame, folds: int, held_out: int) -> Discriminant:
    """Fit on all labelled rows outside the held-out fold; only sums over them reach the driver."""
    learned = labels.where(F.col("quality").isin(0, 1) & training_fold(F.col("doc_id"), folds, held_out)) \
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
    size = len(STATISTICS)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums, products = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
        for batch in batches:
            rows = _rows(batch["statistics"])
            kind = batch["quality"].to_numpy(zero_copy_only=False)
            for c in (0, 1):
                own = rows[kind == c]
                counts[c] += len(own)
                sums[c] += own.sum(axis=0)
                products[c] += own.T @ own
        flat = np.concatenate([counts, sums.ravel(), products.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], names=["place", "value"])

    moments = measured.join(learned, "doc_id").select("statistics", "quality").mapInArrow(add_up, "place bigint, value double")
    flat = np.zeros(2 + 2 * size + 2 * size * size)
    for place, value in moments.groupBy("place").agg(F.sum("value")).collect():
        flat[place] = value
    return fit_discriminant(flat[:2], flat[2:2 + 2 * size].reshape(2, size), flat[2 + 2 * size:].reshape(2, size, size))


def _rows(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2,
                   threshold: float = THRESHOLD) -> DataFrame:
    """Score the quality of every text.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``quality`` (0 or 1); other columns are ignored.  Returns doc_id,
    held_out, score (0 to 1) and predicted (1 from ``threshold`` on).  Null
    texts count as empty; null labels and ids teach nothing; a repeated label
    counts each time.
    """
    measured = measure_texts(docs)
    model = train(measured, labels, folds, held_out)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(_rows(batch["statistics"])))],
                                             names=["doc_id", "score"])

    held = F.coalesce(~training_fold(F.col("doc_id"), folds, held_out), F.lit(False))
    return measured.mapInArrow(judge, "doc_id bigint, score double").select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def of_good_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that a model learned from ``labels`` scores at ``threshold`` or higher.

    All rows stay if ``labels`` teach nothing about one of the classes.
    """
    model = train(measure_texts(docs), labels, folds=4, held_out=2)
    if not model.taught:
        return docs
    return keep_texts(docs, lambda texts: model.score(text_statistics(texts)) >= threshold)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality of every document."""
    return quality_scores(read_rows(spark, base, "documents"), read_rows(spark, base, "labels"))
