"""Ranked full-text search of a whole corpus for a set of stated items.

All terms of the items form one Aho-Corasick automaton, in which every term
is guarded by a separator on either side.  It reads the documents once and
counts each term's occurrences straight from the text, so no index of the
documents is built.  Its outputs name the items that hold a term, and integer
scores rank the documents of each item.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from belay.llm.common import read_rows, stored

BEST = 50
BLOCK_TERMS = 100_000  # about as many terms of items are searched for at once
CELLS = 1 << 22  # scores of documents by items that a task holds at once

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Bytes of UTF-8 text: ASCII letters in lower case, digits and all other alphabets stay; the rest separates.
_KEPT = (string.digits + string.ascii_lowercase).encode() + bytes(range(128, 256))
_BYTES = bytes(b if b in _KEPT else b + 32 if chr(b) in string.ascii_uppercase else 32 for b in range(256))

# What search_documents returns for the items of `benchmark` over `documents`.
RANKED_DOCUMENTS_SQL = rf"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '{TERM}')) AS term
    FROM documents),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM counts GROUP BY doc_id),
totals AS (SELECT count(*) AS n_docs, sum(n)::BIGINT AS n_terms FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(n_docs) + 2)::DOUBLE / (2 * count(*) + 1)::DOUBLE))::BIGINT AS w
    FROM counts, totals GROUP BY term),
asked AS (
    SELECT DISTINCT item_id,
           unnest(regexp_extract_all(translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '{TERM}')) AS term
    FROM benchmark),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * n_docs) // n_terms))))::BIGINT AS score
    FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals
    GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= {BEST}
"""


def terms_of(text: Column) -> Column:
    """All terms of a text in order: runs of digits, letters and whatever is not ASCII, with A-Z lower-cased."""
    return F.regexp_extract_all(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), F.lit(TERM), F.lit(0))


def spaced(text: str) -> str:
    """The text with one space or more around every term and nothing else between them.

    Each character of the result stands for one byte, which keeps texts of any alphabet small.
    """
    return f" {text.encode().translate(_BYTES).decode('latin-1')} "


def automaton_of(terms: list[str]) -> ahocorasick.Automaton:
    """Finds whole terms only and names them by their place in ``terms``."""
    found = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for place, term in enumerate(terms):
        found.add_word(spaced(term), place)
    found.make_automaton()
    return found


def count_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """Per document with a term of any kind: doc_id, length (all its terms), and which of ``terms`` occur how often."""
    shipped = docs.sparkSession.sparkContext.broadcast(automaton_of(terms))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, name = shipped.value, itemgetter(1)
        for batch in batches:
            ids, lengths, places, times = [], [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                text = spaced(text.as_py())
                if length := len(text.split()):
                    found = Counter(map(name, automaton.iter(text))) if terms else {}
                    ids.append(doc_id)
                    lengths.append(length)
                    places.append(np.fromiter(found.keys(), np.int32, len(found)))
                    times.append(np.fromiter(found.values(), np.int64, len(found)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.array(places, pa.list_(pa.int32())),
                 pa.array(times, pa.list_(pa.int64()))], names=["doc_id", "length", "terms", "times"])

    return docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("bigint"), "text") \
        .mapInArrow(count, "doc_id bigint, length bigint, terms array<int>, times array<bigint>")


@dataclass
class Best:
    """The best ``k`` documents seen so far for each item."""

    k: int
    items: np.ndarray
    docs: np.ndarray
    scores: np.ndarray
    least: np.ndarray  # of each item: the score that a further document needs

    @classmethod
    def none(cls, items: int, k: int) -> Best:
        return cls(k, *(np.empty(0, np.int64) for _ in range(3)), np.ones(items, np.int64))

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Take in a table of scores, one row per document and one column per item."""
        row, item = np.nonzero(scores >= self.least)
        items, ids = np.concatenate([self.items, item]), np.concatenate([self.docs, docs[row]])
        values = np.concatenate([self.scores, scores[row, item]])
        order = np.lexsort((ids, -values, items))
        first = np.searchsorted(items[order], np.arange(len(self.least)))
        rank = np.arange(len(order)) - first[items[order]]
        order = order[rank < self.k]
        self.items, self.docs, self.scores = items[order], ids[order], values[order]
        full = rank[rank < self.k] == self.k - 1
        self.least[self.items[full]] = self.scores[full]


@dataclass(frozen=True)
class Scorer:
    """What the scores of a document need to know of the whole corpus and of the items."""

    n_docs: int
    n_terms: int
    weights: np.ndarray  # of each term
    items: list[np.ndarray]  # of each term: the items that hold it
    n_items: int

    def scores(self, lengths: list[int], rows: np.ndarray, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Documents by items; document ``rows[i]`` holds term ``terms[i]`` ``times[i]`` times."""
        norm = np.array([20 * (50 + 50 * n * self.n_docs // self.n_terms) for n in lengths], dtype=np.int64)
        gain = self.weights[terms] * (1_000_000_000 * times // (1000 * times + norm[rows]))
        out = np.zeros((len(lengths), self.n_items), dtype=np.int64)
        order = np.argsort(terms, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(terms[order])) + 1) if len(order) else []:
            out[np.ix_(rows[at], self.items[terms[at[0]]])] += gain[at, None]
        return out


def best_documents(counted: DataFrame, scorer: Scorer, k: int) -> DataFrame:
    """The best ``k`` documents of every task for each item: item (its place), doc_id, score."""
    shipped = counted.sparkSession.sparkContext.broadcast(scorer)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shipped.value
        best, step = Best.none(scorer.n_items, k), max(1, CELLS // max(scorer.n_items, 1))
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                sizes = np.diff(part["terms"].offsets.to_numpy())
                best.add(part["doc_id"].to_numpy(),
                         scorer.scores(part["length"].to_pylist(), np.repeat(np.arange(len(part)), sizes),
                                       part["terms"].flatten().to_numpy(), part["times"].flatten().to_numpy()))
        yield pa.RecordBatch.from_arrays([pa.array(best.items), pa.array(best.docs), pa.array(best.scores)],
                                         names=["item", "doc_id", "score"])

    return counted.mapInArrow(search, "item bigint, doc_id bigint, score bigint")


def _search_block(docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Search for items whose terms fit into one automaton."""
    held: dict[str, list[int]] = {}
    names: dict[int, int] = {}
    for item_id, term in asked.orderBy("item_id", "term").collect():
        held.setdefault(term, []).append(names.setdefault(item_id, len(names)))
    counted = stored(count_terms(docs, list(held)), "term_counts")
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(len(held), dtype=np.int64)
    for place, holding in counted.select(F.explode("terms").alias("place")).groupBy("place").count().collect():
        weights[place] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
    scorer = Scorer(n_docs, n_terms, weights, [np.array(items) for items in held.values()], len(names))
    places = docs.sparkSession.createDataFrame([(v, n) for n, v in names.items()], "item bigint, item_id bigint")
    return best_documents(counted, scorer, k).join(F.broadcast(places), "item").select("item_id", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` best documents for each item: item_id, rank (from 1), doc_id, score.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored.  A document scores for every term
    it shares with an item, more for rare terms and for terms that make up
    more of it.  Equal scores go by doc_id.  Documents that share no term are
    not listed, and neither are items without terms.

    Rows without an id take no part, null and empty texts have no terms.
    Rows that share an item_id are one item with the terms of all; rows that
    share a doc_id are ranked each for itself.  Items are searched for in
    blocks of about ``BLOCK_TERMS`` terms, each in one pass over the documents.
    """
    asked = stored(items.where("item_id is not null").select(
        F.col("item_id").cast("bigint"), F.explode(F.array_distinct(terms_of(F.col("text")))).alias("term")).distinct(), "item_terms")
    blocks = max(1, -(-asked.count() // BLOCK_TERMS))
    found = [_search_block(docs, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b), k) for b in range(blocks)]
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id"))
    return reduce(DataFrame.union, found).withColumn("rank", rank).where(F.col("rank") <= k) \
        .select("item_id", "rank", "doc_id", "score")


def documents_for_items(spark: SparkSession, base: str) -> DataFrame:
    """The best documents for every benchmark item, which shows where its text may have leaked into the corpus."""
    return search_documents(read_rows(spark, base, "documents"), read_rows(spark, base, "benchmark"))
