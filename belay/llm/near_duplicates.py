"""Near-duplicate documents by b-bit minimum hashing.

Each document's set of word shingles is reduced to minimum hashes.  Bands of
minima name candidates; of every minimum only the low bits are kept, packed
into a short signature whose equal bits, corrected for chance collisions,
estimate the similarity of two candidates.  What passes is confirmed on the
full shingle sets, so a reported link is always true.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from belay.llm.common import connected_components, read_rows, stored
from belay.llm.shingles import minima, mix, shingle_sets, slices

ROWS = 6  # minima in a band
MISS = 1e-6  # chance that no band of a pair exactly at the threshold agrees
BITS = 2  # low bits kept of every minimum
CHUNK = 1024  # distinct texts that one task compares with each other


def bands_for(similarity: float) -> int:
    """Bands needed so that a pair at ``similarity`` is missed with chance ``MISS`` at most."""
    return math.ceil(math.log(MISS) / math.log1p(-(similarity ** ROWS)))


def pack(low: np.ndarray) -> np.ndarray:
    """Pack rows of ``BITS``-bit values into 64-bit words."""
    per = 64 // BITS
    padded = np.zeros((len(low), -(-low.shape[1] // per) * per), dtype=np.uint64)
    padded[:, : low.shape[1]] = low
    shifts = np.arange(per, dtype=np.uint64) * np.uint64(BITS)
    return (padded.reshape(len(low), -1, per) << shifts).sum(axis=2, dtype=np.uint64)


def estimate(one: np.ndarray, others: np.ndarray, hashes: int) -> np.ndarray:
    """Similarity of one packed signature to others, corrected for low bits that agree by chance."""
    differ = others ^ one
    low = np.uint64(sum(1 << i for i in range(0, 64, BITS)))
    some = differ.copy()
    for i in range(1, BITS):
        some |= differ >> np.uint64(i)
    equal = 1 - np.bitwise_count(some & low).sum(axis=1) / hashes
    return (equal - 2.0 ** -BITS) / (1 - 2.0 ** -BITS)


def signatures(docs: DataFrame, width: int, similarity: float) -> DataFrame:
    """Per row: doc_id, n_shingles, set_hi and set_lo (a 128-bit name of the set), bands, bits."""
    bands = bands_for(similarity)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch["text"]):
                part = batch.slice(start, end - start)
                sets = shingle_sets(part["text"], width)
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                full = np.flatnonzero(sizes)
                names = np.zeros((2, len(sets)), dtype=np.uint64)
                keys: list[bytes | None] = [None] * len(sets)
                bits: list[bytes | None] = [None] * len(sets)
                if len(full):
                    kept = [sets[i] for i in full]
                    least = minima(kept, bands * ROWS)
                    at = np.arange(1, ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                    key = (mix(least.reshape(len(full), bands, ROWS) + at)).sum(axis=2, dtype=np.uint64)
                    key = mix(key + np.arange(bands, dtype=np.uint64)).view(np.int64)
                    packed = pack(least & np.uint64((1 << BITS) - 1))
                    for row, i in enumerate(full):
                        keys[i], bits[i] = key[row].tolist(), packed[row].tobytes()
                        names[0, i] = kept[row].sum(dtype=np.uint64)
                        names[1, i] = mix(kept[row]).sum(dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), pa.array(sizes), pa.array(names[0].view(np.int64)),
                     pa.array(names[1].view(np.int64)), pa.array(keys, pa.list_(pa.int64())),
                     pa.array(bits, pa.binary())],
                    names=["doc_id", "n_shingles", "set_hi", "set_lo", "bands", "bits"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id bigint, n_shingles bigint, set_hi bigint, set_lo bigint, bands array<bigint>, bits binary")


class Forest:
    """Disjoint sets over positions."""

    def __init__(self, n: int):
        self.up = np.arange(n)

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = self.up[self.up[i]]
            i = self.up[i]
        return int(i)

    def roots(self) -> np.ndarray:
        """The root of every position."""
        while True:
            higher = self.up[self.up]
            if np.array_equal(higher, self.up):
                return self.up
            self.up = higher


def confirmed_links(ids: np.ndarray, sets: list[np.ndarray], bits: np.ndarray, side: np.ndarray,
                    hashes: int, wanted: Fraction) -> list[tuple[int, int]]:
    """True links that connect everything linked among these texts, as a forest.

    ``side`` is 0 for all texts of one chunk; of two chunks it tells them
    apart, and only pairs across them are compared.  A pair is confirmed on
    the full sets unless it is connected already or its estimate lies five
    standard deviations below ``wanted``.
    """
    chance = float(wanted) + (1 - float(wanted)) * 2.0 ** -BITS
    floor = float(wanted) - 5 * math.sqrt(chance * (1 - chance) / hashes) / (1 - 2.0 ** -BITS)
    sizes = np.array([len(s) for s in sets])
    forest, links = Forest(len(ids)), []
    two = side.any() and not side.all()
    for i in range(len(ids)):
        near = np.flatnonzero(estimate(bits[i], bits[i + 1:], hashes) >= floor) + i + 1
        if two:
            near = near[side[near] != side[i]]
        if len(near):
            near = near[forest.roots()[near] != forest.root(i)]
        if not len(near):
            continue
        joined = np.concatenate([sets[j] for j in near])
        found = np.searchsorted(sets[i], joined)
        found[found == sizes[i]] = 0
        common = np.add.reduceat((sets[i][found] == joined).astype(np.int64), np.cumsum([0, *sizes[near][:-1]]))
        true = common * wanted.denominator >= (sizes[i] + sizes[near] - common) * wanted.numerator
        for j in near[true]:
            a, b = forest.root(i), forest.root(int(j))
            if a != b:
                forest.up[max(a, b)] = min(a, b)
                links.append((int(ids[i]), int(ids[j])))
    return links


def near_duplicates(docs: DataFrame, width: int = 5, similarity: str = "0.8") -> DataFrame:
    """Group documents whose ``width``-word shingle sets overlap by ``similarity`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per row of ``docs``: doc_id, n_shingles (size of its
    set), component_id (the least doc_id reachable over links, itself
    included) and kept (doc_id = component_id).

    A text of fewer words is one shingle.  Null texts and texts without
    words have no shingles and are linked with nothing.  Rows without a
    doc_id are never kept; they get the component of their copies, or null.
    Rows that repeat a doc_id count as one document.

    Equal sets are merged first.  Documents that share a band of minima form
    a cluster; a task compares at most two chunks of ``CHUNK`` distinct texts
    of it, so a very large group is dealt over many tasks.
    """
    wanted = Fraction(similarity)
    hashes = bands_for(float(wanted)) * ROWS
    signed = stored(signatures(docs, width, float(wanted)), "signatures")
    classes = stored(signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_hi", "set_lo").agg(
        F.min("doc_id").alias("head"), F.first("bands").alias("bands"), F.first("bits").alias("bits")), "classes")

    banded = classes.select("head", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("head").alias("least"), F.max("head").alias("most")) \
        .where("least < most").select("band", "least")
    pairs = banded.join(shared, "band").where("head <> least")
    clusters = connected_components(pairs.select(F.col("head").alias("a"), F.col("least").alias("b")))

    sizes = clusters.groupBy("component").agg(F.count("*").alias("size"))
    chunks = F.ceil(F.col("size") / CHUNK).cast("int")
    members = clusters.join(sizes, "component").select(
        "node", "component", chunks.alias("chunks"), F.pmod(F.xxhash64("node"), chunks).cast("int").alias("chunk"))
    # Small clusters share groups of about CHUNK texts; a pair of chunks of a large one is a group of its own.
    shares = max(1, clusters.count() // CHUNK)
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    dealt = members.select("*", other.alias("other")).select(
        "node", "component", "chunk",
        F.when(F.col("chunks") == 1, F.pmod(F.xxhash64("component"), F.lit(shares)))
        .otherwise(F.xxhash64("component", F.least("chunk", "other"), F.greatest("chunk", "other"))).alias("task"))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("node"), "text").where("node is not null")
    packed = classes.select(F.col("head").alias("node"), "bits")
    work = texts.join(dealt.join(packed, "node"), "node")

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("component", "ascending"), ("node", "ascending")])
        texts = table["text"].combine_chunks()
        cluster = table["component"].to_numpy()
        ids, side = table["node"].to_numpy(), table["chunk"].to_numpy()
        bits = np.frombuffer(b"".join(table["bits"].to_pylist()), dtype=np.uint64).reshape(len(ids), -1)
        sets = [s for start, end in slices(texts) for s in shingle_sets(texts.slice(start, end - start), width)]
        links = []
        edges = np.flatnonzero(np.diff(cluster)) + 1
        for rows in np.split(np.arange(len(ids)), edges):
            rows = np.array([r for r in rows if len(sets[r])], dtype=np.int64)
            if len(rows) > 1:
                lower = (side[rows] != side[rows].min()).astype(np.int8)
                links += confirmed_links(ids[rows], [sets[r] for r in rows], bits[rows], lower, hashes, wanted)
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    links = work.groupBy("task").applyInArrow(compare, "a bigint, b bigint")
    linked = connected_components(links)
    heads = classes.select("set_hi", "set_lo", "head") \
        .join(linked, F.col("head") == linked["node"], "left") \
        .select("set_hi", "set_lo", F.coalesce("component", "head").alias("head"))
    own = F.when(F.col("n_shingles") > 0, F.col("head")).otherwise(F.col("doc_id"))
    return signed.join(heads, ["set_hi", "set_lo"], "left").select("doc_id", "n_shingles", own.alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: that of its least doc_id.

    Every different pair of doc_id and text is a document of its own, so
    unlike texts stay even if they share a doc_id or have none.
    """
    key = F.xxhash64("doc_id", "text")
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"), **options) \
        .select(F.col("doc_id").alias("_key"), "component_id").distinct()
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "_key")
    kept = docs.select("doc_id", key.alias("_key")).join(groups, "_key").groupBy("component_id") \
        .agg(F.min(first)["_key"].alias("_key")).select("_key")
    return docs.withColumn("_key", key).join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents at 85 % shared five-word shingles."""
    return near_duplicates(read_rows(spark, base, "documents"), width=5, similarity="0.85")
