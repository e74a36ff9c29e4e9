"""Approximate nearest neighbours by multi-probe p-stable hashing.

Gaussian (2-stable) projections cut space into buckets of a given width.  A
query looks not only into its own bucket of every hash table but also into
those next to it, the likeliest first: a bucket is the likelier to hold a
near vector, the closer the query lies to the border that it shares with it.
The candidates of all tables are merged and ranked by their exact distance.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from belay.llm.common import read_rows
from belay.llm.vectors import search_blocks


@dataclass(frozen=True)
class Hashing:
    """The hash tables of an index.

    ``width`` is that of a bucket, as a share of the root mean square norm
    of the vectors.  More tables or probes find more of the true neighbours
    and rank more candidates.
    """

    tables: int = 12
    functions: int = 6
    width: float = 1.4
    probes: int = 120


@cache
def probing_sequence(functions: int, probes: int) -> np.ndarray:
    """Which borders to cross, probe by probe, in the order of expected success.

    Columns stand for the ``2 * functions`` borders around a query, nearest
    first.  A probe that crosses borders of expected squared distances e is
    the less likely to succeed the larger the sum of e.  Two borders of one
    function (columns j and 2 * functions - 1 - j) are never crossed together.
    """
    m = functions
    near = [j * (j + 1) / (4 * (m + 1) * (m + 2)) for j in range(1, m + 1)]
    far = [1 - (2 * m + 1 - j) / (m + 1) + (2 * m + 1 - j) * (2 * m + 2 - j) / (4 * (m + 1) * (m + 2))
           for j in range(m + 1, 2 * m + 1)]
    cost = near + far
    rows = [np.zeros(2 * m, dtype=np.int64)]
    heap = [(cost[0], (0,))]
    while heap and len(rows) < probes:
        total, crossed = heapq.heappop(heap)
        if all(2 * m - 1 - j not in crossed for j in crossed):
            row = np.zeros(2 * m, dtype=np.int64)
            row[list(crossed)] = 1
            rows.append(row)
        last = crossed[-1]
        if last + 1 < 2 * m:
            heapq.heappush(heap, (total - cost[last] + cost[last + 1], (*crossed[:-1], last + 1)))
            heapq.heappush(heap, (total + cost[last + 1], (*crossed, last + 1)))
    return np.array(rows)


def nearest_in_block(rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                     k: int, hashing: Hashing) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest rows found for each query: positions of queries, ids and distances.

    A query whose buckets hold fewer than ``k`` other rows is compared with
    the whole block.
    """
    draw = np.random.default_rng(11)
    count = hashing.tables * hashing.functions
    directions = draw.standard_normal((rows.shape[1], count))
    shifts = draw.random(count)
    names = draw.integers(-2**62, 2**62, (hashing.tables, hashing.functions)) | 1
    width = hashing.width * np.sqrt((rows ** 2).sum(axis=1).mean())

    shape = (-1, hashing.tables, hashing.functions)
    keys = (np.floor(rows @ directions / width + shifts).astype(np.int64).reshape(shape) * names).sum(axis=2)
    order = np.argsort(keys, axis=0, kind="stable")
    keys = np.take_along_axis(keys, order, axis=0)

    at = queries @ directions / width + shifts
    down = (at - np.floor(at)).reshape(shape)
    own = (np.floor(at).astype(np.int64).reshape(shape) * names).sum(axis=2)
    borders = np.argsort(np.concatenate([down, 1 - down], axis=2), axis=2)
    moves = np.take_along_axis(np.broadcast_to(np.concatenate([-names, names], axis=1),
                                               (len(queries), hashing.tables, 2 * hashing.functions)), borders, axis=2)
    probes = own[:, :, None] + moves @ probing_sequence(hashing.functions, hashing.probes).T

    out = []
    found = np.empty(len(rows), dtype=bool)
    for q in range(len(queries)):
        found[:] = False
        for t in range(hashing.tables):
            first = np.searchsorted(keys[:, t], probes[q, t], "left")
            sizes = np.searchsorted(keys[:, t], probes[q, t], "right") - first
            filled = sizes > 0
            first, sizes = first[filled], sizes[filled]
            steps = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
            found[order[steps, t]] = True
        found &= ids != query_ids[q]
        near = np.flatnonzero(found)
        if len(near) < k:
            near = np.flatnonzero(ids != query_ids[q])
        distance = np.sqrt(((rows[near] - queries[q]) ** 2).sum(axis=1))
        if len(near) > k:
            top = distance <= np.partition(distance, k - 1)[k - 1]
            near, distance = near[top], distance[top]
        best = np.lexsort((ids[near], distance))[:k]
        out.append((np.full(len(best), q), ids[near[best]], distance[best]))
    q, near, distance = zip(*out, strict=True)
    return np.concatenate(q), np.concatenate(near), np.concatenate(distance)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10,
                       hashing: Hashing | None = None) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries`` by Euclidean distance.

    Both need ``vec_id`` and ``embedding``; other columns are ignored.
    Returns query_id, rank (from 1), vec_id and score, the exact distance in
    double precision; ties go to the smaller vec_id.  A query is never its
    own neighbour and gets all candidates if they are fewer than ``k``.

    Vectors that are null, zero or hold null or non-finite components, and
    rows without a vec_id, take no part; a query meets only vectors of its
    own length.  Rows that repeat a vec_id count once.
    """
    hashing = hashing or Hashing()

    def search(rows, ids, asked, query_ids):
        some = (rows != 0).any(axis=1)
        wanted = np.flatnonzero((asked != 0).any(axis=1))
        if not some.any() or not len(wanted):
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        q, near, distance = nearest_in_block(rows[some], ids[some], asked[wanted], query_ids[wanted], k, hashing)
        return wanted[q], near, distance

    return search_blocks(vectors, queries, search, k, score="double", largest=False)


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest other embeddings of every embedding whose id is divisible by 100."""
    vectors = read_rows(spark, base, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)
