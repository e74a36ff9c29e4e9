"""Exact top-k search by inner product with two cover trees.

Queries and data are both held in trees whose nodes cover their points
within a radius.  A pair of nodes is skipped when even its most favourable
points could not beat the worst k-th score of the queries in the group.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from belay.llm.common import read_rows
from belay.llm.vectors import search_blocks

LEAF = 128  # points of a node that is not divided further
CHILDREN = 16  # centres that a node's points are divided among at most
SCALE = 1024


@dataclass
class Node:
    """Points (positions) within ``radius`` of ``centre``."""

    points: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, points: np.ndarray | None = None, centre: np.ndarray | None = None) -> Node:
    """Build a tree top-down.

    The next centre is always the point farthest from those chosen, until
    all lie within half the parent's radius; each point joins its nearest
    centre.  The radius of a node is measured, not assumed.
    """
    points = np.arange(len(vectors)) if points is None else points
    own = vectors[points]
    centre = own.mean(axis=0) if centre is None else centre
    distance = np.sqrt(((own - centre) ** 2).sum(axis=1))
    node = Node(points, centre, float(distance.max()))
    if len(points) <= LEAF or node.radius == 0:
        return node
    nearest, owner, centres = np.full(len(points), np.inf), np.zeros(len(points), dtype=np.int64), []
    farthest = int(distance.argmax())
    while len(centres) < CHILDREN and nearest.max() > node.radius / 2:
        apart = np.sqrt(((own - own[farthest]) ** 2).sum(axis=1))
        closer = apart < nearest
        nearest[closer], owner[closer] = apart[closer], len(centres)
        centres.append(own[farthest])
        farthest = int(nearest.argmax())
    for i, c in enumerate(centres):
        node.children.append(cover_tree(vectors, points[owner == i], c))
    return node


def bounds(group: Node, nodes: list[Node]) -> np.ndarray:
    """The highest inner product that any point of ``group`` can have with any of each node."""
    centres = np.array([n.centre for n in nodes])
    radii = np.array([n.radius for n in nodes])
    most = (centres @ group.centre + np.linalg.norm(group.centre) * radii
            + np.linalg.norm(centres, axis=1) * group.radius + group.radius * radii)
    return most + 1e-9 * (np.abs(most) + 1)  # never below the true bound through rounding


def whole_numbers(vectors: np.ndarray, largest: float) -> np.ndarray:
    """Vectors of whole numbers in the fastest type that holds inner products up to ``largest`` exactly."""
    if largest < 2**53:
        return vectors
    if largest < 2**62:
        return vectors.astype(np.int64)
    return np.array([[int(x) for x in v] for v in vectors], dtype=object)


class TopK:
    """The best ``k`` scores and ids so far of every query; ties go to the smaller id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.rows, self.ids = queries, query_ids, rows, ids
        self.none = -(2**63 - 1) if queries.dtype == np.int64 else -np.inf  # below every score
        self.scores = np.full((len(queries), k), self.none, dtype=queries.dtype)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def worst(self, group: Node) -> float:
        return self.scores[group.points, -1].min()

    def offer(self, group: Node, node: Node) -> None:
        """Score all points of ``node`` for all queries of ``group``."""
        q, ids = group.points, self.ids[node.points]
        scores = self.queries[q] @ self.rows[node.points].T
        if scores.dtype == object:
            scores = np.clip(scores, -2**63, 2**63 - 1)
        scores[self.query_ids[q][:, None] == ids] = self.none
        better = (scores >= self.scores[q, -1:]).any(axis=1)
        q, scores = q[better], scores[better]
        scores = np.concatenate([self.scores[q], scores], axis=1)
        names = np.concatenate([self.found[q], np.broadcast_to(ids, (len(q), len(ids)))], axis=1)
        best = np.lexsort((names, -scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[q] = np.take_along_axis(scores, best, axis=1)
        self.found[q] = np.take_along_axis(names, best, axis=1)


def descend(group: Node, nodes: list[Node], top: TopK) -> None:
    """Search ``nodes`` for the queries of ``group``, dividing both sides and dropping hopeless pairs."""
    nodes = [c for n in nodes for c in (n.children or [n])]
    most = bounds(group, nodes)
    order = [i for i in np.argsort(-most) if most[i] >= top.worst(group)]
    if group.children:
        for child in group.children:
            descend(child, [nodes[i] for i in order], top)
        return
    if any(nodes[i].children for i in order):
        descend(group, [nodes[i] for i in order], top)
        return
    for i in order:
        if most[i] < top.worst(group):
            break
        top.offer(group, nodes[i])


def highest_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = SCALE) -> DataFrame:
    """The ``k`` vectors of highest inner product with each query, exactly.

    Both tables need ``vec_id`` and ``embedding``; other columns are ignored.
    Each component x counts as the integer floor(scale * x).  Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id.  A query is never its own result and gets all candidates if they
    are fewer than ``k``.

    Vectors that are null or hold null or non-finite components, and rows
    without a vec_id, take no part; a query meets only vectors of its own
    length.  Rows that repeat a vec_id count once.  Vectors of any size are
    scored exactly; a score beyond the range of a bigint counts as its limit.
    """

    def search(rows, ids, asked, query_ids):
        rows, asked = np.floor(scale * rows), np.floor(scale * asked)
        largest = np.linalg.norm(rows, axis=1).max() * np.linalg.norm(asked, axis=1).max()
        top = TopK(whole_numbers(asked, largest), query_ids, whole_numbers(rows, largest), ids, k)
        descend(cover_tree(asked), [cover_tree(rows)], top)
        q, place = np.nonzero(top.scores != top.none)
        return q, top.found[q, place], top.scores[q, place].astype(np.int64)

    return search_blocks(vectors, queries, search, k, score="bigint", largest=True)


def best_matching_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The ten embeddings of highest inner product with every embedding whose id is divisible by 100."""
    vectors = read_rows(spark, base, "embeddings")
    return highest_inner_products(vectors, vectors.where("vec_id % 100 = 0"), k=10)
