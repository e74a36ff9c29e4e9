"""Searching a table of vectors for a set of queries, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
BLOCK_QUERIES = 4096

# (rows, ids, queries, query ids) -> positions of queries, ids and scores of what was found for them
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector of finite components only; the vector in double precision."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"),
        F.size("embedding").alias("length"))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The vectors and ids of a table, each id once: with its least vector."""
    ids = table["vec_id"].to_numpy()
    matrix = table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*matrix.T[::-1], ids))
        ids, matrix = ids[order], matrix[order]
        first = np.concatenate(([True], ids[1:] != ids[:-1]))
        ids, matrix = ids[first], matrix[first]
    return matrix, ids


def search_blocks(vectors: DataFrame, queries: DataFrame, search: Search, k: int, score: str,
                  largest: bool) -> DataFrame:
    """Run ``search`` for each block of queries on each block of vectors and keep the ``k`` best per query.

    Rows are dealt to blocks of bounded size by a hash of their id, so
    neither many equal vectors nor many queries meet in one task, and a task
    returns at most ``k`` rows per query.
    """
    vectors, queries = usable(vectors), usable(queries)
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    groups = max(1, -(-queries.count() // BLOCK_QUERIES))
    keys = ["length", "block", "group"]

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    rows = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")) \
        .withColumn("group", every(groups))
    asked = queries.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")) \
        .withColumn("block", every(blocks))
    kind = {"double": pa.float64(), "bigint": pa.int64()}[score]

    def both(row_table: pa.Table, query_table: pa.Table) -> pa.Table:
        found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        names = np.empty(0, np.int64)
        if len(row_table) and len(query_table):
            matrix, ids = _matrix(row_table)
            asked, names = _matrix(query_table)
            found = search(matrix, ids, asked, names)
        return pa.table({"query_id": pa.array(names[found[0]], pa.int64()), "vec_id": pa.array(found[1], pa.int64()),
                         "score": pa.array(found[2], kind)})

    found = asked.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(
        lambda query_table, row_table: both(row_table, query_table), f"query_id bigint, vec_id bigint, score {score}")
    order = F.col("score").desc() if largest else F.col("score")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
