"""Readers, stored intermediates and distributed building blocks of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from belay.session import ensure_utc, ship_package, work_path
from belay.sources.tables import table_path


def read_rows(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A landed table under the schema its files declare."""
    ensure_utc(spark)
    ship_package(spark)
    return spark.read.parquet(table_path(base, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return the written table.

    This cuts the lineage, so a lost executor never costs the work before
    it, and gives the planner the true size of the table.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def training_fold(doc_id: Column, folds: int, held_out: int) -> Column:
    """True for rows that models may learn from: crc32 of the id's text mod ``folds`` is not ``held_out``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds != held_out


def running_total(df: DataFrame, group: str, order: list[Column], cell: Column,
                  value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of ``group`` before this one.

    Rows are ordered by ``cell`` (a small integer that spreads a group over
    many tasks), then by ``order``.  Only per-cell sums are brought
    together, so a group that holds a third of all rows never sits in one
    task.
    """
    df = df.withColumn("_cell", cell)
    sums = df.groupBy(group, "_cell").agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col(group).alias("_group"), F.col("_cell").alias("_at"),
                         F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(group, "_cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    joined = df.join(starts, df[group].eqNullSafe(starts["_group"]) & (df["_cell"] == starts["_at"]))
    return joined.withColumn(name, F.col("_start") + F.col("_inside")) \
        .drop("_cell", "_inside", "_group", "_at", "_start")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (``a``, ``b``: bigint) to the least node it reaches.

    Returns ``node, component``.  Each pass points every node to the
    neighbour of least random priority, follows three such pointers and
    contracts the graph along them, which leaves a constant fraction of the nodes, so the passes
    grow with the logarithm of the graph.  A hub with very many neighbours
    is reduced map-side.
    """
    spark = edges.sparkSession
    edges = stored(edges.where("a <> b").select(F.col("a").cast("bigint"), F.col("b").cast("bigint")).distinct(),
                   "edges")
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    roots = nodes.select("node", F.col("node").alias("root"))
    turn = 0
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))

        def rank(c: str) -> Column:
            return F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("p"), F.col(c).alias("id"))

        least = both.groupBy("a").agg(F.min(rank("b")).alias("n"))
        step = stored(least.select(F.col("a").alias("old"),
                                   F.least(F.col("n"), rank("a"))["id"].alias("new")), "steps")
        ahead = step.select(F.col("old").alias("new"), F.col("new").alias("next"))
        pointer = stored(step.join(ahead, "new").select("old", F.col("next").alias("new")).join(ahead, "new")
                         .select("old", F.col("next").alias("new")), "pointers")
        roots = roots.join(pointer, roots["root"] == pointer["old"], "left") \
            .select("node", F.coalesce("new", "root").alias("root"))
        left = edges.join(pointer, edges["a"] == pointer["old"]).select(F.col("new").alias("a"), "b")
        edges = stored(left.join(pointer, left["b"] == pointer["old"]).select("a", F.col("new").alias("b"))
                       .where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                       .distinct(), "edges")
        turn += 1
    least = roots.groupBy("root").agg(F.min("node").alias("component"))
    out = roots.join(least, "root").select("node", "component")
    return stored(out, "components") if turn else spark.createDataFrame([], "node bigint, component bigint")
