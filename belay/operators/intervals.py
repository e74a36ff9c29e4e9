"""Interval work: active counts per day by a sweep, interval anti-joins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Union of overlapping or adjacent day intervals per key (gaps and islands).

    The window is per key over that key's own intervals, a handful of rows,
    so it never holds a large group.
    """
    w = Window.partitionBy(key).orderBy(start, end)
    prev_end = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    fresh = prev_end.isNull() | (F.col(start) > F.date_add(prev_end, 1))
    marked = df.withColumn("_new", fresh.cast("int"))
    marked = marked.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy(key, "_island").agg(F.min(start).alias(start), F.max(end).alias(end)) \
        .drop("_island")


def active_counts_by_day(df: DataFrame, first: dt.date, last: dt.date,
                         merge_per_key: bool = False) -> DataFrame:
    """How many keys are active on each day of [first, last], zero-filled.

    ``df`` has ``key, start_date, end_date``; an interval covers start_date
    through end_date inclusive, a null end runs through ``last``.  Each
    interval contributes +1 on its first day and -1 after its last one; the
    per-day sums are a tiny aggregate that a running sum over the bounded
    calendar turns into counts.  With ``merge_per_key`` a key's overlapping
    intervals are merged first, so a key counts once per day (distinct).
    """
    s = F.greatest(F.col("start_date"), F.lit(first))
    e = F.least(F.coalesce(F.col("end_date"), F.lit(last)), F.lit(last))
    clipped = df.select("key", s.alias("s"), e.alias("e")).where(F.col("s") <= F.col("e"))
    if merge_per_key:
        clipped = merge_intervals(clipped, "key", "s", "e")
    deltas = clipped.select(F.col("s").alias("day"), F.lit(1).alias("d")).unionByName(
        clipped.select(F.date_add("e", 1).alias("day"), F.lit(-1).alias("d")))
    per_day = deltas.groupBy("day").agg(F.sum("d").alias("d"))
    spark = df.sparkSession
    cal = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    joined = F.broadcast(cal).join(per_day, "day", "left").fillna(0, subset=["d"])
    running = F.sum("d").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return joined.select("day", running.cast("bigint").alias("active"))
