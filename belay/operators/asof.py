"""Backward as-of join on calendar days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nearest_earlier_match(left: DataFrame, right: DataFrame, left_day: str, right_day: str,
                          keys: Sequence[str], max_days: int, take: Sequence[str],
                          id_col: str) -> DataFrame:
    """For each left row, the right row on the nearest day 0..max_days earlier.

    ``right`` must hold at most one row per (keys, right_day) -- aggregate it
    first.  Each left row is expanded into ``max_days + 1`` probe days and
    equi-joined on (keys, day), so the join is a plain hash join whose
    fan-out is bounded by ``max_days``; the nearest offset wins.  Left rows
    without a match keep nulls in ``take``.
    """
    keys = list(keys)
    probes = left.select(id_col, *keys, left_day,
                         F.explode(F.sequence(F.lit(0), F.lit(max_days))).alias("_offset"))
    probes = probes.withColumn("_day", F.date_sub(F.col(left_day), F.col("_offset")))
    r = right.select(*keys, F.col(right_day).alias("_day"), *take)
    cand = probes.join(r, keys + ["_day"])
    best = cand.groupBy(id_col).agg(
        F.min(F.struct(F.col("_offset"), *[F.col(t) for t in take])).alias("_b"))
    best = best.select(id_col, F.col("_b._offset").alias("days_back"),
                       *[F.col("_b")[t].alias(t) for t in take])
    return left.join(best, id_col, "left")
