"""Spread items over categories in proportion to category weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_WIDE = "decimal(38,2)"


def spread_by_share(items: DataFrame, id_col: str, day_col: str, shares: DataFrame,
                    category_col: str, weight_col: str, buckets: int = 64) -> DataFrame:
    """Give item i of n the first category, alphabetically, whose cumulative share exceeds i / n.

    Items are numbered in order of (day, hash bucket of the id, id).  The
    bucket level splits a busy day over ``buckets`` window partitions, so
    numbering never needs one task to see more than a slice of a day; the
    offsets come from a count table of one row per (day, bucket).  The
    comparison i / n < cumulative weight / total weight is done exactly as
    i * total < cumulative * n.  ``shares`` has one row per category (a
    table bounded by the category list), so it is broadcast to a range join.
    Items keep a null category when no weight is positive.
    """
    x = items.withColumn("_bucket", F.pmod(F.xxhash64(F.col(id_col)), F.lit(buckets)))
    counts = x.groupBy(day_col, "_bucket").agg(F.count(F.lit(1)).alias("_count"))
    before = Window.orderBy(day_col, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(day_col, "_bucket",
                           F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_offset"),
                           F.sum("_count").over(Window.partitionBy()).alias("_n"))
    within = Window.partitionBy(day_col, "_bucket").orderBy(id_col)
    ranked = x.withColumn("_r", F.row_number().over(within) - 1).join(counts, [day_col, "_bucket"])
    ranked = ranked.withColumn("_i", F.col("_offset") + F.col("_r"))

    s = shares.where(F.col(weight_col) > 0).select(F.col(category_col).alias("_category"),
                                                   F.col(weight_col).cast(_WIDE).alias("_w"))
    s = s.select("_category",
                 F.sum("_w").over(Window.orderBy("_category")).alias("_hi"),
                 F.sum("_w").over(Window.partitionBy()).alias("_total"))
    s = s.select("_category", "_total", "_hi",
                 F.coalesce(F.lag("_hi").over(Window.orderBy("_category")), F.lit(0).cast(_WIDE)).alias("_lo"))
    i_total = F.col("_i").cast(_WIDE) * F.col("_total")
    n = F.col("_n").cast(_WIDE)
    cond = (i_total >= F.col("_lo") * n) & (i_total < F.col("_hi") * n)
    out = ranked.join(F.broadcast(s), cond, "left")
    return out.select(*items.columns, F.col("_category").alias(category_col))
