"""Per-key "previous event" lookups that stay balanced under hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HOUR_MICROS = 3_600_000_000


def previous_time(events: DataFrame, key: str, ts: str, bucket_micros: int = _HOUR_MICROS) -> DataFrame:
    """Add ``previous_<ts>``: the latest ``ts`` of the same key strictly earlier.

    A plain window partitioned by ``key`` would sort all of one key's events
    in one task; a single account holding a third of the rows would stall
    the job.  Instead the window runs per (key, time bucket), and a second,
    tiny window over per-bucket maxima (one row per non-empty bucket of a
    key) supplies the value for the first events of each bucket.  Ties at the
    same instant see neither each other nor a later event.
    """
    us = F.unix_micros(F.col(ts))
    e = events.withColumn("_us", us).withColumn("_b", F.floor(F.col("_us") / F.lit(bucket_micros)))
    inner = Window.partitionBy(key, "_b").orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    e = e.withColumn("_prev_in", F.max(ts).over(inner))
    per_bucket = e.groupBy(key, "_b").agg(F.max(ts).alias("_bmax"))
    per_bucket = per_bucket.withColumn(
        "_prev_b", F.lag("_bmax").over(Window.partitionBy(key).orderBy("_b"))).drop("_bmax")
    out = e.join(per_bucket, [key, "_b"], "left")
    return out.withColumn(f"previous_{ts}", F.coalesce("_prev_in", "_prev_b")) \
        .drop("_us", "_b", "_prev_in", "_prev_b")
