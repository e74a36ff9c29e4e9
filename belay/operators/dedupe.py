"""Keep one row per key.

Both helpers are aggregates, so Spark combines map-side before the shuffle
and a key with many copies never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   newest: bool = True) -> DataFrame:
    """The row with the greatest (or least) ``order`` tuple per key.

    Remaining columns break ties, so the pick is deterministic even among
    rows that differ only outside the order columns.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_r")
    agg = F.max(packed) if newest else F.min(packed)
    out = df.groupBy(*keys).agg(agg.alias("_r"))
    return out.select(*keys, *[F.col("_r")[c].alias(c) for c in order + rest]).select(*df.columns)


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key where rows sharing a key are copies."""
    return df.dropDuplicates(list(keys))
