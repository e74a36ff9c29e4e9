"""Stable shards by jump consistent hashing.

The key alone decides the shard; no table of ranges or ring of nodes is
kept.  With one more shard, only the rows that go into it move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from belay.llm.common import read_rows, running_total, stored

CELLS = 1024  # parts that a shard is numbered in


def jump_shards(key: Column, shards: int) -> tuple[Column, Column]:
    """The shard of ``key`` among ``shards`` and among ``shards + 1``.

    A key starts in shard 0 and jumps ahead, each time to a shard drawn so
    that it lands in shard n with chance 1 / (n + 1); where it stands before
    it would leave the last shard is its place.
    """

    def jump(at: Column, turn: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, turn), 33) + 1) / F.lit(float(1 << 31))
        ahead = F.floor((at["next"] + 1) / draw).cast("bigint")
        moved = F.struct(F.when(at["next"] < shards, at["next"]).otherwise(at["now"]).alias("now"),
                         at["next"].alias("grown"), ahead.alias("next"))
        return F.when(at["next"] <= shards, moved).otherwise(at)

    zero = F.lit(0).cast("bigint")
    start = F.struct(zero.alias("now"), zero.alias("grown"), zero.alias("next"))
    end = F.aggregate(F.sequence(F.lit(0), F.lit(shards)), start, jump)
    return end["now"].cast("int"), end["grown"].cast("int")


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Deal documents to ``shards`` by doc_id and number them within each shard.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32 (of
    the UTF-8 bytes), law (``key``: the doc_id and the number of shards
    decide), shard, slot (gapless from 0 within the shard) and grown_shard
    (the shard if there were one more).  A null text counts as empty.  Rows
    without a doc_id share one shard; rows that repeat one go together.
    """
    rows = docs.select(F.col("doc_id"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("bigint").alias("size"),
                       F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    now, grown = jump_shards(F.col("doc_id"), shards)
    placed = stored(rows.withColumn("shard", now).withColumn("grown_shard", grown), "shards")
    cell = F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(CELLS))
    order = [F.col("doc_id"), F.col("text_crc32"), F.col("size")]
    numbered = running_total(placed, "shard", order, cell, F.lit(1).cast("bigint"), "slot")
    return numbered.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                           F.col("slot").cast("bigint"), "grown_shard")


def write_shards(docs: DataFrame, path: str, shards: int = 40) -> None:
    """Write whole documents to one folder ``shard=<n>`` per shard."""
    docs.withColumn("shard", jump_shards(F.col("doc_id"), shards)[0]).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """The shard and slot of every document among 40 shards."""
    return shard_documents(read_rows(spark, base, "documents"), shards=40)
