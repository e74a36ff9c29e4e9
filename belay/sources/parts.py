"""Stored tables that change one part at a time.

A table is divided into parts, such as months.  Every write puts its rows
into folders of its own and then lists the folders that make up the table from
now on.  Parts that a write does not touch keep their files, a reader never
sees half a write, and a job that stopped half way is simply run again.  One
job at a time may write to a table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "_part"
_LIST = "part string, folder string"


def _glob(spark: SparkSession, pattern: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(found.getPath().toString() for found in fs.globStatus(path) or [])


def list_parts(spark: SparkSession, root: str, name: str) -> dict[str, list[str]] | None:
    """The folders of every part of a table, or None before its first write."""
    written = _glob(spark, f"{root}/{name}/_lists/*/_SUCCESS")
    if not written:
        return None
    parts: dict[str, list[str]] = {}
    for part, folder in spark.read.schema(_LIST).json(written[-1].rpartition("/")[0]).collect():
        parts.setdefault(part, []).append(folder)
    return parts


def read_parts(spark: SparkSession, root: str, name: str, only: Iterable[str] | None = None) -> DataFrame | None:
    """The table with the part of each row in ``_part``, or None before its first write.

    With ``only``, no file of any other part is opened.
    """
    parts = list_parts(spark, root, name)
    if parts is None:
        return None
    empty = spark.read.parquet(f"{root}/{name}/_schema")
    wanted = set(parts if only is None else only) & set(parts)
    if not wanted:
        return empty
    folders = [folder for part in sorted(wanted) for folder in parts[part]]
    return spark.read.schema(empty.schema).option("basePath", f"{root}/{name}").parquet(*folders).drop("write")


def write_parts(rows: DataFrame, root: str, name: str, part: Column, replaced: Iterable[str] | None = None) -> None:
    """Put ``rows`` into the parts that ``part`` names.

    The parts in ``replaced`` lose the rows they had; with None, all parts do.
    Others keep theirs, and new rows are added to them.  ``rows`` may be read
    from the table itself.
    """
    spark = rows.sparkSession
    parts = list_parts(spark, root, name) or {}
    stamp = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    rows = rows.drop(PART).withColumn(PART, part.cast("string"))
    if not parts:
        rows.where("false").write.mode("ignore").parquet(f"{root}/{name}/_schema")
    # One task per part and write, or several where a part is large: AQE splits them by size.
    rows.hint("rebalance", PART).write.partitionBy(PART).parquet(f"{root}/{name}/write={stamp}")
    gone = set(parts if replaced is None else replaced)
    kept = [(part, folder) for part, folders in parts.items() if part not in gone for folder in folders]
    new = [(unquote(folder.rpartition(f"{PART}=")[2]), folder) for folder in _glob(spark, f"{root}/{name}/write={stamp}/{PART}=*")]
    spark.createDataFrame(kept + new, _LIST).coalesce(1).write.json(f"{root}/{name}/_lists/{stamp}")


def parts_of(rows: DataFrame, part: Column) -> list[str]:
    """The parts that ``rows`` fall into."""
    return [r[0] for r in rows.select(part.cast("string")).distinct().collect()]
