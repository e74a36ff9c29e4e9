"""Versioned Parquet tables.

A job never overwrites a path it may be reading.  Each write goes to a new
version folder; only after the write has committed is a pointer row appended
under ``_current``.  Readers take the newest pointer, so a job stopped half
way leaves the previous version in place and a rerun simply writes again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from belay.session import work_path

WAREHOUSE_CONF = "spark.belay.warehouse"


def warehouse(spark: SparkSession, base: str | None = None) -> str:
    """Root folder of derived tables: ``spark.belay.warehouse`` when set,
    else a fresh folder under the session's checkpoint folder.

    Each folder ``base`` of landed tables has a root of its own in it, so
    what is stored for one never mixes with another.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = work_path(spark, "warehouse")
        spark.conf.set(WAREHOUSE_CONF, root)
    root = root.rstrip("/")
    return f"{root}/{hashlib.sha256(base.rstrip('/').encode()).hexdigest()[:12]}" if base else root


def _pointer(root: str, name: str) -> str:
    return f"{root}/{name}/_current"


def write_table(df: DataFrame, root: str, name: str, as_of: dt.date | None = None,
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` and make it current.

    On the first day of a month a dated copy is also written under
    ``<name>_snapshots/snapshot_date=<as_of>``.
    """
    spark = df.sparkSession
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    version = f"{root}/{name}/v_{stamp}_{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    (spark.createDataFrame([(version, stamp)], "version string, stamp string")
     .coalesce(1).write.mode("append").json(_pointer(root, name)))
    keep_snapshot(spark.read.parquet(version), root, name, as_of)
    return version


def keep_snapshot(table: DataFrame, root: str, name: str, as_of: dt.date | None) -> None:
    """Keep a dated copy of a table if ``as_of`` is the first day of a month."""
    if as_of is not None and as_of.day == 1:
        (table.withColumn("snapshot_date", F.lit(as_of)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(f"{root}/{name}_snapshots"))


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    if not path_exists(spark, _pointer(root, name)):
        return None
    ptr = spark.read.schema("version string, stamp string").json(_pointer(root, name))
    row = ptr.orderBy(F.col("stamp").desc(), F.col("version").desc()).first()
    return row["version"] if row else None


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    version = current_version(spark, root, name)
    return spark.read.parquet(version) if version else None


def store(df: DataFrame, name: str, out: str | None = None,
          as_of: dt.date | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the new current version and return the stored table."""
    spark = df.sparkSession
    root = out.rstrip("/") if out else warehouse(spark)
    version = write_table(df, root, name, as_of=as_of, partition_by=partition_by)
    return spark.read.parquet(version).select(*df.columns)


def write_run_partition(df: DataFrame, root: str, name: str, run_date: dt.date, job: str = "run") -> str:
    """Logs: write what one run of ``job`` on ``run_date`` has to say in log ``name``.

    Nothing stored is deleted: a rerun is written beside the earlier attempt
    and readers take the latest, even if it is empty.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{root}/{name}/run_date={run_date}/job={job}/attempt={stamp}"
    df.write.parquet(path)
    return path


def read_log(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The latest finished attempt of every job and run day of a log, or None before its first run."""
    base = f"{root}/{name}"
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base}/run_date=*/job=*/attempt=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    latest: dict[str, str] = {}
    for found in fs.globStatus(pattern) or []:
        attempt = found.getPath().getParent().toString()
        job = attempt.rpartition("/")[0]
        latest[job] = max(attempt, latest.get(job, ""))
    if not latest:
        return None
    return spark.read.option("basePath", base).parquet(*sorted(latest.values())).drop("job", "attempt")


BUCKET_COLUMN = "_bucket"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def merge_into_buckets(batch: DataFrame, path: str, keys: list[str],
                       combine, buckets: int = 64) -> None:
    """Merge a batch into a keyed table stored in hash buckets of its key.

    Only the buckets that hold a key of the batch are read, merged with
    ``combine(stored_rows_or_None, batch_rows)`` and replaced (dynamic
    partition overwrite), so a micro-batch costs the size of its buckets,
    not of the table.  The merged rows are checkpointed before the write so
    the write never reads the folder it replaces.  ``combine`` must be
    idempotent (keep-last, min, max, OR), which makes a replayed batch
    harmless.
    """
    spark = batch.sparkSession
    b = batch.withColumn(BUCKET_COLUMN, F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)))
    b = b.checkpoint()
    touched = [r[0] for r in b.select(BUCKET_COLUMN).distinct().collect()]
    if not touched:
        return
    stored = None
    if path_exists(spark, path):
        stored = spark.read.parquet(path).where(F.col(BUCKET_COLUMN).isin(touched))
    merged = combine(stored, b).repartition(F.col(BUCKET_COLUMN)).checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET_COLUMN).parquet(path))


def read_buckets(spark: SparkSession, path: str) -> DataFrame | None:
    """The whole bucketed table, without its bucket column."""
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).drop(BUCKET_COLUMN)
