"""Session helpers shared by every job."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

UTC = "UTC"
_shipped: set[str] = set()


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "belay", driver_memory: str | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution.

    On a cluster, leave ``master`` to the launcher and size
    ``shuffle_partitions`` to the data (roughly input bytes / 128 MB); AQE
    coalesces small partitions and splits skewed ones at run time.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        # A long-lived driver (streams, many jobs in one session) must not
        # wait half an hour for a JVM GC before shuffle files, broadcasts
        # and checkpoints of finished jobs are cleaned up.
        .config("spark.cleaner.periodicGC.interval", "2min")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    if driver_memory:
        # In local mode the driver JVM is the whole cluster; this only takes
        # effect when the session starts its own JVM.
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """All calendar logic (dates of epoch seconds, month buckets) is UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, whose Python workers import it.

    Nothing has to be installed there.  Done once per application.
    """
    sc = spark.sparkContext
    package = Path(__file__).parent
    if sc.applicationId in _shipped or not package.is_dir():
        return
    target = Path(tempfile.mkdtemp(prefix="belay-package-")) / package.name
    sc.addPyFile(shutil.make_archive(str(target), "zip", package.parent, package.name))
    _shipped.add(sc.applicationId)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or a directory already set on the
    context).  Only a local-mode session without one gets a fresh private
    folder, so a cluster job never writes to a machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative and streaming jobs "
            "need a shared folder for checkpoints")
    folder = tempfile.mkdtemp(prefix="belay-run-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint folder for one run of a job."""
    import uuid

    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/belay-{name}-{uuid.uuid4().hex[:12]}"
