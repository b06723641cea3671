"""Session settings and the shared working folder."""

from __future__ import annotations

import math
import os
import tempfile
import uuid
import zipfile
from collections.abc import Sequence

from pyspark.sql import SparkSession

# Settings the jobs are written for: UTC wall-clock times, adaptive execution with
# skew splitting, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

# Stored bytes for each partition of a shuffle, and the most shuffled or stored bytes that one task
# gets.  Rows take tens of times their compressed size in joins, sums and sorted shuffles.
STORED_PER_PARTITION = 4 << 20
SHUFFLED_PER_TASK = 4 << 20
STORED_PER_TASK = 8 << 20
# Bytes that a Python worker gets at once; it holds several copies of them.
BYTES_PER_BATCH = 4 << 20


def build_session(master: str | None = None, app_name: str = "snaptrends",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written intermediate tables and checkpoints.

    This is ``spark.checkpoint.dir`` when set, else the folder given to
    ``SparkContext.setCheckpointDir``.  It must be reachable from every executor
    (HDFS, object store or a shared volume).
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> None:
    """Use ``fallback`` for checkpoints only when the session names no checkpoint folder."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured or fallback)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path under :func:`shared_dir` for one job's written tables."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> str:
    """Make this package importable on every executor (needed by the HTML parsing step).

    Zips the installed package and registers the archive with ``addPyFile``; on a
    cluster where the package is already installed on the executors this is harmless.
    """
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="snaptrends-pkg-"), "snaptrends.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    return archive


def fit_shuffles(spark: SparkSession, tables: Sequence[str]) -> None:
    """Let the number of tasks grow with the stored ``tables`` (paths), so that one task's memory doesn't.

    Adaptive execution merges the partitions of small shuffles again.  More or smaller partitions
    and batches that the session asks for stay.
    """
    jvm, context = spark._jvm, spark.sparkContext
    stored = 0
    for table in tables:
        place = jvm.org.apache.hadoop.fs.Path(table)
        files = place.getFileSystem(context._jsc.hadoopConfiguration())
        if files.exists(place):
            stored += files.getContentSummary(place).getLength()
    first = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    asked = int(context.getConf().get(first, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set(first, str(max(asked, math.ceil(stored / STORED_PER_PARTITION))))
    for most, fitting in (("spark.sql.adaptive.advisoryPartitionSizeInBytes", SHUFFLED_PER_TASK),
                          ("spark.sql.files.maxPartitionBytes", STORED_PER_TASK),
                          ("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_PER_BATCH)):
        size = jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(most))
        spark.conf.set(most, f"{min(size, fitting) if size > 0 else fitting}b")


_SHIPPED_TO: set[str] = set()


def prepare(spark: SparkSession) -> None:
    """Make a session ready for the published jobs.

    * UTC session time zone (all store times are UTC wall-clock times);
    * a checkpoint folder: the one the session names, or - only when Spark runs in
      local mode and names none - a fresh temporary folder; on a cluster a missing
      ``spark.checkpoint.dir`` is an error, since executors need a shared folder;
    * the package shipped to the executors once per application.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured = context.getConf().get("spark.checkpoint.dir", None)
        if configured:
            context.setCheckpointDir(configured)
        elif context.master.startswith("local"):
            context.setCheckpointDir(tempfile.mkdtemp(prefix="snaptrends-checkpoints-"))
        else:
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    if context.applicationId not in _SHIPPED_TO:
        ship_package(spark)
        _SHIPPED_TO.add(context.applicationId)
