"""Sizes that plans depend on.

Only a side whose size is bounded by construction, such as a top-k, is broadcast by hand.
All others are left to the planner, which decides by their measured bytes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrends.session import scratch_path

# Counter rows whose titles one task compares with every window that holds them: a report
# may have a row for each of some fifty windows.
FANNED_ROWS = 250_000


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a side whose size is bounded by construction (for example a top-k)."""
    return F.broadcast(df)


def measured(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once and read back, so that the planner knows its bytes when it picks a join.

    Unlike a checkpoint this computes ``df`` once, not twice.  The files go when the application ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    written = spark._jvm.org.apache.hadoop.fs.Path(path)
    written.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(written)
    return spark.read.schema(df.schema).parquet(path)


def dealt_for_fan_out(df: DataFrame, key: str, counters: DataFrame) -> DataFrame:
    """``df`` partitioned on ``key`` into as many tasks as the rows of ``counters`` need when reports fan out.

    The planner sizes tasks by the rows before they fan out, which lets what is made of them
    outgrow the memory and spill.  Counting a stored table reads no column of it.
    """
    tasks = math.ceil(counters.count() / FANNED_ROWS)
    return df.repartition(tasks, key) if tasks > df.sparkSession.sparkContext.defaultParallelism else df.repartition(key)


def run_bounds(runs: DataFrame) -> tuple[int | None, int | None]:
    """Smallest and largest ``run_id`` of a set of runs (None when it is empty).

    Callers add them as a range predicate, which reaches the fact-table scan.
    """
    stats = runs.agg(F.min("run_id").alias("low"), F.max("run_id").alias("high")).first()
    return stats["low"], stats["high"]


def join_present(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on ``key`` that sets rows with a null key aside, so that they don't meet in one task."""
    joined = left.where(F.col(key).isNotNull()).join(right, key, "left")
    return joined.unionByName(left.where(F.col(key).isNull()), allowMissingColumns=True)
