"""Run-partitioned state tables shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over a Parquet table: a folder, plain or partitioned, or a single file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(place).isFile():
        # Streams read folders or patterns; this pattern matches the one file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


class RunTable:
    """A Parquet table partitioned by ``run_id`` that micro-batches merge into."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        spark.createDataFrame([], schema).write.mode("append").partitionBy("run_id").parquet(self.path)

    def read(self, runs: Sequence[int] | None = None) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(self.path)
        if runs is not None:
            df = df.where(F.col("run_id").isin([int(r) for r in runs]))
        return df

    def merge(self, rows: DataFrame, key: Sequence[str], runs: Sequence[int]) -> None:
        """Append the rows whose ``key`` is not yet stored (runs limited to ``runs``)."""
        fresh = rows.join(self.read(runs).select(*key), list(key), "left_anti")
        self._gathered(fresh).write.mode("append").partitionBy("run_id").parquet(self.path)

    def replace(self, rows: DataFrame) -> None:
        """Replace the partitions of the runs present in ``rows``."""
        (self._gathered(rows).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(self.path))

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rows dealt by run, large runs over several tasks, so that a run gets few files from each batch."""
        return rows.select(*self.schema.fieldNames()).hint("rebalance", "run_id")


def batch_runs(batch: DataFrame) -> list[int]:
    """The distinct runs of one micro-batch (one row per run, a handful per batch)."""
    return [r["run_id"] for r in batch.select("run_id").distinct().collect() if r["run_id"] is not None]
