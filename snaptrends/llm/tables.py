"""Reading corpus tables and keeping intermediate ones in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snaptrends.operators.sizing import measured
from snaptrends.session import prepare


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder, with the session made ready for these operators."""
    prepare(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once and read back, so that a lost executor costs no more than the work since then."""
    return measured(df, label)
