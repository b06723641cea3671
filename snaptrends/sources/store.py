"""The store: four Parquet tables, read with their fixed schemas.

A store folder holds ``crawl_runs``, ``titles``, ``listings`` and ``listing_stats``
(and, before ingest, ``captures``) as ``<name>.parquet`` - a file or a folder of
files.  Tables are read with an explicit schema, so no footer sampling is needed
and column pruning and filters reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from snaptrends.schemas import CAPTURES, STORE_TABLES


@dataclass(frozen=True)
class Tables:
    """The four store tables of one store, as DataFrames."""

    crawl_runs: DataFrame
    titles: DataFrame
    listings: DataFrame
    listing_stats: DataFrame

    def with_tables(self, **changes: DataFrame) -> "Tables":
        return replace(self, **changes)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one store table (or ``captures``) with its declared schema."""
    schema = CAPTURES if name == "captures" else STORE_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str) -> Tables:
    """Read the four store tables of the store at ``root``."""
    return Tables(**{name: read_table(spark, root, name) for name in STORE_TABLES})


def read_captures(spark: SparkSession, root: str) -> DataFrame:
    """Captured documents ``(run_id, taken_at, url, body)`` waiting to be ingested."""
    return read_table(spark, root, "captures")
