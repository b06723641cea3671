"""Compacting a store: few files per run, and no rows that stopped ingests left behind.

Each compaction writes a whole new version of the store beside the one in use and registers
it last, in one small file.  Readers take the newest registered version, so they see the old
or the new store and never parts of both; a compaction that stops midway changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrends.operators.sizing import measured
from snaptrends.sources.store import Tables, read_tables, table_path

VERSIONS = "number long, folder string"


def registered_rows(tables: Tables) -> Tables:
    """The store without rows of runs that were never registered, unless a registered run needs them.

    An ingest registers its run last.  Counters of other runs go first, then their listings that
    no counter left uses, and then their titles that no listing left uses.
    """
    runs = tables.crawl_runs.select("run_id")
    stats = tables.listing_stats.join(runs, "run_id", "left_semi")

    def kept(rows: DataFrame, users: DataFrame, key: str) -> DataFrame:
        # Rows of unregistered runs are few, so they are looked for among their users and not the other way round.
        unregistered = measured(rows.join(runs, "run_id", "left_anti"), "unregistered")
        used = users.select(key).join(unregistered.select(key), key, "left_semi").distinct()
        columns = rows.columns
        return rows.join(runs, "run_id", "left_semi").select(columns).union(unregistered.join(used, key, "left_semi").select(columns))

    listings = kept(tables.listings, stats, "listing_id")
    return tables.with_tables(listing_stats=stats.select(*tables.listing_stats.columns), listings=listings,
                              titles=kept(tables.titles, listings, "title_id"))


def compact_store(spark: SparkSession, tables: Tables, root: str) -> DataFrame:
    """Write a compact version of ``tables`` under ``root`` and make it the current one.

    Returns ``target, run_id, kept, removed``: rows of each table by run.  No ingest may run meanwhile.
    """
    folder = f"{root}/version-{uuid.uuid4().hex}"
    compact = registered_rows(tables)
    counts = []
    for name in ("titles", "listings", "listing_stats"):
        rows = getattr(compact, name)
        # Only counters are read by run; the other tables are small beside them.
        by_run = name == "listing_stats"
        writer = rows.hint("rebalance", "run_id").write
        (writer.partitionBy("run_id") if by_run else writer).parquet(table_path(folder, name))
        written = spark.read.schema(rows.schema).parquet(table_path(folder, name))
        tally = lambda df, column: df.groupBy("run_id").agg(F.count(F.lit(1)).alias(column))
        before = tally(getattr(tables, name), "found").join(tally(written, "kept"), "run_id", "left")
        kept = F.coalesce("kept", F.lit(0))
        counts.append(before.select(F.lit(name).alias("target"), "run_id", kept.alias("kept"), (F.col("found") - kept).alias("removed")))
    tables.crawl_runs.coalesce(1).write.parquet(table_path(folder, "crawl_runs"))
    result = measured(counts[0].union(counts[1]).union(counts[2]), "compaction")
    # Registering the version is the last write: only now do readers see it.
    number = versions(spark, root).agg(F.coalesce(F.max("number"), F.lit(0))).first()[0] + 1
    spark.createDataFrame([(number, folder)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return result


def versions(spark: SparkSession, root: str) -> DataFrame:
    """All registered versions; appending no rows makes sure that the table exists."""
    spark.createDataFrame([], VERSIONS).write.mode("append").parquet(f"{root}/versions")
    return spark.read.schema(VERSIONS).parquet(f"{root}/versions")


def current_folder(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest registered version under ``root``, to be read like any store."""
    newest = versions(spark, root).orderBy(F.col("number").desc()).first()
    return newest["folder"] if newest else None


def compacted_tables(spark: SparkSession, root: str) -> Tables:
    """The tables of the newest registered version under ``root``."""
    folder = current_folder(spark, root)
    if folder is None:
        raise ValueError(f"no compacted store under {root}")
    return read_tables(spark, folder)
