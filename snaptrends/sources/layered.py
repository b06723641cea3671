"""A writable store layered over a read-only one.

The base store (``<name>.parquet`` tables) is never modified.  Each ingest attempt appends
its rows under ``out_dir``, in one folder per table, partitioned by ``attempt`` and then by the
run that wrote them:

* ``listings``, ``listing_stats``, ``waiting`` and ``rejects`` by ``run_id``;
* ``titles`` by ``written_in`` - the ingest run that wrote that version of the title (new
  titles and metadata refreshes are both versions; the newest wins);
* ``crawl_runs`` by attempt alone, in a single file.

An attempt registers its runs in ``crawl_runs`` last, and readers see only rows of attempts
that did so.  Whatever an attempt that stopped early left behind therefore never shows, even
if the next one plans other rows for the same runs.

``waiting`` keeps the counters of listings whose detail page hasn't been fetched yet.  Once it
has, a later attempt stores the listing and appends these counters, which belong to earlier runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrends.schemas import LISTING_STATS, STORE_TABLES, TITLES
from snaptrends.sources.store import Tables, read_tables

REJECTS = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("ref", T.StringType()),
    T.StructField("reason", T.StringType()),
])
TITLE_VERSIONS = T.StructType(TITLES.fields + [T.StructField("written_in", T.LongType())])
APPENDED = {**STORE_TABLES, "titles": TITLE_VERSIONS, "rejects": REJECTS, "waiting": LISTING_STATS}
RUN_COLUMN = {name: ("written_in" if name == "titles" else "run_id") for name in APPENDED}
PARTITIONS = {name: ["attempt"] if name == "crawl_runs" else ["attempt", col] for name, col in RUN_COLUMN.items()}


def new_attempt() -> str:
    """A name for one ingest attempt, never used before."""
    return f"a{uuid.uuid4().hex}"


def stored_schema(name: str) -> T.StructType:
    return T.StructType(APPENDED[name].fields + [T.StructField("attempt", T.StringType())])


class LayeredStore:
    """Base tables plus rows appended by ingest runs."""

    def __init__(self, spark: SparkSession, base_dir: str, out_dir: str):
        self.spark, self.base_dir, self.out_dir = spark, base_dir.rstrip("/"), out_dir.rstrip("/")
        for name in APPENDED:
            # Appending no rows creates the folder, so later reads find a (possibly empty) table.
            empty = spark.createDataFrame([], stored_schema(name))
            empty.write.mode("append").partitionBy(PARTITIONS[name]).parquet(self.path(name))

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def _written(self, name: str) -> DataFrame:
        """All rows ever written, those of unfinished attempts included."""
        return self.spark.read.schema(stored_schema(name)).parquet(self.path(name))

    def appended(self, name: str) -> DataFrame:
        """Rows added to ``name`` by the attempts that registered runs."""
        rows = self._written(name)
        if name != "crawl_runs":
            rows = rows.join(self._written("crawl_runs").select("attempt").distinct(), "attempt", "left_semi")
        return rows.select(*APPENDED[name].fieldNames())

    def registered_runs(self) -> DataFrame:
        base = read_tables(self.spark, self.base_dir).crawl_runs
        return base.unionByName(self.appended("crawl_runs"))

    def tables(self) -> Tables:
        """The store as seen by readers: base rows plus appended rows of registered runs."""
        base = read_tables(self.spark, self.base_dir)
        listings = base.listings.unionByName(self.appended("listings"))
        stats = base.listing_stats.unionByName(self.appended("listing_stats"))
        versions = (base.titles.withColumn("written_in", F.lit(0).cast("bigint"))
                    .unionByName(self.appended("titles")))
        latest = Window.partitionBy("title_id").orderBy(F.col("written_in").desc(), F.col("run_id").desc())
        titles = (versions.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") == 1)
                  .drop("_n", "written_in"))
        return Tables(crawl_runs=self.registered_runs(), titles=titles, listings=listings, listing_stats=stats)

    def write(self, name: str, df: DataFrame, attempt: str) -> None:
        """Append ``df`` to ``name`` as part of ``attempt``; writing ``crawl_runs`` makes its rows visible."""
        rows = df.select(*APPENDED[name].fieldNames()).withColumn("attempt", F.lit(attempt))
        # One file of one row per run: its runs are registered together or not at all.
        rows = rows.coalesce(1) if name == "crawl_runs" else rows.hint("rebalance", RUN_COLUMN[name])
        rows.write.mode("append").partitionBy(PARTITIONS[name]).parquet(self.path(name))
