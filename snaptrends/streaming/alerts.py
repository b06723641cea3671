"""Alerts on surging listings, kept up to date while counter rows arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from snaptrends.operators.sightings import counter_surges
from snaptrends.operators.windows import DAY
from snaptrends.schemas import LISTING_STATS
from snaptrends.sources.store import Tables
from snaptrends.streaming.state import RunTable, batch_runs
from snaptrends.streaming.stats import STAT_KEY

SURGES = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("title_id", T.LongType()),
    T.StructField("total", T.LongType()),
    T.StructField("run_id", T.LongType()),
])


def surge_alerts(surges: DataFrame, crawl_runs: DataFrame, calm: dt.timedelta = DAY) -> DataFrame:
    """Surges of a listing as alerts: each goes on until the listing has been calm for longer than ``calm``.

    An alert is closed once a run started more than ``calm`` after its last surge.
    """
    runs = crawl_runs.where(F.col("taken_at").isNotNull())
    quiet = F.expr(f"INTERVAL {int(calm.total_seconds())} SECONDS")
    by_time = Window.partitionBy("listing_id").orderBy("taken_at", "run_id")
    begins = (F.col("taken_at") > F.lag("taken_at").over(by_time) + quiet).cast("int")
    rows = surges.join(runs.select("run_id", "taken_at"), "run_id").withColumn("begins", F.coalesce(begins, F.lit(0)))
    alerts = rows.withColumn("alert", F.sum("begins").over(by_time)).groupBy("listing_id", "alert").agg(
        F.first("title_id").alias("title_id"), F.min("taken_at").alias("opened_at"), F.max("taken_at").alias("last_at"),
        F.count(F.lit(1)).alias("surges"), F.max("total").alias("peak"))
    newest = runs.agg(F.max("taken_at")).first()[0]
    return alerts.select("listing_id", "title_id", "opened_at", "last_at", "surges", "peak",
                         (F.lit(newest).cast("timestamp_ntz") > F.col("last_at") + quiet).alias("closed"))


def start_surge_alerts(spark: SparkSession, stats_stream: DataFrame, static: Tables, state_dir: str, checkpoint: str,
                       factor: int = 3, floor: int = 100, span: dt.timedelta = DAY, calm: dt.timedelta = DAY,
                       available_now: bool = True) -> StreamingQuery:
    """Find surges anew for the runs that each batch of counter rows can change, and report their alerts.

    A row counts towards its listing's usual level for ``span``, so a late one can add or remove
    surges of that many hours after its run and no others.  Their runs are replaced as a whole in
    ``<state_dir>/surges``; the rest of the history isn't read.  Alerts that were open or closed
    since then go to ``<state_dir>/news/batch_id=<n>``, which a repeated batch overwrites.
    """
    seen = RunTable(spark, f"{state_dir}/stats", LISTING_STATS)
    surges = RunTable(spark, f"{state_dir}/surges", SURGES)
    # One entry per run.
    times = {r.run_id: r.taken_at for r in static.crawl_runs.where(F.col("taken_at").isNotNull()).collect()}

    def handle(batch: DataFrame, batch_id: int) -> None:
        runs = batch_runs(batch)
        seen.merge(batch.select(*LISTING_STATS.fieldNames()).distinct(), STAT_KEY, runs)
        touched = [times[r] for r in runs if r in times]
        if not touched:
            return
        changed = [r for r, at in times.items() if any(t <= at < t + span for t in touched)]
        first, last = min(times[r] for r in changed), max(times[r] for r in changed)
        needed = [r for r, at in times.items() if first - span < at <= last]
        found = counter_surges(static.with_tables(listing_stats=seen.read(needed)), factor, floor, span)
        # An empty row for each run replaces surges that are none any more.
        emptied = spark.createDataFrame([(None, None, None, r) for r in changed], SURGES)
        surges.replace(found.where(F.col("run_id").isin(changed)).select(*SURGES.fieldNames()).union(emptied))
        news = current_alerts(spark, static.crawl_runs, state_dir, calm).where(F.col("last_at") >= F.lit(first - calm).cast("timestamp_ntz"))
        news.write.mode("overwrite").parquet(f"{state_dir}/news/batch_id={batch_id}")

    writer = stats_stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current_alerts(spark: SparkSession, crawl_runs: DataFrame, state_dir: str, calm: dt.timedelta = DAY) -> DataFrame:
    """All alerts so far, whatever order their counters came in."""
    found = RunTable(spark, f"{state_dir}/surges", SURGES).read().where(F.col("listing_id").isNotNull())
    return surge_alerts(found, crawl_runs, calm)
