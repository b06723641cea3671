"""Counter-row streams: per-run title totals and republished reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from snaptrends.operators import trends
from snaptrends.operators.reports import report_bundle, write_report_files
from snaptrends.schemas import LISTING_STATS
from snaptrends.sources.store import Tables
from snaptrends.streaming.state import RunTable, batch_runs

RUN_TOTALS = T.StructType([
    T.StructField("title_id", T.LongType()),
    T.StructField("supply", T.LongType()),
    T.StructField("demand", T.LongType()),
    T.StructField("total", T.LongType()),
    T.StructField("run_id", T.LongType()),
])
BUNDLE = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("json", T.StringType()),
    T.StructField("generated_at", T.TimestampNTZType()),
])
STAT_KEY = ["listing_id", "run_id", "supply", "demand"]


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_run_totals(spark: SparkSession, stats_stream: DataFrame, static: Tables, state_dir: str,
                     checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain per-(title, run) sums of linked counters while counter rows stream in.

    ``static`` supplies ``listings``, ``titles`` and ``crawl_runs``.  Repeated
    deliveries are merged away in ``<state_dir>/stats``; each batch recomputes the
    totals of the runs it touched into ``<state_dir>/run_totals``.
    """
    seen = RunTable(spark, f"{state_dir}/stats", LISTING_STATS)
    totals = RunTable(spark, f"{state_dir}/run_totals", RUN_TOTALS)

    def handle(batch: DataFrame, _batch_id: int) -> None:
        runs = batch_runs(batch)
        if not runs:
            return
        seen.merge(batch.select(*LISTING_STATS.fieldNames()).distinct(), STAT_KEY, runs)
        view = static.with_tables(listing_stats=seen.read(runs))
        window = static.crawl_runs.where(F.col("run_id").isin(runs)).select("run_id")
        totals.replace(trends.title_run_totals(view, window))

    return _start(stats_stream, handle, checkpoint, available_now)


def run_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """The maintained totals: ``(title_id, run_id, supply, demand, total)``."""
    return RunTable(spark, f"{state_dir}/run_totals", RUN_TOTALS).read().select(
        "title_id", "run_id", "supply", "demand", "total")


def start_report_stream(spark: SparkSession, stats_stream: DataFrame, static: Tables, state_dir: str,
                        checkpoint: str, published_at: dt.datetime, k: int = 10,
                        available_now: bool = True) -> StreamingQuery:
    """Republish the popular, rising and falling reports after every batch of counter rows.

    Reports are recomputed from all rows seen so far (``as_of`` = newest run time);
    thanks to the run-partitioned state, only the partitions of the two windows are
    read.  The bundle goes to ``<state_dir>/bundle`` and one JSON file per report to
    ``<state_dir>/reports``.
    """
    seen = RunTable(spark, f"{state_dir}/stats", LISTING_STATS)

    def handle(batch: DataFrame, _batch_id: int) -> None:
        runs = batch_runs(batch)
        if not runs:
            return
        seen.merge(batch.select(*LISTING_STATS.fieldNames()).distinct(), STAT_KEY, runs)
        bundle = report_bundle(static.with_tables(listing_stats=seen.read()), published_at=published_at, k=k)
        bundle.write.mode("overwrite").parquet(f"{state_dir}/bundle")
        write_report_files(spark.read.schema(BUNDLE).parquet(f"{state_dir}/bundle"), f"{state_dir}/reports")

    return _start(stats_stream, handle, checkpoint, available_now)


def published_reports(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.schema(BUNDLE).parquet(f"{state_dir}/bundle")
