"""Published jobs over a store folder.

Each function takes a ``SparkSession`` and the folder holding the store tables as
``<name>.parquet`` and returns the job's result DataFrame with the documented
columns.  ``as_of`` defaults to the newest crawl run's ``taken_at`` throughout.
"""

from __future__ import annotations

import functools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrends.operators import (
    approx, captures, extract, history, ingest, models, movements, profiles, quality, refresh, reports, sightings,
    supply, trends, unlinked,
    windows,
)
from snaptrends.operators.sizing import measured
from snaptrends.schemas import CAPTURES, LISTING_STATS, STORE_TABLES
from snaptrends.sources import compaction
from snaptrends.sources.layered import LayeredStore, new_attempt
from snaptrends.streaming import alerts
from snaptrends.streaming import captures as capture_stream
from snaptrends.streaming import stats as stats_stream
from snaptrends.streaming.state import file_stream
from snaptrends.session import fit_shuffles, prepare, scratch_path
from snaptrends.sources.store import read_captures, read_tables, table_path


# Names the folders that jobs write their results to.
log = logging.getLogger(__name__)


def published(job):
    """Mark a published job: the session is prepared for it and for the size of the store before it runs."""

    @functools.wraps(job)
    def run(spark: SparkSession, store_dir: str) -> DataFrame:
        prepare(spark)
        fit_shuffles(spark, [table_path(store_dir, name) for name in STORE_TABLES])
        return job(spark, store_dir)

    return run


@published
def current_window(spark: SparkSession, store_dir: str) -> DataFrame:
    """Runs in the trailing 24 hours ending at the newest run."""
    return windows.current_window(read_tables(spark, store_dir).crawl_runs)


@published
def prior_window(spark: SparkSession, store_dir: str) -> DataFrame:
    """Runs in the 24 hours before the current window."""
    return windows.prior_window(read_tables(spark, store_dir).crawl_runs)


@published
def run_freshness(spark: SparkSession, store_dir: str) -> DataFrame:
    """Age in minutes of every run, measured at the newest run's time."""
    runs = read_tables(spark, store_dir).crawl_runs
    return windows.run_freshness(runs, windows.resolve_as_of(runs, None))


@published
def linked_stats(spark: SparkSession, store_dir: str) -> DataFrame:
    """Counters of every linked listing with its title and run time."""
    return trends.linked_stats(read_tables(spark, store_dir))


@published
def current_totals(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per title and current-window run, summed supply, demand and total."""
    return trends.current_totals(read_tables(spark, store_dir))


@published
def prior_totals(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per title and prior-window run, summed supply, demand and total."""
    return trends.prior_totals(read_tables(spark, store_dir))


@published
def window_means(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per title, rounded mean supply, demand and total over the current window."""
    return trends.window_means(read_tables(spark, store_dir))


@published
def top_titles(spark: SparkSession, store_dir: str) -> DataFrame:
    """The ten most popular titles of the last 24 hours."""
    return trends.top_titles(read_tables(spark, store_dir))


@published
def period_delta(spark: SparkSession, store_dir: str) -> DataFrame:
    """Change in mean total from the prior to the current 24 hours."""
    return trends.period_delta(read_tables(spark, store_dir))


@published
def leaderboard(spark: SparkSession, store_dir: str) -> DataFrame:
    """Most popular titles with metadata and change since the day before."""
    return trends.leaderboard(read_tables(spark, store_dir))


@published
def top_history(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per-run history of the ten most popular titles."""
    return trends.top_history(read_tables(spark, store_dir))


@published
def rising_titles(spark: SparkSession, store_dir: str) -> DataFrame:
    """Ten titles with the largest change in mean popularity."""
    return trends.rising_titles(read_tables(spark, store_dir))


@published
def falling_titles(spark: SparkSession, store_dir: str) -> DataFrame:
    """Ten titles with the smallest change in mean popularity."""
    return trends.falling_titles(read_tables(spark, store_dir))


@published
def newcomers(spark: SparkSession, store_dir: str) -> DataFrame:
    """Ten most popular titles that were absent from the prior window."""
    return trends.newcomers(read_tables(spark, store_dir))


@published
def newcomer_board(spark: SparkSession, store_dir: str) -> DataFrame:
    """Newcomer titles with their metadata."""
    return trends.newcomer_board(read_tables(spark, store_dir))


@published
def latest_titles(spark: SparkSession, store_dir: str) -> DataFrame:
    """Title ids listed in the newest registered run."""
    return refresh.latest_titles(read_tables(spark, store_dir))


@published
def stale_titles(spark: SparkSession, store_dir: str) -> DataFrame:
    """Titles whose metadata is more than seven days old."""
    return refresh.stale_titles(read_tables(spark, store_dir))


@published
def refresh_queue(spark: SparkSession, store_dir: str) -> DataFrame:
    """Up to ten stale titles still listed in the newest run."""
    return refresh.refresh_queue(read_tables(spark, store_dir))


# --- store health -----------------------------------------------------------------

@published
def check_stats(spark: SparkSession, store_dir: str) -> DataFrame:
    """Counter rows breaking a store rule, with the first rule broken."""
    return quality.check_stats(read_tables(spark, store_dir))


@published
def check_listings(spark: SparkSession, store_dir: str) -> DataFrame:
    """Listings breaking a store rule, with the first rule broken."""
    return quality.check_listings(read_tables(spark, store_dir))


@published
def check_titles(spark: SparkSession, store_dir: str) -> DataFrame:
    """Titles breaking a store rule, with the first rule broken."""
    return quality.check_titles(read_tables(spark, store_dir))


@published
def dedupe_stats(spark: SparkSession, store_dir: str) -> DataFrame:
    """Writes the counter table without repeated deliveries, partitioned by run, and reads it back."""
    out = scratch_path(spark, "dedupe_stats")
    quality.write_by_run(quality.dedupe_stats(read_tables(spark, store_dir).listing_stats), out)
    return spark.read.schema(LISTING_STATS).parquet(out).select("listing_id", "run_id", "supply", "demand")


@published
def store_compaction(spark: SparkSession, store_dir: str) -> DataFrame:
    """Writes the store anew in few files, without rows of broken ingests; rows kept and removed by run."""
    out = scratch_path(spark, "compacted")
    counts = compaction.compact_store(spark, read_tables(spark, store_dir), out)
    log.info("compacted store written to %s", out)
    return counts


@published
def mended_stats(spark: SparkSession, store_dir: str) -> DataFrame:
    """Writes the counter table with false zeros replaced, partitioned by run, and reads it back."""
    out = scratch_path(spark, "mended_stats")
    mended = sightings.mended_stats(read_tables(spark, store_dir).listing_stats)
    quality.write_by_run(mended, out)
    return spark.read.schema(mended.schema).parquet(out).select(mended.columns)


@published
def counter_surges(spark: SparkSession, store_dir: str) -> DataFrame:
    """Listings whose counters jump far above their own level of the 24 hours before."""
    return sightings.counter_surges(read_tables(spark, store_dir))


@published
def title_versions(spark: SparkSession, store_dir: str) -> DataFrame:
    """Writes the version history of every title's metadata and reads it back."""
    records = extract.metadata_records(read_captures(spark, store_dir))
    versions = profiles.title_versions(read_tables(spark, store_dir).titles, records)
    out = scratch_path(spark, "title_versions")
    versions.write.parquet(out)
    log.info("title versions written to %s", out)
    return spark.read.schema(versions.schema).parquet(out)


@published
def title_profiles(spark: SparkSession, store_dir: str) -> DataFrame:
    """Writes one JSON object per title, with popularity and best listings, and reads them back."""
    out = scratch_path(spark, "title_profiles")
    records = profiles.title_profiles(read_tables(spark, store_dir))
    records.write.option("ignoreNullFields", "false").json(out)
    return spark.read.schema(records.schema).json(out)


@published
def empty_runs(spark: SparkSession, store_dir: str) -> DataFrame:
    """Registered runs without any counters."""
    return quality.empty_runs(read_tables(spark, store_dir))


@published
def run_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per-run health figures."""
    return quality.run_summary(read_tables(spark, store_dir))


@published
def clean_media_urls(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stored trailer links with embed markup unwrapped."""
    return quality.clean_media_urls(read_tables(spark, store_dir).titles)


@published
def late_stats(spark: SparkSession, store_dir: str) -> DataFrame:
    """Counter rows that arrived after rows of a newer run."""
    return quality.late_stats(read_tables(spark, store_dir).listing_stats)


@published
def unlinked_popular(spark: SparkSession, store_dir: str) -> DataFrame:
    """Popular listings of the last 24 hours that no title report counts."""
    return unlinked.unlinked_popular(read_tables(spark, store_dir))


# --- history ------------------------------------------------------------------------

@published
def leaderboard_history(spark: SparkSession, store_dir: str) -> DataFrame:
    """The leaderboard as of every stored run."""
    return history.leaderboard_history(read_tables(spark, store_dir))


@published
def delta_history(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every title's day-over-day change as of every stored run."""
    return history.delta_history(read_tables(spark, store_dir))


@published
def top_streaks(spark: SparkSession, store_dir: str) -> DataFrame:
    """Longest run of consecutive top-ten reports per title."""
    return history.top_streaks(read_tables(spark, store_dir))


@published
def title_rank_moves(spark: SparkSession, store_dir: str) -> DataFrame:
    """Rank changes between consecutive top-ten reports."""
    return history.title_rank_moves(read_tables(spark, store_dir))


@published
def daily_title_means(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each title's rounded mean run popularity per day."""
    return history.daily_title_means(read_tables(spark, store_dir))


@published
def delta_drivers(spark: SparkSession, store_dir: str) -> DataFrame:
    """How much of each title's day-over-day change came from which listings."""
    return movements.delta_drivers(read_tables(spark, store_dir))


@published
def level_shifts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stretches of steady popularity of every title, to show when it broke out or faded."""
    return movements.level_shifts(read_tables(spark, store_dir))


@published
def listing_retention(spark: SparkSession, store_dir: str) -> DataFrame:
    """How many of each day's new listings are still counted and supplied on later days."""
    return supply.listing_retention(read_tables(spark, store_dir))


@published
def format_trends(spark: SparkSession, store_dir: str) -> DataFrame:
    """Daily supply and demand by video resolution."""
    return supply.format_trends(read_tables(spark, store_dir))


@published
def listing_lifecycle(spark: SparkSession, store_dir: str) -> DataFrame:
    """First and last sighting, run count and peak counters per listing."""
    return history.listing_lifecycle(read_tables(spark, store_dir))


# --- large-table counting -----------------------------------------------------------

@published
def approx_title_listings(spark: SparkSession, store_dir: str) -> DataFrame:
    """Distinct listings counted per title over the whole history."""
    return approx.title_listing_counts(read_tables(spark, store_dir))


@published
def supply_quantiles(spark: SparkSession, store_dir: str) -> DataFrame:
    """Median and 90th percentile of supply and demand per run."""
    return approx.supply_quantiles(read_tables(spark, store_dir))


@published
def approx_top_titles(spark: SparkSession, store_dir: str) -> DataFrame:
    """The ten most popular titles of the last 24 hours."""
    return approx.approx_top_titles(read_tables(spark, store_dir))


# --- captured documents ---------------------------------------------------------------

@published
def capture_status(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per capture run and kind: documents, failures, distinct URLs and repeats."""
    return captures.capture_status(read_captures(spark, store_dir))


@published
def capture_page_inventory(spark: SparkSession, store_dir: str) -> DataFrame:
    """Listing pages fetched per capture run, in visiting order."""
    return captures.capture_page_inventory(read_captures(spark, store_dir))


@published
def register_runs(spark: SparkSession, store_dir: str) -> DataFrame:
    """Appends capture runs not yet stored to the crawl runs of a layered store, and returns them."""
    store = LayeredStore(spark, store_dir, scratch_path(spark, "store"))
    store.write("crawl_runs", captures.register_runs(read_captures(spark, store_dir), store.registered_runs()),
                new_attempt())
    return store.appended("crawl_runs").select("run_id", "taken_at")


@published
def listing_observations(spark: SparkSession, store_dir: str) -> DataFrame:
    """Counters read from the listing pages of capture runs."""
    return extract.listing_observations(read_captures(spark, store_dir), read_tables(spark, store_dir).crawl_runs)


@published
def listing_details(spark: SparkSession, store_dir: str) -> DataFrame:
    """Fields read from captured listing detail pages."""
    return extract.listing_details(read_captures(spark, store_dir)).select(
        "listing_id", "name", "uploaded_at", "size_bytes", "title_id")


@published
def metadata_records(spark: SparkSession, store_dir: str) -> DataFrame:
    """Cleaned metadata of captured responses that found their title."""
    return extract.metadata_records(read_captures(spark, store_dir))


# --- publishing -----------------------------------------------------------------------

@published
def report_bundle(spark: SparkSession, store_dir: str) -> DataFrame:
    """Writes the three published reports as JSON files and returns them, stamped with the newest run's time."""
    bundle = measured(reports.report_bundle(read_tables(spark, store_dir)), "report-bundle")
    out = scratch_path(spark, "reports")
    reports.write_report_files(bundle, out)
    log.info("report files written to %s", out)
    return bundle


@published
def display_rows(spark: SparkSession, store_dir: str) -> DataFrame:
    """Display text of every published report row."""
    return reports.display_rows(read_tables(spark, store_dir))


@published
def named_views(spark: SparkSession, store_dir: str) -> DataFrame:
    """Registers the twelve reports as views and returns each view's row count, read through the views."""
    names = reports.named_views(spark, read_tables(spark, store_dir))
    sql = " UNION ALL ".join(f"SELECT '{n}' AS view, count(*) AS row_count FROM {n}" for n in names)
    return spark.sql(sql)


# --- ingest ---------------------------------------------------------------------------

def _ingest_plan(spark: SparkSession, store_dir: str):
    return ingest.plan_ingest(read_tables(spark, store_dir), read_captures(spark, store_dir))


@published
def new_listings(spark: SparkSession, store_dir: str) -> DataFrame:
    """Listings first seen in the capture runs that pass validation."""
    plan = _ingest_plan(spark, store_dir)
    return plan.listings.where(F.col("reject").isNull()).select(*ingest.LISTING_COLUMNS)


@published
def new_titles(spark: SparkSession, store_dir: str) -> DataFrame:
    """Titles first linked from new listings, with metadata or a placeholder."""
    plan = _ingest_plan(spark, store_dir)
    return plan.titles.where(F.col("reject").isNull()).select(*ingest.TITLE_COLUMNS)


@published
def ingest_rejects(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every captured row the ingest refuses, with target table and reason."""
    return ingest.rejects_of(_ingest_plan(spark, store_dir))


@published
def metadata_refresh(spark: SparkSession, store_dir: str) -> DataFrame:
    """Writes the titles table after refreshing queued stale titles, and reads it back."""
    tables = read_tables(spark, store_dir)
    records = extract.metadata_records(read_captures(spark, store_dir))
    out = scratch_path(spark, "titles")
    ingest.metadata_refresh(tables, records).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


@published
def refetch_list(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every detail page and metadata response that the crawler should fetch again."""
    return ingest.refetch_list(read_tables(spark, store_dir), read_captures(spark, store_dir), _ingest_plan(spark, store_dir),
                               "https://listings.example/item/%d/", "https://metadata.example/tt%07d")


@published
def totals_as_known(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each title's totals in every stored or captured run, with the metadata that held then."""
    tables, plan = read_tables(spark, store_dir), _ingest_plan(spark, store_dir)
    everything = ingest.with_planned(tables, plan)
    return profiles.totals_as_known(trends.title_run_totals(everything, everything.crawl_runs),
                                    profiles.title_versions(tables.titles, plan.records))


@published
def ingest_batch(spark: SparkSession, store_dir: str) -> DataFrame:
    """Ingests all capture runs into a new layered store; rows appended and rejected per table and run."""
    store = LayeredStore(spark, store_dir, scratch_path(spark, "store"))
    return ingest.ingest_batch(spark, store, read_captures(spark, store_dir))


# --- streaming ------------------------------------------------------------------------

def _static_tables(spark: SparkSession, store_dir: str):
    return read_tables(spark, store_dir)


@published
def run_totals_stream(spark: SparkSession, store_dir: str) -> DataFrame:
    """Streams the counter table through the per-run totals job and returns the maintained totals."""
    work = scratch_path(spark, "run_totals_stream")
    stream = file_stream(spark, table_path(store_dir, "listing_stats"), LISTING_STATS)
    stats_stream.start_run_totals(spark, stream, _static_tables(spark, store_dir), work,
                                  f"{work}/_checkpoint").awaitTermination()
    return stats_stream.run_totals(spark, work)


@published
def report_stream(spark: SparkSession, store_dir: str) -> DataFrame:
    """Streams the counter table through the report publisher and returns the last published bundle."""
    work = scratch_path(spark, "report_stream")
    tables = _static_tables(spark, store_dir)
    published_at = windows.resolve_as_of(tables.crawl_runs, None)
    stream = file_stream(spark, table_path(store_dir, "listing_stats"), LISTING_STATS)
    stats_stream.start_report_stream(spark, stream, tables, work, f"{work}/_checkpoint",
                                     published_at).awaitTermination()
    return stats_stream.published_reports(spark, work)


@published
def capture_stream_observations(spark: SparkSession, store_dir: str) -> DataFrame:
    """Streams the captures through the page parser and returns the maintained counters."""
    work = scratch_path(spark, "capture_stream")
    stream = file_stream(spark, table_path(store_dir, "captures"), CAPTURES)
    capture_stream.start_capture_observations(spark, stream, read_tables(spark, store_dir).crawl_runs, work,
                                              f"{work}/_checkpoint").awaitTermination()
    return capture_stream.capture_observations(spark, work)


@published
def ingest_stream(spark: SparkSession, store_dir: str) -> DataFrame:
    """Streams the captures into a new layered store and returns the counter rows it appended."""
    work = scratch_path(spark, "ingest_stream")
    store = LayeredStore(spark, store_dir, f"{work}/store")
    stream = file_stream(spark, table_path(store_dir, "captures"), CAPTURES)
    capture_stream.start_ingest_stream(spark, stream, store, f"{work}/state", f"{work}/_checkpoint").awaitTermination()
    capture_stream.flush_ingest(spark, store, f"{work}/state")
    return store.appended("listing_stats").select("listing_id", "run_id", "supply", "demand")


@published
def surge_alerts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Streams the counter table through the surge alerts and returns all alerts."""
    work = scratch_path(spark, "surge_alerts")
    tables = read_tables(spark, store_dir)
    stream = file_stream(spark, table_path(store_dir, "listing_stats"), LISTING_STATS)
    alerts.start_surge_alerts(spark, stream, tables, work, f"{work}/_checkpoint").awaitTermination()
    return alerts.current_alerts(spark, tables.crawl_runs, work)


# --- learned views --------------------------------------------------------------------

@published
def popularity_forecast(spark: SparkSession, store_dir: str) -> DataFrame:
    """Forecast mean popularity over the next 24 hours for every title of the current window."""
    return models.popularity_forecast(read_tables(spark, store_dir))


@published
def forecast_accuracy(spark: SparkSession, store_dir: str) -> DataFrame:
    """Backtests the forecast on the last seven days; also writes its error beside the naive one's."""
    rows = measured(models.forecast_accuracy(read_tables(spark, store_dir)), "forecast_accuracy")
    out = scratch_path(spark, "forecast_errors")
    models.forecast_errors(rows).write.json(out)
    log.info("forecast errors written to %s", out)
    return rows


@published
def title_linker(spark: SparkSession, store_dir: str) -> DataFrame:
    """Suggested titles for listings stored without a catalogue link."""
    tables = read_tables(spark, store_dir)
    return models.title_linker(tables.listings, tables.titles)


@published
def popularity_shapes(spark: SparkSession, store_dir: str) -> DataFrame:
    """Titles grouped by the shape of their early popularity curve."""
    return models.popularity_shapes(read_tables(spark, store_dir))
