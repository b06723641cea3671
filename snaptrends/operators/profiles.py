"""One record per catalogue title, and the history of its metadata."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptrends.functions.text import fit_text, text_too_long
from snaptrends.operators.history import daily_title_means
from snaptrends.operators.trends import rows_of_runs, window_means
from snaptrends.operators.windows import DAY, current_window, resolve_as_of
from snaptrends.schemas import TITLE_ATTRIBUTES
from snaptrends.sources.store import Tables


def title_versions(titles: DataFrame, records: DataFrame) -> DataFrame:
    """Every version of each title's metadata, with the runs between which it held.

    Sources are the stored row and the metadata ``records`` of later runs; a source equal to
    the one before it starts no version.  Records whose text doesn't fit the store are ignored.
    """
    stored = titles.select("title_id", F.col("run_id").alias("stored_run"))
    later = (records.where(~text_too_long(F.col("title")) & ~text_too_long(F.col("media_url")))
             .withColumns({c: fit_text(F.col(c)) for c in ("title", "media_url")})
             .join(stored, "title_id", "left")
             .where(F.col("stored_run").isNull() | (F.col("run_id") > F.col("stored_run"))))
    columns = ["title_id", "run_id", F.struct(*TITLE_ATTRIBUTES).alias("held")]
    by_run = Window.partitionBy("title_id").orderBy("run_id")
    versions = (titles.select(*columns).unionByName(later.select(*columns))
                .withColumn("before", F.lag("held").over(by_run))
                .where(~F.col("held").eqNullSafe(F.col("before"))))
    return versions.select(
        "title_id", F.row_number().over(by_run).alias("version"), "held.*",
        F.col("run_id").alias("from_run"), F.lead("run_id").over(by_run).alias("to_run"))


def totals_as_known(totals: DataFrame, versions: DataFrame) -> DataFrame:
    """Totals per title and run, each with the version of the metadata that held in its run.

    ``totals`` has ``title_id, run_id, supply, demand, total`` and ``versions`` the columns of
    :func:`title_versions`.  Both are laid on one line of runs for each title, on which the last
    version is carried forward, so no range of runs is joined: the work grows with the rows, not
    with versions times runs.  Runs before a title's first version have no metadata.
    """
    held = F.struct("version", *TITLE_ATTRIBUTES)
    changes = versions.select("title_id", F.col("from_run").alias("run_id"), held.alias("held"))
    line = Window.partitionBy("title_id").orderBy("run_id", F.col("held").isNull())
    return (totals.unionByName(changes, allowMissingColumns=True)
            .withColumn("known", F.last("held", ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, 0)))
            .where(F.col("held").isNull()).select("title_id", "run_id", "supply", "demand", "total", "known.*"))


def best_listings(tables: Tables, as_of: dt.datetime, k: int, span: dt.timedelta = DAY) -> DataFrame:
    """Per title, ``best``: its ``k`` listings with the greatest supply when last counted in the window."""
    runs = current_window(tables.crawl_runs, as_of, span).select("run_id", "taken_at")
    newest = (rows_of_runs(tables.listing_stats, runs).groupBy("listing_id")
              .agg(F.max(F.struct("taken_at", "run_id", "supply", "demand")).alias("last"))
              .select("listing_id", "last.supply", "last.demand"))
    linked = tables.listings.where(F.col("title_id").isNotNull()).select("listing_id", "title_id", "name", "size_bytes")
    order = Window.partitionBy("title_id").orderBy(F.col("supply").desc(), "listing_id")
    top = newest.join(linked, "listing_id").withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    placed = F.sort_array(F.collect_list(F.struct("place", F.struct(
        "listing_id", "name", "size_bytes", "supply", "demand").alias("listing"))))
    return top.groupBy("title_id").agg(placed.getField("listing").alias("best"))


def title_profiles(tables: Tables, as_of: dt.datetime | None = None, k: int = 10) -> DataFrame:
    """Each title with its metadata, current mean total, daily totals and best-supplied listings."""
    as_of = resolve_as_of(tables.crawl_runs, as_of)
    days = daily_title_means(tables).groupBy("title_id").agg(
        F.sort_array(F.collect_list(F.struct("day", "total"))).alias("days"))
    return (tables.titles.select("title_id", *TITLE_ATTRIBUTES)
            .join(window_means(tables, as_of).select("title_id", "total"), "title_id", "left")
            .join(days, "title_id", "left").join(best_listings(tables, as_of, k), "title_id", "left")
            .withColumns({c: F.coalesce(c, F.array()) for c in ("days", "best")}))
