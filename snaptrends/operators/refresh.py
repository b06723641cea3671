"""Which titles need fresh metadata, and applying a refresh.

A title's ``run_id`` is the run of its last successful metadata refresh (or of its
first store).  It is stale when that run is more than ``ttl`` older than ``as_of``.
Only stale titles still listed in the newest run are queued, oldest refresh first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrends.functions.text import ntz_literal
from snaptrends.operators.ranking import top_ranked
from snaptrends.operators.windows import WEEK, resolve_as_of
from snaptrends.sources.store import Tables


def newest_run_id(crawl_runs: DataFrame):
    """The greatest registered ``run_id`` (whether or not it has counters)."""
    return crawl_runs.agg(F.max("run_id").alias("m")).first()["m"]


def latest_titles(tables: Tables) -> DataFrame:
    """Distinct title ids (NULL included) of listings counted in the newest registered run.

    The run id is a literal, so the filter reaches the ``listing_stats`` scan.
    """
    newest = newest_run_id(tables.crawl_runs)
    if newest is None:
        return tables.listings.select("title_id").limit(0)
    seen = tables.listing_stats.where(F.col("run_id") == F.lit(newest)).select("listing_id")
    return (seen.join(tables.listings.select("listing_id", "title_id"), "listing_id")
            .select("title_id").distinct())


def stale_titles(tables: Tables, as_of: dt.datetime | None = None, ttl: dt.timedelta = WEEK) -> DataFrame:
    """Titles last refreshed strictly before ``as_of - ttl``, with that run's time."""
    as_of = resolve_as_of(tables.crawl_runs, as_of)
    old_runs = (tables.crawl_runs.where(F.col("taken_at") < ntz_literal(as_of - ttl))
                .select("run_id", F.col("taken_at").alias("refreshed_at")))
    return (tables.titles.select("title_id", "run_id")
            .join(old_runs, "run_id")
            .select("title_id", "run_id", "refreshed_at"))


def refresh_queue(tables: Tables, as_of: dt.datetime | None = None, ttl: dt.timedelta = WEEK,
                  k: int | None = 10) -> DataFrame:
    """Up to ``k`` stale titles listed in the newest run, oldest refresh first, then title id."""
    listed = latest_titles(tables).where(F.col("title_id").isNotNull())
    queue = stale_titles(tables, as_of, ttl).join(listed, "title_id", "left_semi")
    order = [F.col("refreshed_at").asc(), F.col("title_id").asc()]
    return top_ranked(queue.select("title_id", "refreshed_at"), order, k)
