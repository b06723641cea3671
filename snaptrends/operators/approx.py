"""Counting and quantile jobs meant for very large tables.

* ``title_listing_counts`` - distinct listings per title.  Each listing links at
  most one title, so the distinct count is exact at the cost of a sketch: the
  counter rows are reduced to distinct listing ids map-side, joined once to
  ``listings`` on the same partitioning, and counted per title with partial
  aggregation.  No per-title set or sketch is ever held in memory.
* ``supply_quantiles`` - per-run percentiles with ``percentile_approx``, whose
  mergeable summaries are built map-side, so a run holding a large share of all
  rows is still aggregated in parallel.
* ``approx_top_titles`` - the exact top titles; the exact plan is already a single
  partial aggregation per (title, run), so no error needs to be spent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrends.operators.trends import top_titles
from snaptrends.operators.windows import DAY
from snaptrends.sources.store import Tables

# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def title_listing_counts(tables: Tables) -> DataFrame:
    """``(title_id, listings)``: distinct listings with linked counters per title, whole history."""
    runs = tables.crawl_runs.select("run_id")
    counted = tables.listing_stats.join(runs, "run_id", "left_semi").select("listing_id").distinct()
    links = tables.listings.where(F.col("title_id").isNotNull()).select("listing_id", "title_id")
    per_title = counted.join(links, "listing_id").groupBy("title_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"))
    return per_title.join(tables.titles.select("title_id"), "title_id", "left_semi")


def supply_quantiles(tables: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per run: exact row count and approximate median and 90th percentile of both counters."""
    runs = tables.crawl_runs.select("run_id")
    best = F.max(F.struct("supply", "demand")).alias("best")
    rows = (tables.listing_stats.join(runs, "run_id", "left_semi")
            .groupBy("listing_id", "run_id").agg(best)
            .select("run_id", "best.supply", "best.demand"))
    qs = F.array(F.lit(0.5), F.lit(0.9))
    agg = rows.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("supply", qs, accuracy).alias("sq"),
        F.percentile_approx("demand", qs, accuracy).alias("dq"))
    return agg.select("run_id", "n",
                      F.col("sq")[0].cast("int").alias("supply_p50"), F.col("sq")[1].cast("int").alias("supply_p90"),
                      F.col("dq")[0].cast("int").alias("demand_p50"), F.col("dq")[1].cast("int").alias("demand_p90"))


def approx_top_titles(tables: Tables, as_of: dt.datetime | None = None, k: int = 10,
                      span: dt.timedelta = DAY) -> DataFrame:
    """The ``k`` most popular titles of the current window, ``(title_id, total, rank)``."""
    return top_titles(tables, as_of, k, span).select("title_id", "total", "rank")
