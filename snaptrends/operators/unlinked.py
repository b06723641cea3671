"""Popular listings that no title report counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrends.functions.exact import rounded_mean
from snaptrends.operators.quality import listing_links
from snaptrends.operators.ranking import top_ranked
from snaptrends.operators.trends import rows_of_runs
from snaptrends.operators.windows import DAY, current_window
from snaptrends.sources.store import Tables


def unlinked_popular(tables: Tables, as_of: dt.datetime | None = None, k: int = 10,
                     span: dt.timedelta = DAY) -> DataFrame:
    """Top ``k`` listings of the current window whose counters reach no title report.

    ``reason`` is ``unknown listing``, ``no title`` or ``unknown title``; ``total`` is
    the rounded mean of supply + demand over the listing's observed current runs.
    Counters are reduced to one row per listing before the title lookup, so a title
    shared by many listings costs one lookup row per listing, not per counter.
    """
    runs = current_window(tables.crawl_runs, as_of, span).select("run_id")
    # Partitioned by listing once, for removing copies as well as for the sums.
    rows = rows_of_runs(tables.listing_stats, runs).repartition("listing_id").distinct()
    per_listing = rows.groupBy("listing_id").agg(
        F.sum(F.col("supply").cast("bigint") + F.col("demand").cast("bigint")).alias("sum_total"),
        F.count(F.lit(1)).alias("runs"))
    links = listing_links(tables).withColumn("known", F.lit(True))
    joined = per_listing.join(links, "listing_id", "left")
    reason = (F.when(F.col("known").isNull(), F.lit("unknown listing"))
              .when(F.col("title_id").isNull(), F.lit("no title"))
              .when(~F.col("linked"), F.lit("unknown title")))
    unlinked = (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
                .select("listing_id", "reason", rounded_mean("sum_total", "runs").alias("total")))
    return top_ranked(unlinked, [F.col("total").desc(), F.col("listing_id").asc()], k)
