"""A listing's counters compared with its own earlier and later ones.

A sighting is a listing's counter row in one run.  All rows of a listing meet in one task:
at most one per run, however many listings a run holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptrends.functions.exact import rounded_mean
from snaptrends.operators.windows import DAY
from snaptrends.sources.store import Tables


def mended_stats(listing_stats: DataFrame, floor: int = 10) -> DataFrame:
    """One row per listing and run, with false zeros replaced and marked.

    A counter of 0 is false when those of the listing's previous and next sighting are both at
    least ``floor``: the page's number couldn't be read.  It becomes their mean, halves up.
    """
    rows = listing_stats.repartition("listing_id").dropDuplicates(["listing_id", "run_id"])
    sightings = Window.partitionBy("listing_id").orderBy("run_id")

    def mean_around(name: str) -> Column:
        before, after = F.lag(name).over(sightings), F.lead(name).over(sightings)
        false_zero = (F.col(name) == 0) & (before >= floor) & (after >= floor)
        return F.when(false_zero, F.floor((before.cast("bigint") + after + 1) / 2).cast("int"))

    mended = rows.select("*", mean_around("supply").alias("new_supply"), mean_around("demand").alias("new_demand"))
    return mended.select(
        "listing_id", "run_id", F.coalesce("new_supply", "supply").alias("supply"),
        F.coalesce("new_demand", "demand").alias("demand"),
        F.col("new_supply").isNotNull().alias("supply_mended"), F.col("new_demand").isNotNull().alias("demand_mended"))


def counter_surges(tables: Tables, factor: int = 3, floor: int = 100, span: dt.timedelta = DAY) -> DataFrame:
    """Sightings whose total is at least ``floor`` and ``factor`` times the listing's usual total.

    ``usual`` is the rounded mean total of the listing's ``sightings`` within ``span`` before,
    both ends excluded; the comparison uses the exact mean.  Listings without a title stay.
    """
    runs = tables.crawl_runs.where(F.col("taken_at").isNotNull()).select(
        "run_id", F.unix_micros(F.col("taken_at").cast("timestamp")).alias("at"))
    rows = (tables.listing_stats.join(runs, "run_id").repartition("listing_id").distinct()
            .withColumn("total", F.col("supply").cast("bigint") + F.col("demand")))
    past = Window.partitionBy("listing_id").orderBy("at").rangeBetween(1 - span // dt.timedelta(microseconds=1), -1)
    surges = (rows.withColumn("past_total", F.sum("total").over(past))
              .withColumn("sightings", F.count(F.lit(1)).over(past))
              .where((F.col("sightings") > 0) & (F.col("total") >= floor)
                     & (F.col("total") * F.col("sightings") >= F.col("past_total") * factor)))
    return surges.join(tables.listings.select("listing_id", "title_id"), "listing_id", "left").select(
        "listing_id", "run_id", "title_id", "total", rounded_mean("past_total", "sightings").alias("usual"), "sightings")
