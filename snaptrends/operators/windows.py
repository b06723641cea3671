"""Trailing time windows over crawl runs.

The current window holds runs with ``taken_at > as_of - span`` and has no upper
bound; the prior window holds runs with ``as_of - 2*span < taken_at < as_of - span``.
Both edges are strict, so a run exactly ``span`` or ``2*span`` old is in neither
window, and a NULL ``taken_at`` never qualifies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrends.functions.text import ntz_literal

DAY = dt.timedelta(hours=24)
WEEK = dt.timedelta(days=7)

CURRENT, PRIOR = "current", "prior"


def latest_taken_at(crawl_runs: DataFrame) -> dt.datetime | None:
    """Greatest ``taken_at`` of the runs: the default ``as_of`` of every report."""
    return crawl_runs.agg(F.max("taken_at").alias("m")).first()["m"]


def resolve_as_of(crawl_runs: DataFrame, as_of: dt.datetime | None) -> dt.datetime:
    if as_of is None:
        as_of = latest_taken_at(crawl_runs)
        if as_of is None:
            raise ValueError("crawl_runs has no taken_at to default as_of to")
    return as_of


def current_window(crawl_runs: DataFrame, as_of: dt.datetime | None = None,
                   span: dt.timedelta = DAY) -> DataFrame:
    """Runs in the trailing window ending at ``as_of`` (no upper bound)."""
    as_of = resolve_as_of(crawl_runs, as_of)
    return (crawl_runs.where(F.col("taken_at") > ntz_literal(as_of - span))
            .select("run_id", "taken_at"))


def prior_window(crawl_runs: DataFrame, as_of: dt.datetime | None = None,
                 span: dt.timedelta = DAY) -> DataFrame:
    """Runs in the window of length ``span`` before the current window (strict edges)."""
    as_of = resolve_as_of(crawl_runs, as_of)
    return (crawl_runs.where((F.col("taken_at") > ntz_literal(as_of - 2 * span))
                             & (F.col("taken_at") < ntz_literal(as_of - span)))
            .select("run_id", "taken_at"))


def period_runs(crawl_runs: DataFrame, as_of: dt.datetime, span: dt.timedelta = DAY) -> DataFrame:
    """``(run_id, period)`` for every run in the current or prior window."""
    ts = F.col("taken_at")
    period = (F.when(ts > ntz_literal(as_of - span), F.lit(CURRENT))
              .when((ts > ntz_literal(as_of - 2 * span)) & (ts < ntz_literal(as_of - span)), F.lit(PRIOR)))
    return (crawl_runs.where(ts > ntz_literal(as_of - 2 * span))
            .select("run_id", period.alias("period"))
            .where(F.col("period").isNotNull()))


def run_freshness(crawl_runs: DataFrame, now: dt.datetime, stale_minutes: int = 60) -> DataFrame:
    """Age of every run at ``now`` in whole minutes (halves up) and whether it is stale.

    ``age_minutes = floor((ms + 30000) / 60000)`` of the millisecond difference, so a
    run counts as stale from 59 min 30 s on.
    """
    ms = F.timestamp_diff("MILLISECOND", F.col("taken_at"), ntz_literal(now))
    age = F.floor((ms + F.lit(30000)) / F.lit(60000)).cast("bigint")
    return (crawl_runs.where(F.col("taken_at").isNotNull())
            .select("run_id", "taken_at", age.alias("age_minutes"))
            .withColumn("is_stale", F.col("age_minutes") >= stale_minutes))
