"""Why and when a title's popularity moved: listings behind a change, and lasting shifts of level."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptrends.functions.exact import rounded_mean, rounded_mean_difference
from snaptrends.operators.history import daily_title_means
from snaptrends.operators.trends import linked_rows, title_deltas
from snaptrends.operators.windows import CURRENT, DAY, PRIOR, period_runs, resolve_as_of
from snaptrends.sources.store import Tables


def delta_drivers(tables: Tables, as_of: dt.datetime | None = None, span: dt.timedelta = DAY) -> DataFrame:
    """Each title's change between the windows, split by listings that arrived, went and stayed.

    A listing's part in a window is its summed counters over the runs that observed the title.
    ``driver`` is the listing whose part changed most, the smaller id winning ties; changes are
    compared as whole numbers over the title's common denominator, so ties are exact.
    """
    as_of = resolve_as_of(tables.crawl_runs, as_of)
    rows = linked_rows(tables, period_runs(tables.crawl_runs, as_of, span), ("period",))
    total = F.col("supply").cast("bigint") + F.col("demand")
    part = lambda period: F.sum(F.when(F.col("period") == period, total))
    listings = rows.groupBy("title_id", "listing_id").agg(part(CURRENT).alias("now"), part(PRIOR).alias("before"))
    deltas = title_deltas(tables, as_of, span).select("title_id", "delta", "cur_runs", "prior_runs")
    # A null sum means that the listing wasn't seen in the window.
    now, before = (F.coalesce(c, F.lit(0)).cast("decimal(38,0)") for c in ("now", "before"))
    change = F.abs(now * F.col("prior_runs") - before * F.col("cur_runs"))
    both = F.col("now").isNotNull() & F.col("before").isNotNull()
    share = lambda rows, column, runs: F.coalesce(F.sum(F.when(rows, F.col(column))), F.lit(0)) / F.first(runs)
    moved = listings.join(deltas, "title_id").groupBy("title_id").agg(
        F.first("delta").alias("delta"), F.first("cur_runs").alias("cur_runs"), F.first("prior_runs").alias("prior_runs"),
        share(F.col("before").isNull(), "now", "cur_runs").alias("arrived"),
        share(F.col("now").isNull(), "before", "prior_runs").alias("gone"),
        share(both, "now", "cur_runs").alias("stayed"), share(both, "before", "prior_runs").alias("stayed_prior"),
        F.max(F.struct(change.alias("change"), (-F.col("listing_id")).alias("id"), F.coalesce("now", F.lit(0)).alias("now"),
                       F.coalesce("before", F.lit(0)).alias("before"))).alias("most"))
    return (moved.withColumn("now", F.col("most.now")).withColumn("before", F.col("most.before"))
            .select("title_id", "delta", "arrived", "gone", "stayed", "stayed_prior", (-F.col("most.id")).alias("driver"),
                    rounded_mean_difference("now", "cur_runs", "before", "prior_runs").alias("driver_change")))


def steady_stretches(values: np.ndarray, penalty: float) -> list[tuple[int, int]]:
    """First and last place of each stretch in the cheapest split of a series.

    A stretch costs the squared deviations from its mean, plus the penalty.  The best split up to
    each place is built from those that end earlier, so no split is overlooked.
    """
    values = values - values.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (values, values * values))
    best, start = np.zeros(len(values) + 1), np.zeros(len(values) + 1, int)
    for end in range(1, len(values) + 1):
        first = np.arange(end)
        spread = squares[end] - squares[first] - (sums[end] - sums[first]) ** 2 / (end - first)
        costs = best[:end] + np.maximum(spread, 0) + penalty
        start[end] = costs.argmin()
        best[end] = costs[start[end]]
    out, end = [], len(values)
    while end:
        out.append((int(start[end]), end - 1))
        end = start[end]
    return out[::-1]


def _stretches(penalty: float) -> Callable:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for title_id, days in zip(frame["title_id"], frame["days"]):
                totals = np.array([d["total"] for d in days], np.int64)
                for first, last in steady_stretches(np.log1p(np.maximum(totals, 0)), penalty):
                    rows.append((title_id, days[first]["day"], days[last]["day"], last - first + 1, int(totals[first:last + 1].sum())))
            yield pd.DataFrame(rows, columns=["title_id", "from_day", "to_day", "days", "total"])
    return run


def level_shifts(tables: Tables, penalty: float = 2.0) -> DataFrame:
    """Stretches of days on which each title's popularity kept its level.

    Series hold at most one entry a day, so each fits a row however many listings the title has.
    """
    series = daily_title_means(tables).groupBy("title_id").agg(F.sort_array(F.collect_list(F.struct("day", "total"))).alias("days"))
    found = series.mapInPandas(_stretches(penalty), "title_id bigint, from_day date, to_day date, days bigint, total bigint")
    found = found.withColumn("level", rounded_mean("total", "days"))
    before = F.lag("level").over(Window.partitionBy("title_id").orderBy("from_day"))
    return found.select("title_id", "from_day", "to_day", "days", "level", before.alias("prior_level"))
