"""Trailing-window popularity: totals, means, top titles, deltas and newcomers.

Counters are gauges.  Within one run a title's popularity is the sum of its
listings' counters (``supply``, ``demand`` and ``total = supply + demand``); across
runs the sums are averaged over the runs in which the title was observed (a missing
run is not a zero), and every mean is rounded exactly, halves away from zero.

Plan shape, shared by all reports:

1. the runs of the window(s) are a handful of rows and are broadcast (after a count
   check) into the scan of ``listing_stats``, so only window rows are read;
2. the window rows join ``listings`` on ``listing_id`` (the one large shuffle);
3. identical repeated rows are dropped on the join's partitioning (no new shuffle);
4. rows are summed per (title, run) with map-side partial aggregation, which keeps a
   hot title or a huge run from landing in one task;
5. only then are titles checked against ``titles`` - on aggregated rows, so a title
   linked by a third of all listings costs one row, not a third of the data.  Reports over
   the whole history check the listings instead, before they meet any counter row.

One aggregation yields both windows' sums and counts per title, so deltas and
newcomers need no join between the two windows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrends.functions.exact import rounded_mean, rounded_mean_difference
from snaptrends.operators.ranking import top_ranked
from snaptrends.operators.sizing import bounded_broadcast, run_bounds
from snaptrends.operators.windows import CURRENT, DAY, PRIOR, current_window, period_runs, prior_window, resolve_as_of
from snaptrends.schemas import TITLE_ATTRIBUTES
from snaptrends.sources.store import Tables

TITLE_COLUMNS = TITLE_ATTRIBUTES + ["run_id"]


def rows_of_runs(stats: DataFrame, runs: DataFrame) -> DataFrame:
    """Counter rows of the given runs, joined with the other columns of ``runs``."""
    low, high = run_bounds(runs)
    if low is not None:
        # Redundant with the join, but a literal range reaches the Parquet scan and
        # skips row groups and run partitions outside the window.
        stats = stats.where(F.col("run_id").between(low, high))
    return stats.join(runs, "run_id")


def linked_rows(tables: Tables, runs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Distinct counter rows of the given runs whose listing has a title id.

    ``runs`` holds ``run_id`` plus the ``carry`` columns, which are copied onto each
    row.  The title id is not yet checked against ``titles``.
    """
    stats = rows_of_runs(tables.listing_stats, runs.select("run_id", *carry))
    links = tables.listings.where(F.col("title_id").isNotNull()).select("listing_id", "title_id")
    return stats.join(links, "listing_id").distinct()


def title_run_totals(tables: Tables, runs: DataFrame, carry: tuple[str, ...] = (),
                     whole_history: bool = False) -> DataFrame:
    """``(title_id, run_id, *carry, supply, demand, total)``: 64-bit sums per title and run.

    Titles are checked on the sums of a few runs, but for the ``whole_history`` on the listings,
    which are far fewer than its sums.
    """
    known = tables.titles.select("title_id")
    if whole_history:
        # Listings pass the hashed ids one by one, so that many listings of one title need no memory.
        listings = tables.listings.join(known.hint("shuffle_hash"), "title_id", "left_semi")
        tables = tables.with_tables(listings=listings)
    rows = linked_rows(tables, runs, carry)
    totals = (rows.groupBy("title_id", "run_id", *carry)
              .agg(F.sum(F.col("supply").cast("bigint")).alias("supply"),
                   F.sum(F.col("demand").cast("bigint")).alias("demand")))
    if not whole_history:
        totals = totals.join(known, "title_id", "left_semi")
    return (totals.withColumn("total", F.col("supply") + F.col("demand"))
            .select("title_id", "run_id", *carry, "supply", "demand", "total"))


def linked_stats(tables: Tables) -> DataFrame:
    """Every distinct counter row of a linked listing with its title id and run time.

    Unlinked listings, unknown listings, unknown titles and unknown runs drop out.
    """
    rows = linked_rows(tables, tables.crawl_runs.select("run_id", "taken_at"), ("taken_at",))
    return (rows.join(tables.titles.select("title_id"), "title_id", "left_semi")
            .select("title_id", "listing_id", "run_id", "taken_at", "supply", "demand"))


def current_totals(tables: Tables, as_of: dt.datetime | None = None, span: dt.timedelta = DAY) -> DataFrame:
    """Per title and current-window run, the summed supply, demand and total."""
    return title_run_totals(tables, current_window(tables.crawl_runs, as_of, span))


def prior_totals(tables: Tables, as_of: dt.datetime | None = None, span: dt.timedelta = DAY) -> DataFrame:
    """Per title and prior-window run, the summed supply, demand and total."""
    return title_run_totals(tables, prior_window(tables.crawl_runs, as_of, span))


def period_summary(tables: Tables, as_of: dt.datetime | None = None, span: dt.timedelta = DAY,
                   with_prior: bool = True) -> DataFrame:
    """Per title: run counts and sums of both windows in one aggregation.

    Columns ``title_id, cur_runs, cur_supply, cur_demand, cur_total, prior_runs,
    prior_sum``; a window where the title was not observed has 0 runs.
    """
    as_of = resolve_as_of(tables.crawl_runs, as_of)
    runs = period_runs(tables.crawl_runs, as_of, span)
    if not with_prior:
        runs = runs.where(F.col("period") == CURRENT)
    totals = title_run_totals(tables, runs, ("period",))
    cur = F.col("period") == CURRENT
    prior = F.col("period") == PRIOR

    def sum_if(cond, col):
        return F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0)).cast("bigint")

    return totals.groupBy("title_id").agg(
        F.count(F.when(cur, 1)).alias("cur_runs"),
        sum_if(cur, "supply").alias("cur_supply"),
        sum_if(cur, "demand").alias("cur_demand"),
        sum_if(cur, "total").alias("cur_total"),
        F.count(F.when(prior, 1)).alias("prior_runs"),
        sum_if(prior, "total").alias("prior_sum"),
    )


def _means(summary: DataFrame) -> DataFrame:
    return (summary.where(F.col("cur_runs") > 0)
            .withColumn("supply", rounded_mean("cur_supply", "cur_runs"))
            .withColumn("demand", rounded_mean("cur_demand", "cur_runs"))
            .withColumn("total", rounded_mean("cur_total", "cur_runs")))


def _deltas(summary: DataFrame) -> DataFrame:
    return (summary.where((F.col("cur_runs") > 0) & (F.col("prior_runs") > 0))
            .withColumn("prior_total", rounded_mean("prior_sum", "prior_runs"))
            .withColumn("total", rounded_mean("cur_total", "cur_runs"))
            .withColumn("delta", rounded_mean_difference("cur_total", "cur_runs", "prior_sum", "prior_runs")))


def window_means(tables: Tables, as_of: dt.datetime | None = None, span: dt.timedelta = DAY) -> DataFrame:
    """Per title, the rounded means of its per-run supply, demand and total (current window)."""
    return _means(period_summary(tables, as_of, span, with_prior=False)).select(
        "title_id", "supply", "demand", "total")


def _by_total():
    return [F.col("total").desc(), F.col("title_id").asc()]


def top_titles(tables: Tables, as_of: dt.datetime | None = None, k: int | None = 10,
               span: dt.timedelta = DAY) -> DataFrame:
    """The ``k`` titles with the highest rounded mean total, ties by smaller title id."""
    means = window_means(tables, as_of, span)
    return top_ranked(means, _by_total(), k).select("title_id", "supply", "demand", "total", "rank")


def title_deltas(tables: Tables, as_of: dt.datetime | None = None, span: dt.timedelta = DAY) -> DataFrame:
    """For titles seen in both windows, the rounded change with the sums and run counts behind it."""
    return _deltas(period_summary(tables, as_of, span))


def period_delta(tables: Tables, as_of: dt.datetime | None = None, span: dt.timedelta = DAY) -> DataFrame:
    """For titles seen in both windows: rounded prior and current means and the rounded change."""
    return title_deltas(tables, as_of, span).select("title_id", "prior_total", "total", "delta")


def _with_title_columns(top: DataFrame, titles: DataFrame) -> DataFrame:
    """Attach the stored title columns to a top-k result (broadcast: at most k rows)."""
    return titles.select("title_id", *TITLE_COLUMNS).join(bounded_broadcast(top), "title_id")


def leaderboard(tables: Tables, as_of: dt.datetime | None = None, k: int | None = 10,
                span: dt.timedelta = DAY, summary: DataFrame | None = None) -> DataFrame:
    """Top ``k`` titles by current mean total that also have a prior-window mean.

    The limit comes first: a top title without prior data is dropped and not
    replaced, so there may be fewer than ``k`` rows.
    """
    summary = summary if summary is not None else period_summary(tables, as_of, span)
    means = _means(summary)
    top = means if k is None else means.orderBy(*_by_total()).limit(k)
    kept = (_deltas(top).select("title_id", "total", "supply", "demand", "prior_total", "delta"))
    board = _with_title_columns(kept, tables.titles)
    ranked = top_ranked(board, _by_total(), k)
    return ranked.select("title_id", "total", "supply", "demand", *TITLE_COLUMNS, "prior_total", "delta", "rank")


def _delta_board(tables: Tables, as_of, k, span, rising: bool, summary: DataFrame | None = None) -> DataFrame:
    summary = summary if summary is not None else period_summary(tables, as_of, span)
    deltas = _deltas(summary).select("title_id", "prior_total", "total", "delta")
    order = [F.col("delta").desc() if rising else F.col("delta").asc(), F.col("title_id").asc()]
    top = top_ranked(deltas, order, k)
    board = _with_title_columns(top, tables.titles)
    return board.select("title_id", "prior_total", "total", "delta", *TITLE_COLUMNS, "rank")


def rising_titles(tables: Tables, as_of: dt.datetime | None = None, k: int = 10,
                  span: dt.timedelta = DAY, summary: DataFrame | None = None) -> DataFrame:
    """The ``k`` titles with the largest change in mean total (sign ignored), with metadata."""
    return _delta_board(tables, as_of, k, span, rising=True, summary=summary)


def falling_titles(tables: Tables, as_of: dt.datetime | None = None, k: int = 10,
                   span: dt.timedelta = DAY, summary: DataFrame | None = None) -> DataFrame:
    """The ``k`` titles with the smallest change in mean total (sign ignored), with metadata."""
    return _delta_board(tables, as_of, k, span, rising=False, summary=summary)


def newcomers(tables: Tables, as_of: dt.datetime | None = None, k: int = 10,
              span: dt.timedelta = DAY) -> DataFrame:
    """Top ``k`` titles of the current window with no linked counters in the prior window.

    Sightings older than the prior window do not disqualify a title.
    """
    summary = period_summary(tables, as_of, span)
    fresh = (summary.where((F.col("cur_runs") > 0) & (F.col("prior_runs") == 0))
             .withColumn("total", rounded_mean("cur_total", "cur_runs"))
             .select("title_id", "total"))
    return top_ranked(fresh, _by_total(), k)


def newcomer_board(tables: Tables, as_of: dt.datetime | None = None, k: int = 10,
                   span: dt.timedelta = DAY) -> DataFrame:
    """:func:`newcomers` with the titles' stored columns."""
    top = newcomers(tables, as_of, k, span).drop("rank")
    board = _with_title_columns(top, tables.titles)
    return top_ranked(board, _by_total(), k).select("title_id", "total", *TITLE_COLUMNS, "rank")


def top_history(tables: Tables, as_of: dt.datetime | None = None, k: int = 10,
                span: dt.timedelta = DAY) -> DataFrame:
    """Per-run sums over the current window of the ``k`` most popular titles."""
    as_of = resolve_as_of(tables.crawl_runs, as_of)
    # A title's runs (at most those of the window) travel with its mean, so the facts are read once.
    titles = current_totals(tables, as_of, span).groupBy("title_id").agg(
        F.sum("total").alias("sum_total"), F.count(F.lit(1)).alias("runs"),
        F.collect_list(F.struct("run_id", "supply", "demand", "total")).alias("history"))
    top = (titles.select("title_id", "history", rounded_mean("sum_total", "runs").alias("total"))
           .orderBy(*_by_total()).limit(k))
    return top.select("title_id", F.inline("history"))
