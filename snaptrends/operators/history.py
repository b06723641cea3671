"""Reports recomputed as of every stored run, and whole-history trend tables.

Moments are the distinct times of runs, numbered from 1; reports as of one moment are equal.  A
run belongs to the windows of consecutive moments, so it enters each window at one and leaves it
at another; these numbers are worked out once for each run, on ``crawl_runs`` alone.  A title's run
totals are then added where their run enters and taken away where it leaves: running sums over
these few changes are the sums of every window, and hold until the next change.  So totals are
never copied to all the windows that contain them, and only reports have a row for each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptrends.operators.sizing import bounded_broadcast, dealt_for_fan_out
from snaptrends.functions.exact import rounded_mean, rounded_mean_difference
from snaptrends.operators.trends import title_run_totals
from snaptrends.operators.windows import CURRENT, DAY, PRIOR
from snaptrends.sources.store import Tables

NEXT = "next"


def report_sequence(crawl_runs: DataFrame) -> DataFrame:
    """``(as_of_run, report_no, moment)``: reports numbered 1.. by (taken_at, run_id), and their moments.

    ``crawl_runs`` has one row per run, a dimension of the crawl schedule, so one
    ordered window over it is cheap.
    """
    return crawl_runs.where(F.col("taken_at").isNotNull()).select(
        F.col("run_id").alias("as_of_run"),
        F.row_number().over(Window.orderBy("taken_at", "run_id")).cast("bigint").alias("report_no"),
        F.dense_rank().over(Window.orderBy("taken_at")).cast("bigint").alias("moment"))


def window_edges(crawl_runs: DataFrame, span: dt.timedelta = DAY) -> DataFrame:
    """The first moments at which each run belongs to a window, and no longer does.

    Only runs with ``taken_at <= as_of`` are visible: ``current`` holds ``as_of - span < taken_at``
    and ``prior`` holds ``as_of - 2*span < taken_at < as_of - span``.  ``next`` holds
    ``as_of < taken_at <= as_of + span`` (the period a forecast made at ``as_of`` is about) and
    ends where ``current`` begins.
    """
    at = F.unix_micros(F.col("taken_at").cast("timestamp"))
    runs = crawl_runs.where(F.col("taken_at").isNotNull()).select("run_id", at.alias("at"))
    before = F.lag("at").over(Window.orderBy("at"))
    runs = runs.withColumn("new", F.when(before == F.col("at"), 0).otherwise(1))
    length = span // dt.timedelta(microseconds=1)

    def moment(later: int) -> Column:
        """The first moment at least so many microseconds later than the run."""
        earlier = Window.orderBy("at").rangeBetween(Window.unboundedPreceding, later - 1)
        return F.coalesce(F.sum("new").over(earlier), F.lit(0)) + 1

    return runs.select("run_id", moment(-length).alias("next_from"), moment(0).alias("current_from"),
                       moment(length).alias("current_to"), moment(length + 1).alias("prior_from"),
                       moment(2 * length).alias("prior_to"))


def _changes(with_prior: bool, with_next: bool) -> Column:
    """What a run changes: moments, each with 1 or -1 for the windows that it enters or leaves there."""
    def change(moment: str, **steps: int) -> Column:
        return F.struct(F.col(moment).alias("moment"), *[F.lit(steps.get(p, 0)).alias(p) for p in (CURRENT, PRIOR, NEXT)])

    changes = [change("current_from", current=1, next=-int(with_next)), change("current_to", current=-1)]
    if with_prior:
        changes += [change("prior_from", prior=1), change("prior_to", prior=-1)]
    if with_next:
        changes.append(change("next_from", next=1))
    return F.array(*changes)


def window_sums(tables: Tables, span: dt.timedelta = DAY, with_prior: bool = True, with_next: bool = False) -> DataFrame:
    """Per title counted in the current window: run counts and sums of the windows as of every moment.

    One row stands for the moments ``first`` to ``last``, between which no sum changes.  The
    totals are partitioned on ``title_id`` once, and all that follows stays in these tasks.  A title
    has at most one total per run, so no title overloads a task however many listings link it.
    """
    runs = tables.crawl_runs.where(F.col("taken_at").isNotNull())
    totals = dealt_for_fan_out(title_run_totals(tables, runs, whole_history=True), "title_id", tables.listing_stats)
    # One row per run, a dimension of the crawl schedule.
    edges = bounded_broadcast(window_edges(tables.crawl_runs, span))
    line = Window.partitionBy("title_id").orderBy("moment")
    so_far = line.rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def runs(period: str) -> Column:
        return F.sum(period).over(so_far)

    def total(period: str) -> Column:
        return F.coalesce(F.sum(F.col(period) * F.col("total")).over(so_far), F.lit(0))

    # Each total becomes several changes, which the windows sort much faster when their titles lie together.
    dated = totals.join(edges, "run_id").sortWithinPartitions("title_id")
    sums = dated.select("title_id", "total", F.inline(_changes(with_prior, with_next))).select(
        "title_id", F.col("moment").alias("first"), (F.lead("moment").over(line) - 1).alias("last"),
        runs(CURRENT).alias("cur_runs"), total(CURRENT).alias("cur_total"),
        runs(PRIOR).alias("prior_runs"), total(PRIOR).alias("prior_sum"),
        runs(NEXT).alias("next_runs"), total(NEXT).alias("next_sum"))
    return sums.where((F.col("cur_runs") > 0) & (F.col("first") <= F.col("last")))


def _each_moment(sums: DataFrame) -> DataFrame:
    """A row for every ``moment`` that a row stands for."""
    return sums.withColumn("moment", F.explode(F.sequence("first", "last"))).drop("first", "last")


def _with_runs(reports: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """The reports of every moment for each run of that moment."""
    return reports.join(bounded_broadcast(report_sequence(crawl_runs)), "moment")


def _top_per_run(sums: DataFrame, k: int) -> DataFrame:
    """Top ``k`` titles per moment by rounded current mean total, ties by title id.

    ``row_number() <= k`` over a per-moment window is planned as a window group limit,
    which keeps only k rows per moment on the map side before the shuffle.
    """
    means = _each_moment(sums.withColumn("total", rounded_mean("cur_total", "cur_runs")))
    w = Window.partitionBy("moment").orderBy(F.col("total").desc(), F.col("title_id").asc())
    return means.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_reports(tables: Tables, k: int = 10, span: dt.timedelta = DAY) -> DataFrame:
    """``(as_of_run, report_no, title_id, total, rank)``: the top titles as of every run."""
    top = _top_per_run(window_sums(tables, span, with_prior=False), k)
    return _with_runs(top, tables.crawl_runs).select("as_of_run", "report_no", "title_id", "total", "rank")


def leaderboard_history(tables: Tables, k: int = 10, span: dt.timedelta = DAY) -> DataFrame:
    """The leaderboard as of every stored run: top ``k`` by current mean, kept if seen in the prior window."""
    top = _top_per_run(window_sums(tables, span), k).where(F.col("prior_runs") > 0)
    scored = (top.withColumn("prior_total", rounded_mean("prior_sum", "prior_runs"))
              .withColumn("delta", rounded_mean_difference("cur_total", "cur_runs", "prior_sum", "prior_runs")))
    w = Window.partitionBy("moment").orderBy(F.col("total").desc(), F.col("title_id").asc())
    return (_with_runs(scored.withColumn("rank", F.row_number().over(w)), tables.crawl_runs)
            .select("as_of_run", "title_id", "total", "prior_total", "delta", "rank"))


def delta_history(tables: Tables, span: dt.timedelta = DAY) -> DataFrame:
    """Every title's change in mean total, as of every stored run."""
    both = window_sums(tables, span).where(F.col("prior_runs") > 0)
    deltas = both.select(
        "first", "last", "title_id",
        rounded_mean("prior_sum", "prior_runs").alias("prior_total"),
        rounded_mean("cur_total", "cur_runs").alias("total"),
        rounded_mean_difference("cur_total", "cur_runs", "prior_sum", "prior_runs").alias("delta"),
    )
    return _with_runs(_each_moment(deltas), tables.crawl_runs).select("as_of_run", "title_id", "prior_total", "total", "delta")


def title_rank_moves(tables: Tables, k: int = 10, span: dt.timedelta = DAY) -> DataFrame:
    """Each title's top-k rank in every report but the first, with its rank in the report before."""
    reports = top_reports(tables, k, span)
    previous = reports.select((F.col("report_no") + 1).alias("report_no"), "title_id",
                              F.col("rank").alias("prev_rank"))
    moves = (reports.where(F.col("report_no") > 1)
             .join(previous, ["report_no", "title_id"], "left")
             .select("as_of_run", "title_id", "rank", "prev_rank"))
    return moves.withColumn("move", F.col("prev_rank") - F.col("rank")).select(
        "as_of_run", "title_id", F.col("rank").cast("int"), F.col("prev_rank").cast("int"),
        F.col("move").cast("int"))


def top_streaks(tables: Tables, k: int = 10, span: dt.timedelta = DAY) -> DataFrame:
    """Per title ever in the top ``k``: reports, longest consecutive streak, its start, best rank.

    Consecutive reports are found with the gaps-and-islands rule: within one title,
    ``report_no - row_number()`` is constant along a streak.
    """
    reports = top_reports(tables, k, span)
    by_title = Window.partitionBy("title_id").orderBy("report_no")
    islands = reports.withColumn("island", F.col("report_no") - F.row_number().over(by_title))
    streaks = (islands.groupBy("title_id", "island")
               .agg(F.count(F.lit(1)).alias("length"), F.min("report_no").alias("start_no"),
                    F.min_by("as_of_run", "report_no").alias("start_run")))
    best = F.max(F.struct(F.col("length"), (-F.col("start_no")).alias("neg_start"), F.col("start_run")))
    longest = streaks.groupBy("title_id").agg(best.alias("best"))
    totals = reports.groupBy("title_id").agg(F.count(F.lit(1)).alias("reports"), F.min("rank").alias("best_rank"))
    return (totals.join(longest, "title_id")
            .select("title_id", F.col("reports").cast("bigint"), F.col("best.length").cast("bigint").alias("longest"),
                    F.col("best.start_run").alias("first_run"), F.col("best_rank").cast("int")))


def daily_title_means(tables: Tables) -> DataFrame:
    """Each title's rounded mean run totals per calendar day (UTC) over the whole history."""
    runs = tables.crawl_runs.where(F.col("taken_at").isNotNull()).select("run_id", F.to_date("taken_at").alias("day"))
    totals = title_run_totals(tables, runs, ("day",))
    per_day = totals.groupBy("title_id", "day").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("supply").alias("s_supply"),
        F.sum("demand").alias("s_demand"), F.sum("total").alias("s_total"))
    return per_day.select(
        "title_id", "day", F.col("runs").cast("bigint"),
        rounded_mean("s_supply", "runs").alias("supply"),
        rounded_mean("s_demand", "runs").alias("demand"),
        rounded_mean("s_total", "runs").alias("total"))


def listing_lifecycle(tables: Tables) -> DataFrame:
    """First and last sighting, number of runs and peak counters of every counted listing.

    The rows are hash-partitioned on ``listing_id`` once; removing repeated rows and
    both aggregation levels then run on that partitioning without another shuffle.
    """
    runs = tables.crawl_runs.where(F.col("taken_at").isNotNull()).select("run_id", "taken_at")
    rows = tables.listing_stats.join(runs, "run_id").repartition("listing_id")
    per_run = rows.groupBy("listing_id", "run_id").agg(
        F.first("taken_at").alias("taken_at"), F.max("supply").alias("supply"), F.max("demand").alias("demand"))
    return per_run.groupBy("listing_id").agg(
        F.min("taken_at").alias("first_seen"), F.max("taken_at").alias("last_seen"),
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.max("supply").alias("peak_supply"), F.max("demand").alias("peak_demand"))
