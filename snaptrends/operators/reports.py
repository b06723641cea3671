"""Publishing the popular, rising and falling reports.

Each report is at most ``k`` rows, so turning it into one ordered JSON array is a
``collect_list`` over a bounded group - no row goes through the driver.  Objects
carry every report column under its name with keys sorted, NULLs written, dates
as ``2014-08-08T00:00:00Z`` and the rounded measures as JSON strings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrends.functions import display
from snaptrends.functions.text import ntz_literal
from snaptrends.operators import trends
from snaptrends.operators.sizing import measured
from snaptrends.operators.windows import resolve_as_of
from snaptrends.sources.store import Tables

REPORTS = ("popular", "rising", "falling")
MEASURES = {"total", "supply", "demand", "prior_total", "delta"}


def report_frames(tables: Tables, as_of: dt.datetime | None = None, k: int = 10) -> dict[str, DataFrame]:
    """The three published reports for one ``as_of``.

    They share one per-title summary of both windows, materialised once in the
    checkpoint folder, so the counter rows are read and shuffled once for all three.
    """
    as_of = resolve_as_of(tables.crawl_runs, as_of)
    summary = measured(trends.period_summary(tables, as_of), "period-summary")
    return {
        "popular": trends.leaderboard(tables, as_of, k, summary=summary),
        "rising": trends.rising_titles(tables, as_of, k, summary=summary),
        "falling": trends.falling_titles(tables, as_of, k, summary=summary),
    }


def _json_value(df: DataFrame, name: str):
    dtype = df.schema[name].dataType.typeName()
    col = F.col(name)
    if name in MEASURES:
        return col.cast("string")
    if dtype == "date":
        return F.date_format(col, "yyyy-MM-dd'T'00:00:00'Z'")
    if dtype.startswith("timestamp"):
        return F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return col


def report_json(report: DataFrame, name: str) -> DataFrame:
    """``(report, json)``: the report's rows as one JSON array in rank order (``[]`` if empty)."""
    fields = sorted(report.columns)
    obj = F.to_json(F.struct(*[_json_value(report, c).alias(c) for c in fields]),
                    {"ignoreNullFields": "false"})
    items = report.select(F.col("rank"), obj.alias("obj"))
    arrays = items.agg(F.array_sort(F.collect_list(F.struct("rank", "obj"))).alias("items"))
    text = F.concat(F.lit("["), F.array_join(F.transform("items", lambda x: x["obj"]), ","), F.lit("]"))
    return arrays.select(F.lit(name).alias("report"), F.coalesce(text, F.lit("[]")).alias("json"))


def report_bundle(tables: Tables, as_of: dt.datetime | None = None, published_at: dt.datetime | None = None,
                  k: int = 10) -> DataFrame:
    """``(report, json, generated_at)`` for the three reports, one ``as_of`` and one publication time."""
    as_of = resolve_as_of(tables.crawl_runs, as_of)
    published_at = published_at or as_of
    frames = report_frames(tables, as_of, k)
    out = None
    for name in REPORTS:
        part = report_json(frames[name], name)
        out = part if out is None else out.unionByName(part)
    return out.withColumn("generated_at", ntz_literal(published_at))


def write_report_files(bundle: DataFrame, out_dir: str) -> None:
    """Write each report's JSON array as its own text file under ``out_dir/report=<name>/``."""
    (bundle.select("report", "json").repartition("report")
     .write.mode("overwrite").partitionBy("report").text(out_dir))


def display_rows(tables: Tables, as_of: dt.datetime | None = None, k: int = 10) -> DataFrame:
    """Display text for every (report, rank) of the three published reports."""
    frames = report_frames(tables, as_of, k)
    out = None
    for name in REPORTS:
        f = frames[name]
        part = f.select(
            F.lit(name).alias("report"), F.col("rank").cast("int").alias("rank"),
            display.title_text(F.col("title")).alias("title_text"),
            display.catalog_link(F.col("title_id")).alias("link"),
            F.col("total").cast("string").alias("total"),
            display.signed_delta(F.col("delta")).alias("delta_text"),
            display.rating_text(F.col("rating")).alias("rating_text"),
            display.score_text(F.col("critic_score")).alias("score_text"),
            display.media_link(F.col("media_url")).alias("media_link"))
        out = part if out is None else out.unionByName(part)
    return out


VIEW_NAMES = ("current_totals", "prior_totals", "top_titles", "leaderboard", "top_history", "latest_titles",
              "refresh_queue", "period_delta", "rising_titles", "falling_titles", "newcomers", "newcomer_board")


def named_views(spark: SparkSession, tables: Tables, as_of: dt.datetime | None = None) -> list[str]:
    """Register the twelve reports as temporary views over one store and one ``as_of``."""
    from snaptrends.operators import refresh

    as_of = resolve_as_of(tables.crawl_runs, as_of)
    frames = {
        "current_totals": trends.current_totals(tables, as_of),
        "prior_totals": trends.prior_totals(tables, as_of),
        "top_titles": trends.top_titles(tables, as_of),
        "leaderboard": trends.leaderboard(tables, as_of),
        "top_history": trends.top_history(tables, as_of),
        "latest_titles": refresh.latest_titles(tables),
        "refresh_queue": refresh.refresh_queue(tables, as_of),
        "period_delta": trends.period_delta(tables, as_of),
        "rising_titles": trends.rising_titles(tables, as_of),
        "falling_titles": trends.falling_titles(tables, as_of),
        "newcomers": trends.newcomers(tables, as_of),
        "newcomer_board": trends.newcomer_board(tables, as_of),
    }
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return list(VIEW_NAMES)
