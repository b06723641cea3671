"""Physical plans: no cartesian products, Python only where pages are parsed, filters pushed down."""

import contextlib
import io

import pytest
from snaptrends.plans import jobs
from tests.conftest import scale_dir

PARSING = {"listing_observations", "listing_details"}
CHECKED = ["leaderboard", "top_titles", "period_delta", "rising_titles", "falling_titles", "newcomer_board",
           "top_history", "linked_stats", "refresh_queue", "run_summary", "check_stats", "check_listings",
           "unlinked_popular", "leaderboard_history", "delta_history", "top_streaks", "title_rank_moves",
           "daily_title_means", "listing_lifecycle", "approx_title_listings", "supply_quantiles",
           "delta_drivers", "listing_retention", "format_trends",
           "capture_status", "metadata_records", "listing_observations", "listing_details", "latest_titles"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", CHECKED)
def test_plan_shape(spark, name):
    text = plan_text(getattr(jobs, name)(spark, scale_dir("sf0.01")))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text
    uses_python = "MapInPandas" in text or "PythonMapInArrow" in text or "MapInArrow" in text
    assert uses_python == (name in PARSING)


def test_newest_run_filter_reaches_scan(spark):
    text = plan_text(jobs.latest_titles(spark, scale_dir("sf0.01")))
    assert "EqualTo(run_id,720)" in text


def test_window_bounds_reach_fact_scan(spark):
    text = plan_text(jobs.current_totals(spark, scale_dir("sf0.01")))
    scan = [line for line in text.splitlines() if "PushedFilters" in line and "GreaterThanOrEqual(run_id" in line]
    assert scan, text


def test_backfill_sums_fanned_rows_without_a_shuffle(spark):
    # Title totals are partitioned on title_id before each is copied to the as_of runs
    # whose windows hold it, so no exchange is keyed on the as_of columns before the top-k.
    text = plan_text(jobs.leaderboard_history(spark, scale_dir("sf0.01")))
    keys = [line for line in text.splitlines() if "hashpartitioning(" in line]
    assert any("hashpartitioning(title_id" in line and "REPARTITION_BY_COL" in line for line in keys), text
    assert not any("as_of_at" in line for line in keys), text


@pytest.mark.parametrize("name", sorted(PARSING))
def test_page_bodies_are_never_shuffled(spark, name):
    text = plan_text(getattr(jobs, name)(spark, scale_dir("sf0.01")))
    exchanges = text.split(") Exchange\n")[1:]
    assert exchanges and not any("body" in part.split("\n\n")[0] for part in exchanges), text


def test_top_history_reads_the_facts_once(spark):
    text = plan_text(jobs.top_history(spark, scale_dir("sf0.01")))
    assert text.count("listing_stats.parquet") == 1, text


def test_window_bounds_reach_the_scan_of_unlinked_listings(spark):
    text = plan_text(jobs.unlinked_popular(spark, scale_dir("sf0.01")))
    assert "GreaterThanOrEqual(run_id" in text
