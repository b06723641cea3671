"""Tasks stay small however large the store is."""

import re

import pytest
from pyspark.sql import functions as F

from snaptrends.operators import history, sizing
from snaptrends.sources.store import read_tables
from tests.fixtures import hand_store


THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"
BACKFILLS = [history.delta_history, history.leaderboard_history]


def plan_of(df):
    return df._jdf.queryExecution().toString()


@pytest.mark.parametrize("job", BACKFILLS)
def test_backfills_check_titles_on_listings(spark, base_dir, monkeypatch, job):
    monkeypatch.setattr(sizing, "FANNED_ROWS", 1 / 77)
    before = spark.conf.get(THRESHOLD)
    spark.conf.set(THRESHOLD, "-1")
    try:
        plan = plan_of(job(read_tables(spark, base_dir)))
    finally:
        spark.conf.set(THRESHOLD, before)
    # What is joined with the ids of stored titles comes from a scan of listings, not from the totals.
    joined = plan.split("== Physical Plan ==")[1].split("LeftSemi")
    assert len(joined) == 2
    assert re.search(r"hashpartitioning\(title_id#\w+, 77\)", joined[0])
    assert "HashAggregate" not in joined[1] and "listings.parquet" in joined[1]


@pytest.mark.parametrize("job", BACKFILLS)
def test_repeated_and_unknown_titles_change_no_backfill(spark, job):
    tables = hand_store(spark)
    stray = spark.createDataFrame([(run, lid, 7, None) for run in (4, 8) for lid in (71, 72)], "run_id bigint, listing_id bigint, supply int, demand int")
    unknown = tables.listings.where("listing_id = 11").drop("listing_id", "title_id").join(
        spark.createDataFrame([(71, 7), (72, None)], "listing_id bigint, title_id bigint"))
    nameless = tables.titles.limit(1).withColumn("title_id", F.lit(None).cast("bigint"))
    odd = tables.with_tables(titles=tables.titles.union(tables.titles).unionByName(nameless), listings=tables.listings.unionByName(unknown),
                             listing_stats=tables.listing_stats.unionByName(stray))
    plain, got = (sorted(tuple(r) for r in job(t).collect()) for t in (tables, odd))
    assert plain and got == plain


@pytest.mark.parametrize("job", [history.delta_history, history.leaderboard_history, history.top_reports])
def test_copies_for_every_window_get_tasks_by_counter_rows(spark, base_dir, monkeypatch, job):
    monkeypatch.setattr(sizing, "FANNED_ROWS", 1 / 77)
    assert "hashpartitioning(title_id" in (plan := plan_of(job(read_tables(spark, base_dir))))
    assert ", 77), REPARTITION_BY_NUM" in plan


@pytest.mark.parametrize("job", [history.delta_history])
def test_windows_are_never_shuffled(spark, base_dir, job):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        keys = set(re.findall(r"hashpartitioning\((\w+)#", plan_of(job(read_tables(spark, base_dir)))))
    finally:
        spark.conf.set(threshold, before)
    assert "title_id" in keys and keys <= {"listing_id", "run_id", "title_id"}


def test_totals_are_sorted_by_title_before_they_fan_out(spark, base_dir):
    plan = plan_of(history.delta_history(read_tables(spark, base_dir))).split("== Physical Plan ==")[1]
    assert re.search(r"Generate inline.*\n(.*Project.*\n)?.* Sort \[title_id#\w+ ASC NULLS FIRST\], false", plan)
