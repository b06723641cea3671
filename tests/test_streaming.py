"""Streaming jobs end equal to their batch counterparts, across restarts and late rows.

Inputs are small tables built here and split into files; pages are made up for the tests.
"""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from snaptrends.operators import  trends
from snaptrends.operators.reports import report_bundle
from snaptrends.schemas import CAPTURES, CRAWL_RUNS, LISTING_STATS
from snaptrends.sources.store import read_table
from snaptrends.streaming import alerts
from snaptrends.streaming import stats as stats_stream
from snaptrends.streaming.state import RunTable, file_stream
from tests.conftest import LIST_URL, detail, meta, page, row
from tests.fixtures import AS_OF, hand_store


def write_file(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def stats_source(spark, store, folder, last_delivery=True):
    """Counter rows in three deliveries; the last repeats a row and brings a late row of run 4."""
    rows = store.listing_stats
    write_file(rows.where("run_id <= 5"), folder, "a")
    write_file(rows.where("run_id > 5"), folder, "b")
    late = spark.createDataFrame([(12, 1, 1, 4)], LISTING_STATS)
    if last_delivery:
        deliver_last(spark, store, folder)
    return rows.unionByName(late)


def deliver_last(spark, store, folder):
    late = spark.createDataFrame([(12, 1, 1, 4)], LISTING_STATS)
    write_file(store.listing_stats.where("run_id = 8 AND listing_id = 11").unionByName(late), folder, "c")


def stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(folder + "/*")


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_run_totals_stream_restart_and_late_rows(spark):
    store = hand_store(spark)
    src, work = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="work-")
    all_rows = stats_source(spark, store, src, last_delivery=False)
    static = store
    ck = os.path.join(work, "_checkpoint")
    stats_stream.start_run_totals(spark, stream_of(spark, src, LISTING_STATS), static, work, ck).awaitTermination()
    deliver_last(spark, store, src)
    stats_stream.start_run_totals(spark, stream_of(spark, src, LISTING_STATS), static, work, ck).awaitTermination()
    expected = trends.title_run_totals(store.with_tables(listing_stats=all_rows), store.crawl_runs)
    assert sorted_rows(stats_stream.run_totals(spark, work)) == sorted_rows(
        expected.select("title_id", "run_id", "supply", "demand", "total"))
    late = [r for r in stats_stream.run_totals(spark, work).collect() if r.run_id == 4 and r.title_id == 1]
    assert late[0].total == 12  # 6 + 4 from listing 11 plus the late 1 + 1 from listing 12


def test_report_stream_matches_bundle(spark):
    store = hand_store(spark)
    src, work = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="work-")
    all_rows = stats_source(spark, store, src)
    stats_stream.start_report_stream(spark, stream_of(spark, src, LISTING_STATS), store, work,
                                     os.path.join(work, "_checkpoint"), published_at=AS_OF).awaitTermination()
    got = {r.report: (json.loads(r.json), r.generated_at) for r in stats_stream.published_reports(spark, work).collect()}
    want = {r.report: (json.loads(r.json), r.generated_at)
            for r in report_bundle(store.with_tables(listing_stats=all_rows), published_at=AS_OF).collect()}
    assert got == want
    assert [o["title_id"] for o in got["popular"][0]] == [2, 1, 4]
    assert os.path.isdir(os.path.join(work, "reports", "report=popular"))


@pytest.fixture()
def capture_files(spark, base_dir):
    """The captured documents delivered newest run first, one file per run."""
    caps = read_table(spark, base_dir, "captures")
    src = tempfile.mkdtemp(prefix="caps-")
    for run in (3, 2):
        write_file(caps.where(F.col("run_id") == run), src, f"run{run}")
    return base_dir, caps, src


def retried_captures(spark, caps):
    """Run 2's fetches of a detail page, a metadata response and the last page fail; run 3's detail and metadata succeed."""
    t2, t3 = dt.datetime(2024, 1, 20, 0), dt.datetime(2024, 1, 20, 1)
    item, title = "https://listings.example/item/8/", "https://metadata.example/tt0000400"
    return caps.unionByName(spark.createDataFrame([
        (2, t2, LIST_URL.format(1), page(row(8, 2, 2))), (2, t2, LIST_URL.format(2), None),
        (2, t2, item, None), (2, t2, title, None),
        (3, t3, item, detail("eight", "2024-01-19 10:00:00 GMT", 400)), (3, t3, title, meta("Four")),
        # A run two days on: runs 2 and 3 are settled when it arrives.
        (4, dt.datetime(2024, 1, 22), LIST_URL.format(0), page(row(8, 4, 4)))], CAPTURES))


def late_success(spark, caps):
    """A detail page that fails in runs 2 and 3 and comes with run 4; the runs are two days apart.

    Listing 10's first page has no upload time, so that it stays refused when a good one follows.
    """
    days = [dt.datetime(2024, 1, 20), dt.datetime(2024, 1, 22), dt.datetime(2024, 1, 24)]
    item = "https://listings.example/item/{}/".format
    rows = [(run, at, LIST_URL.format(3), page(row(9, run, run), row(10, 1, run))) for run, at in zip((2, 3, 4), days)]
    rows += [(2, days[0], item(9), None), (3, days[1], item(9), None), (4, days[2], item(9), detail("nine", "2024-01-19 10:00:00 GMT", 500)),
             (4, days[2], "https://metadata.example/tt0000500", meta("Five")),
             (2, days[0], item(10), detail("ten", "never")), (4, days[2], item(10), detail("ten", "2024-01-19 10:00:00 GMT"))]
    return caps.where("run_id = 2").unionByName(spark.createDataFrame(rows, CAPTURES))


def test_state_of_a_run_lies_in_few_files(spark):
    table = RunTable(spark, tempfile.mkdtemp(prefix="state-") + "/rows", LISTING_STATS)
    rows = spark.range(4000).selectExpr("id as listing_id", "1 as supply", "2 as demand", "id % 5 as run_id").repartition(40)
    table.merge(rows, ["listing_id", "run_id"], range(5))
    table.merge(rows, ["listing_id", "run_id"], range(5))
    assert table.read().count() == 4000
    files = [f for r in range(5) for f in os.listdir(f"{table.path}/run_id={r}") if f.endswith(".parquet")]
    assert len(files) <= 10


def test_alerts_equal_those_of_all_surges_in_any_order(spark):
    """Four deliveries, the last of them late: it lifts listing 1's usual level, so that its first alert goes."""
    start = dt.datetime(2024, 2, 1)
    runs = [(i + 1, start + dt.timedelta(hours=6 * i)) for i in range(16)]
    levels = {1: [10, None, 400, 10, 10, 10, 10, 10, 10, 10, 500, 10, 10, 10, 10, 10], 2: [50] * 9 + [900, 50, 3000, 50, 50, 50, 50]}
    rows = [(listing, level, 0, i + 1) for listing, series in levels.items() for i, level in enumerate(series) if level is not None]
    late = (1, 5000, 0, 2)
    runs, store = spark.createDataFrame(runs, CRAWL_RUNS), hand_store(spark)
    static = store.with_tables(crawl_runs=runs)
    src, work = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="work-")

    def deliver(name, part):
        write_file(spark.createDataFrame(part, LISTING_STATS), src, name)
        alerts.start_surge_alerts(spark, stream_of(spark, src, LISTING_STATS), static, work, os.path.join(work, "_checkpoint")).awaitTermination()
        return sorted((r.listing_id, r.opened_at, r.last_at, r.surges, r.peak, r.closed) for r in alerts.current_alerts(spark, runs, work).collect())

    at = lambda run: start + dt.timedelta(hours=6 * (run - 1))
    deliver("b", [r for r in rows if r[3] > 8])
    before = deliver("a", [r for r in rows if r[3] <= 8])
    assert before == [(1, at(3), at(3), 1, 400, True), (1, at(11), at(11), 1, 500, True), (2, at(10), at(12), 2, 3000, False)]
    assert deliver("c", rows[:5]) == before
    assert deliver("d", [late]) == [(1, at(2), at(2), 1, 5000, True), *before[1:]]
    assert {name[:9] for name in os.listdir(f"{work}/news")} == {"batch_id="}
