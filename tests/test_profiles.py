"""Title records and metadata versions on small hand-made stores."""

import datetime as dt

from pyspark.sql import functions as F

from snaptrends.operators.profiles import title_profiles, title_versions
from snaptrends.plans import jobs
from snaptrends.schemas import TITLES
from tests.conftest import scale_dir
from tests.fixtures import hand_store


def title(title_id, name, run_id, rating=None):
    return title_id, name, None, rating, None, None, None, None, None, None, run_id


def test_versions_start_where_metadata_changes(spark):
    stored = spark.createDataFrame([title(1, "A", 5), title(2, None, 5)], TITLES)
    records = spark.createDataFrame([
        title(1, "older", 4), title(1, "A", 6), title(1, "A", 7, 75), title(1, "x" * 101, 8), title(1, "A", 9),
        title(2, "B" * 100 + "  ", 6), title(3, "C", 2), title(3, "c", 3)], TITLES)
    got = [(r.title_id, r.version, r.title, r.rating, r.from_run, r.to_run)
           for r in title_versions(stored, records).orderBy("title_id", "version").collect()]
    assert got == [(1, 1, "A", None, 5, 7), (1, 2, "A", 75, 7, 9), (1, 3, "A", None, 9, None),
                   (2, 1, None, None, 5, 6), (2, 2, "B" * 100, None, 6, None),
                   (3, 1, "C", None, 2, 3), (3, 2, "c", None, 3, None)]


def test_profiles_hold_days_and_best_listings(spark):
    got = {r.title_id: r for r in title_profiles(hand_store(spark), k=1).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert [(b.listing_id, b.supply, b.demand) for b in got[1].best] == [(11, 12, 8)]
    assert got[1].total == 21 and [d.day for d in got[1].days] == [dt.date(2024, 1, n) for n in (8, 9, 10)]
    assert got[5].total is None and got[5].best == [] and len(got[5].days) == 1


def test_stored_profiles_keep_every_title(spark):
    store = scale_dir("sf0.01")
    profiles = jobs.title_profiles(spark, store)
    means = {r.title_id: r.total for r in jobs.window_means(spark, store).collect()}
    rows = profiles.select("title_id", "total", F.size("best").alias("best")).collect()
    assert {r.title_id: r.total for r in rows if r.total is not None} == means
    assert all((r.best > 0) == (r.total is not None) for r in rows)
