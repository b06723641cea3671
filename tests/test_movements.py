"""Movements of titles and documents to fetch again, on small made-up stores."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from snaptrends.operators import movements, reports, trends
from snaptrends.operators.profiles import title_versions, totals_as_known
from snaptrends.plans import jobs
from snaptrends.schemas import CRAWL_RUNS, LISTING_STATS, TITLES
from tests.conftest import scale_dir
from tests.fixtures import AS_OF, hand_store
from tests.test_profiles import title


def cost(values, cuts, penalty):
    return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + penalty for a, b in itertools.pairwise(cuts))


@pytest.mark.parametrize("seed", range(5))
def test_stretches_are_the_cheapest_split(seed):
    rng = np.random.default_rng(seed)
    values = rng.normal(0, 0.6, 9) + np.repeat(rng.normal(0, 3, 3), 3)
    found = movements.steady_stretches(values, 2.0)
    assert [a for a, _ in found] == [0, *(b + 1 for _, b in found[:-1])] and found[-1][1] == 8
    splits = [(0, *cut, 9) for n in range(9) for cut in itertools.combinations(range(1, 9), n)]
    assert cost(values, [a for a, _ in found] + [9], 2.0) == pytest.approx(min(cost(values, s, 2.0) for s in splits))


def test_a_break_out_starts_a_new_level(spark):
    store = hand_store(spark)
    days = [10, 12, 11, 900, 950, 901, 899]
    runs = [(i + 1, dt.datetime(2024, 3, i + 1 + i // 4)) for i in range(7)]
    stats = [(11, n, 1, i + 1) for i, n in enumerate(days)] + [(21, 5, 0, i + 1) for i in range(7)]
    store = store.with_tables(crawl_runs=spark.createDataFrame(runs, CRAWL_RUNS), listing_stats=spark.createDataFrame(stats, LISTING_STATS))
    got = sorted(movements.level_shifts(store).collect())
    date = lambda day: dt.date(2024, 3, day)
    assert [tuple(r) for r in got] == [(1, date(1), date(3), 3, 12, None), (1, date(4), date(8), 4, 914, 12), (2, date(1), date(8), 7, 5, None)]


def test_drivers_add_up_to_the_change(spark):
    got = {r.title_id: r for r in movements.delta_drivers(hand_store(spark), AS_OF).collect()}
    deltas = {r.title_id: r.delta for r in trends.period_delta(hand_store(spark), AS_OF).collect()}
    assert {t: r.delta for t, r in got.items()} == deltas
    # Title 1: listing 11 goes from 21 / 2 to 35 / 2, and 12 arrives with 7 / 2.
    one = got[1]
    assert (one.arrived, one.gone, one.stayed, one.stayed_prior, one.driver, one.driver_change) == (3.5, 0, 17.5, 10.5, 11, 7)


def test_totals_keep_the_metadata_of_their_run(spark):
    totals = spark.createDataFrame([(1, run, 1, 2, 3) for run in range(1, 8)] + [(9, 4, 1, 1, 2)],
                                   "title_id long, run_id long, supply long, demand long, total long")
    versions = title_versions(spark.createDataFrame([title(1, "A", 3)], TITLES), spark.createDataFrame([title(1, "B", 6)], TITLES))
    got = sorted((r.title_id, r.run_id, r.version, r.title) for r in totals_as_known(totals, versions).collect())
    assert got == [(1, 1, None, None), (1, 2, None, None), (1, 3, 1, "A"), (1, 4, 1, "A"), (1, 5, 1, "A"), (1, 6, 2, "B"), (1, 7, 2, "B"), (9, 4, None, None)]


def test_documents_to_fetch_again(spark, base_dir):
    """Only listing 6 waits: its page failed, and titles of accepted listings have their metadata."""
    got = {r.url: (r.kind, r.tried, r.listings) for r in jobs.refetch_list(spark, base_dir).collect()}
    assert got == {"https://listings.example/item/6/": ("detail", 1, 1)}
    known = jobs.totals_as_known(spark, base_dir).where("run_id = 2").collect()
    assert [(r.title_id, r.total, r.title) for r in known] == [(100, 10, "Old, refreshed"), (200, 12, "Two")]


def test_views_hold_the_rows_of_their_reports(spark):
    store = hand_store(spark)
    names = reports.named_views(spark, store, AS_OF)
    assert len(names) == 12
    for name in set(names) - {"latest_titles", "refresh_queue"}:
        rows = getattr(trends, name)(store, AS_OF).collect()
        assert sorted(map(str, spark.table(name).collect())) == sorted(map(str, rows)), name
    assert {r.title_id for r in spark.table("latest_titles").collect()} == {1, 2, 3, None}


def test_quantiles_of_every_run(spark):
    rng = random.Random(1)
    rows = jobs.supply_quantiles(spark, scale_dir("sf0.001"))
    stats = {}
    for r in jobs.dedupe_stats(spark, scale_dir("sf0.001")).collect():
        stats.setdefault(r.run_id, []).append(r.supply)
    column = [c for c in rows.columns if "supply" in c][0]
    for r in rng.sample(rows.collect(), 20):
        assert r[column] in (v := sorted(stats[r.run_id])) and abs(v.index(r[column]) - len(v) / 2) <= len(v) * 0.01 + 1 + v.count(r[column])
