"""Trend jobs on a hand-worked store: window edges, exact rounding, short leaderboard."""

import pytest

from snaptrends.operators import refresh, trends
from tests.fixtures import AS_OF, hand_store


@pytest.fixture(scope="module")
def store(spark):
    return hand_store(spark)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_current_totals_exclude_24h_edge_and_unlinked(store):
    got = rows(trends.current_totals(store, AS_OF), "title_id", "run_id", "total")
    assert got == [(1, 7, 20), (1, 8, 22), (2, 8, 38), (3, 7, 100), (3, 8, 111), (4, 7, 5)]


def test_prior_totals_exclude_both_edges(store):
    got = rows(trends.prior_totals(store, AS_OF), "title_id", "run_id", "total")
    assert got == [(1, 4, 10), (1, 5, 11), (2, 4, 40), (2, 5, 41), (4, 5, 5), (5, 4, 100)]


def test_top_titles_have_no_zero_fill_and_round_each_measure(store):
    got = trends.top_titles(store, AS_OF).orderBy("rank").collect()
    assert [(r.title_id, r.supply, r.demand, r.total) for r in got] == [
        (3, 65, 41, 106), (2, 28, 10, 38), (1, 14, 8, 21), (4, 4, 1, 5)]
    assert [r["rank"] for r in got] == [1, 2, 3, 4]


def test_period_delta_rounds_once_half_away_from_zero(store):
    got = rows(trends.period_delta(store, AS_OF), "title_id", "prior_total", "total", "delta")
    assert got == [(1, 11, 21, 11), (2, 41, 38, -3), (4, 5, 5, 0)]


def test_leaderboard_drops_top_title_without_prior_data(store):
    got = trends.leaderboard(store, AS_OF).orderBy("rank").collect()
    assert [(r.title_id, r["rank"]) for r in got] == [(2, 1), (1, 2), (4, 3)]
    assert got[0].title == "Title 2" and got[0].run_id == 2


def test_rising_and_falling_ignore_sign(store):
    rising = trends.rising_titles(store, AS_OF).orderBy("rank").collect()
    falling = trends.falling_titles(store, AS_OF).orderBy("rank").collect()
    assert [r.title_id for r in rising] == [1, 4, 2]
    assert [r.title_id for r in falling] == [2, 4, 1]


def test_newcomers_ignore_sighting_on_the_edge(store):
    assert rows(trends.newcomers(store, AS_OF), "title_id", "total") == [(3, 106)]


def test_latest_titles_keep_null(store):
    got = [r.title_id for r in refresh.latest_titles(store).collect()]
    assert sorted(got, key=lambda v: (v is None, v)) == [1, 2, 3, None]


def test_refresh_queue_is_strictly_older_than_ttl(store):
    assert [r.title_id for r in refresh.refresh_queue(store, AS_OF).collect()] == [1]


def test_top_history_follows_top_titles(store):
    got = rows(trends.top_history(store, AS_OF, k=2), "title_id", "run_id", "total")
    assert got == [(2, 8, 38), (3, 7, 100), (3, 8, 111)]
