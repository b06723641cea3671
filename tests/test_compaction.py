"""Compacted stores keep what registered runs need, and reports stay the same."""

import os

import pytest
from pyspark.sql import DataFrame

from snaptrends.operators import trends
from snaptrends.schemas import LISTING_STATS, LISTINGS, TITLES
from snaptrends.sources import compaction
from tests.fixtures import AS_OF, T, hand_store
from tests.test_profiles import title


def broken_store(spark):
    """The hand-made store with rows of run 9, which was never registered.

    Listing 71 is counted in run 8 and links to title 7, so both stay; 72 and title 8 don't.
    """
    store = hand_store(spark)
    add = lambda table, rows, schema: table.union(spark.createDataFrame(rows, schema))
    return store.with_tables(
        listing_stats=add(store.listing_stats, [(71, 1, 1, 8), (71, 1, 1, 8), (71, 2, 2, 9), (72, 2, 2, 9)], LISTING_STATS),
        listings=add(store.listings, [(71, "a", T(2024, 1, 9), 1, 7, 9), (72, "b", T(2024, 1, 9), 1, 8, 9)], LISTINGS),
        titles=add(store.titles, [title(7, "Seven", 9), title(8, "Eight", 9)], TITLES))


def reports_of(tables):
    return [sorted(map(str, report(tables, AS_OF).collect())) for report in (trends.leaderboard, trends.rising_titles, trends.falling_titles)]


def test_compaction(spark, tmp_path):
    store = broken_store(spark)
    counts = {(r.target, r.run_id): (r.kept, r.removed) for r in compaction.compact_store(spark, store, str(tmp_path)).collect()}
    assert counts[("listing_stats", 9)] == (0, 2) and counts[("listing_stats", 8)] == (7, 0)
    assert counts[("listings", 9)] == counts[("titles", 9)] == (1, 1)
    assert sum(kept for kept, _ in counts.values()) == store.listing_stats.count() - 2 + 8 + 6
    small = compaction.compacted_tables(spark, str(tmp_path))
    assert reports_of(small) == reports_of(store)
    again = compaction.compact_store(spark, small, str(tmp_path)).collect()
    assert {r.removed for r in again} == {0} and {(r.target, r.run_id): r.kept for r in again} == {k: v[0] for k, v in counts.items() if v[0]}
    folder = compaction.current_folder(spark, str(tmp_path))
    assert all(len([f for f in files if f.endswith(".parquet")]) <= 1 for _, _, files in os.walk(f"{folder}/listing_stats.parquet"))


def test_a_stop_midway_leaves_the_old_version(spark, tmp_path, monkeypatch):
    store = hand_store(spark)
    compaction.compact_store(spark, store, str(tmp_path))
    before = compaction.current_folder(spark, str(tmp_path))

    def stop(*_args):
        raise KeyboardInterrupt

    monkeypatch.setattr(compaction, "measured", stop)
    with pytest.raises(KeyboardInterrupt):
        compaction.compact_store(spark, store, str(tmp_path))
    monkeypatch.undo()
    assert compaction.current_folder(spark, str(tmp_path)) == before
    assert isinstance(compaction.compacted_tables(spark, str(tmp_path)).titles, DataFrame)
