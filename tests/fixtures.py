"""Small hand-built stores for tests."""

import datetime as dt

from snaptrends.schemas import CRAWL_RUNS, LISTING_STATS, LISTINGS, TITLES
from snaptrends.sources.store import Tables

T = dt.datetime


def hand_store(spark) -> Tables:
    """Eight runs around as_of 2024-01-10 12:00 with rows on both window edges.

    Listings link to titles as 11 -> 1, 12 -> 1, 21 -> 2, 31 -> 3, 41 -> 4, 51 -> 5 and
    99 -> none.  Titles 1, 4 and 5 were refreshed in run 1, title 2 in run 2 and title 3
    in run 6.
    """
    runs = [(1, T(2024, 1, 1, 12)), (2, T(2024, 1, 3, 12)), (3, T(2024, 1, 8, 12)), (4, T(2024, 1, 8, 18)),
            (5, T(2024, 1, 9, 6)), (6, T(2024, 1, 9, 12)), (7, T(2024, 1, 9, 18)), (8, T(2024, 1, 10, 12))]
    counters = {
        3: [(11, 900, 900)],
        4: [(11, 6, 4), (21, 30, 10), (51, 50, 50)],
        5: [(11, 7, 4), (21, 31, 10), (41, 3, 2)],
        6: [(11, 900, 900), (31, 5, 5)],
        7: [(11, 10, 5), (12, 3, 2), (31, 60, 40), (41, 4, 1)],
        8: [(11, 12, 8), (12, 2, 0), (21, 28, 10), (31, 70, 41), (99, 500, 500)],
    }
    stats = [(lid, s, d, run) for run, rows in counters.items() for lid, s, d in rows]
    links = {11: 1, 12: 1, 21: 2, 31: 3, 41: 4, 51: 5, 99: None}
    listings = [(lid, f"item {lid}", T(2023, 12, 1), 1000 * lid, tid, 1) for lid, tid in links.items()]
    refreshed = {1: 1, 2: 2, 3: 6, 4: 1, 5: 1}
    titles = [(tid, f"Title {tid}", dt.date(2014, 8, 8), 75, 100, 90, 10, 80, 1000, None, run)
              for tid, run in refreshed.items()]
    return Tables(
        crawl_runs=spark.createDataFrame(runs, CRAWL_RUNS),
        titles=spark.createDataFrame(titles, TITLES),
        listings=spark.createDataFrame(listings, LISTINGS),
        listing_stats=spark.createDataFrame(stats, LISTING_STATS),
    )


AS_OF = T(2024, 1, 10, 12)
