import datetime as dt
import os
import tempfile

import pytest

from snaptrends.schemas import CAPTURES, CRAWL_RUNS, LISTING_STATS, LISTINGS, TITLES

from snaptrends.session import build_session, ensure_checkpoint_dir, ship_package

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="snaptrends-tests",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000"})
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="snaptrends-tests-"))
    ship_package(session)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return DATA_DIR


def scale_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


# A tiny store and capture set for ingest and streaming tests; all pages are made up.
T = dt.datetime
LIST_URL = "https://listings.example/browse/201/{}/9/"


def row(lid, supply, demand):
    return (f'<tr><td>V</td><td><a class="detLink" href="/item/{lid}/x">x</a></td>'
            f"<td>{supply}</td><td>{demand}</td></tr>")


def page(*rows):
    return "<table><tbody>" + "".join(rows) + '<tr><td colspan="4">next</td></tr></tbody></table>'


def detail(name, uploaded, title_id=None):
    link = f"https://catalog.example/title/tt{title_id:07d}/" if title_id is not None else ""
    return (f'<div id="title">{name}</div><dl><dt>Size:</dt><dd>1 GiB (1000 Bytes)</dd>'
            f"<dt>Uploaded:</dt><dd>{uploaded}</dd></dl>{link}")


def meta(title):
    return f'{{"entity": {{"found": true, "title": "{title}", "released": "2014-08-08", "rating": "7.5"}}}}'


@pytest.fixture()
def base_dir(spark):
    """A stored run 1 with listing 1 (title 100, refreshed long ago) and a capture set for runs 2 and 3."""
    root = tempfile.mkdtemp(prefix="store-")
    spark.createDataFrame([(1, T(2024, 1, 1))], CRAWL_RUNS).write.parquet(os.path.join(root, "crawl_runs.parquet"))
    spark.createDataFrame([(100, "Old", None, None, None, None, None, None, None, None, 1)], TITLES) \
        .write.parquet(os.path.join(root, "titles.parquet"))
    spark.createDataFrame([(1, "one", T(2023, 1, 1), 5, 100, 1)], LISTINGS) \
        .write.parquet(os.path.join(root, "listings.parquet"))
    spark.createDataFrame([(1, 3, 4, 1)], LISTING_STATS).write.parquet(os.path.join(root, "listing_stats.parquet"))
    t2, t3 = T(2024, 1, 20, 0), T(2024, 1, 20, 1)
    docs = [
        (2, t2, LIST_URL.format(0), page(row(1, 5, 5), row(2, 6, 6), row(3, 7, 7), row(4, 8, 8), row(5, 1, 1))),
        (2, t2, "https://listings.example/item/2/", detail("two", "2024-01-19 10:00:00 GMT", 200)),
        (2, t2, "https://listings.example/item/3/", detail("three", "not a time")),
        (2, t2, "https://listings.example/item/4/", detail("x" * 101, "2024-01-19 10:00:00 GMT")),
        (2, t2, "https://listings.example/item/5/", detail("five", "2024-01-19 10:00:00 GMT", 300)),
        (2, t2, "https://metadata.example/tt0000200", meta("Two")),
        (2, t2, "https://metadata.example/tt0000300", meta("T" * 101)),
        (2, t2, "https://metadata.example/tt0000100", meta("Old, refreshed")),
        (3, t3, LIST_URL.format(0), page(row(2, 9, 9), row(6, 1, 2))),
        (3, t3, "https://listings.example/item/6/", None),
    ]
    spark.createDataFrame(docs, CAPTURES).write.parquet(os.path.join(root, "captures.parquet"))
    return root


