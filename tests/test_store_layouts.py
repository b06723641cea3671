"""Jobs over tables that are single files, plain folders and folders partitioned by run."""

import os
import shutil
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from snaptrends.operators.quality import late_stats
from snaptrends.operators.ranking import top_ranked
from snaptrends.plans import jobs
from snaptrends.schemas import LISTING_STATS

from .conftest import scale_dir

TABLES = ("crawl_runs", "titles", "listings", "listing_stats", "captures")


@pytest.fixture(scope="module")
def layouts(spark):
    """The smallest store's last 30 runs and next 4 captured ones, three times.

    Once as files, once as folders, and once with counters and captures partitioned.
    """
    source = scale_dir("sf0.001")
    files, folders, parted = (tempfile.mkdtemp(prefix=f"{kind}-") for kind in ("files", "folders", "parted"))
    newest = spark.read.parquet(f"{source}/crawl_runs.parquet").agg(F.max("run_id")).first()[0]
    chosen = {"listing_stats": F.col("run_id") > newest - 30, "captures": F.col("run_id") <= newest + 4}
    for name in TABLES:
        table = spark.read.parquet(f"{source}/{name}.parquet").where(chosen.get(name, F.lit(True)))
        single = f"{tempfile.mkdtemp(prefix='single-')}/{name}"
        table.coalesce(1).write.parquet(single)
        part, = (f for f in os.listdir(single) if f.startswith("part-"))
        shutil.copy(f"{single}/{part}", f"{files}/{name}.parquet")
        table.repartition(3).write.parquet(f"{folders}/{name}.parquet")
        if name in ("listing_stats", "captures"):
            table.repartition("run_id").write.partitionBy("run_id").parquet(f"{parted}/{name}.parquet")
        else:
            shutil.copytree(f"{folders}/{name}.parquet", f"{parted}/{name}.parquet")
    return files, folders, parted


@pytest.mark.parametrize("name", ["run_totals_stream", "report_stream", "capture_stream_observations", "ingest_stream"])
def test_streams_read_every_layout(spark, layouts, name):
    rows = [sorted(map(repr, getattr(jobs, name)(spark, folder).collect())) for folder in layouts]
    assert rows[0] and rows[0] == rows[1] == rows[2]


def test_late_rows_follow_file_times(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="late-"), "stats")
    for run, listing in [(9, 1), (10, 2), (9, 3), (11, 4), (8, 5)]:
        row = spark.createDataFrame([(listing, 1, 1, run)], "listing_id long, supply int, demand int, run_id long")
        row.write.mode("append").partitionBy("run_id").parquet(folder)
        time.sleep(0.05)
    late = late_stats(spark.read.schema(LISTING_STATS).parquet(folder)).collect()
    assert sorted((r.listing_id, r.run_id, r.newer_run_id) for r in late) == [(3, 9, 10), (5, 8, 11)]


def test_ranks_without_a_limit(spark):
    rows = spark.range(1000).select(((F.col("id") * 37) % 1000).alias("v"))
    ranked = top_ranked(rows, [F.col("v").desc()], None).collect()
    assert sorted((r["rank"], r.v) for r in ranked) == [(i + 1, 999 - i) for i in range(1000)]


def test_column_types_of_written_tables(spark):
    folder = scale_dir("sf0.001")
    assert dict(jobs.dedupe_stats(spark, folder).dtypes)["run_id"] == "bigint"
    assert jobs.register_runs(spark, folder).dtypes == [("run_id", "bigint"), ("taken_at", "timestamp_ntz")]
