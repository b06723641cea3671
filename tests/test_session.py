"""Settings that jobs fit to their store."""

import pytest

from snaptrends import session
from snaptrends.sources.store import table_path


@pytest.fixture()
def settings(spark):
    """Restores the settings that a job fits to its store."""
    names = ["spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.adaptive.advisoryPartitionSizeInBytes",
             "spark.sql.files.maxPartitionBytes", "spark.sql.execution.arrow.maxBytesPerBatch"]
    before = {name: spark.conf.get(name, None) for name in names}
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_partitions_grow_with_the_store(spark, base_dir, monkeypatch, settings):
    tables = [table_path(base_dir, name) for name in ("listings", "listing_stats", "missing")]
    session.fit_shuffles(spark, tables)
    few = int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum"))
    monkeypatch.setattr(session, "STORED_PER_PARTITION", 10)
    session.fit_shuffles(spark, tables)
    many = int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum"))
    assert few == 8 and many > 100
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == f"{session.SHUFFLED_PER_TASK}b"


def test_tasks_and_python_workers_get_few_bytes_at_once(spark, base_dir, settings):
    read, batch = "spark.sql.files.maxPartitionBytes", "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(read, "128m")
    spark.conf.set(batch, "1m")
    session.fit_shuffles(spark, [table_path(base_dir, "listings")])
    assert spark.conf.get(read) == f"{session.STORED_PER_TASK}b"
    # A smaller size that the session asks for stays.
    assert spark.conf.get(batch) == f"{1 << 20}b"
