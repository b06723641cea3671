"""Importing store tables from a relational database over JDBC.

Each table is read as parallel range queries on ``run_id`` (one per partition,
bounded by the table's smallest and greatest run) and written to the store
partitioned by run, with the store's column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrends.schemas import STORE_TABLES
from snaptrends.sources.store import table_path


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                    partitions: int = 64) -> DataFrame:
    """Read ``table`` (or a parenthesised query with an alias) split into ``run_id`` ranges."""
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN(run_id) AS lo, MAX(run_id) AS hi FROM {table}) bounds",
                             properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column="run_id", lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=partitions, properties=props)


def import_store(spark: SparkSession, url: str, out_dir: str, names: dict[str, str] | None = None,
                 properties: dict[str, str] | None = None, partitions: int = 64) -> None:
    """Copy the four store tables into ``out_dir`` as ``<name>.parquet``, partitioned by run.

    ``names`` maps a store table to its name (or a view) in the database; by default
    the store's own names are used.
    """
    names = names or {name: name for name in STORE_TABLES}
    for name, schema in STORE_TABLES.items():
        df = read_jdbc_table(spark, url, names[name], properties, partitions)
        typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        (typed.hint("rebalance", "run_id").write.mode("overwrite")
         .partitionBy("run_id").parquet(table_path(out_dir, name)))
