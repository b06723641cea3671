"""Comparing a Spark job with DuckDB SQL over the same Parquet tables."""

import datetime as dt
import math
import os
from importlib import resources

import duckdb
import pandas as pd

STORE_TABLES = ["crawl_runs", "titles", "listings", "listing_stats", "captures"]


def expected_sql(name: str) -> str:
    return resources.files("snaptrends.operators").joinpath("sql", f"{name}.sql").read_text()


def has_expected_sql(name: str) -> bool:
    return resources.files("snaptrends.operators").joinpath("sql", f"{name}.sql").is_file()


def duck_frame(store_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in STORE_TABLES:
        path = os.path.join(store_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if hasattr(value, "item"):
        return value.item()
    if isinstance(value, float) and value.is_integer():
        return int(value)
    return value


def rows_of(frame: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in frame[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def assert_same_rows(spark_df, duck_df: pd.DataFrame):
    spark_pd = spark_df.toPandas()
    columns = list(spark_df.columns)
    assert list(duck_df.columns) == columns, (list(duck_df.columns), columns)
    left, right = rows_of(spark_pd, columns), rows_of(duck_df, columns)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert a == b, (a, b)
