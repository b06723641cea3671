"""Number parsing, text fitting, embed unwrapping, display text and freshness rules."""

import datetime as dt

from pyspark.sql import functions as F

from snaptrends.functions import display
from snaptrends.functions.text import digits_int, fit_text, padded_catalog_id, strict_int, text_too_long, unwrap_embed
from snaptrends.operators.windows import run_freshness
from snaptrends.schemas import CRAWL_RUNS


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strict_counters(spark):
    got = one_col(spark, ["12", "+5", " 12", "1,234", "", "-7", "3000000000", None, "12\n"], strict_int)
    assert got == [12, 5, 0, 0, 0, -7, None, 0, 0]


def test_metadata_numbers_drop_non_digits(spark):
    got = one_col(spark, ["8.0", "8", "-5", "", "N/A", "12,345", "91%", None, "99999999999"], digits_int)
    assert got == [80, 8, 5, 0, 0, 12345, 91, 0, None]


def test_unwrap_embed(spark):
    values = ['<iframe src="https://video.example/embed/1"></iframe>', "https://video.example/watch?v=2",
              "<iframe src='https://video.example/embed/3'></iframe>", None]
    assert one_col(spark, values, unwrap_embed) == [
        "https://video.example/embed/1", values[1], values[2], None]


def test_text_fitting(spark):
    values = ["a" * 100, "a" * 101, "a" * 98 + "     ", "é" * 100 + " "]
    assert one_col(spark, values, text_too_long) == [False, True, False, False]
    assert one_col(spark, values, fit_text) == ["a" * 100, "a" * 101, "a" * 98 + "  ", "é" * 100]


def test_padded_catalog_id(spark):
    assert one_col(spark, [123, 12345678], padded_catalog_id, "bigint") == ["0000123", "12345678"]


def test_display_text(spark):
    assert one_col(spark, [8, 75, 100, 0, None, 5], display.rating_text, "int") == [
        "0.80", "7.5", "10", "—", "—", "0.50"]
    assert one_col(spark, [11, -3, 0], display.signed_delta, "bigint") == ["+11", "−3", "0"]
    assert one_col(spark, [91, 0, None], display.score_text, "int") == ["91%", "—", "—"]
    assert one_col(spark, ["https://v/1", None], display.media_link) == ["https://v/1?autoplay=1", "—"]


def test_run_freshness_edges(spark):
    now = dt.datetime(2024, 1, 1, 12, 0, 0)
    runs = spark.createDataFrame([(1, now - dt.timedelta(minutes=59, seconds=29)),
                                  (2, now - dt.timedelta(minutes=59, seconds=30)),
                                  (3, now + dt.timedelta(minutes=5)), (4, None)], CRAWL_RUNS)
    got = {r.run_id: (r.age_minutes, r.is_stale) for r in run_freshness(runs, now).collect()}
    assert got == {1: (59, False), 2: (60, True), 3: (-5, False)}
