"""Display text for report rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snaptrends.functions.text import padded_catalog_id

DASH = "—"
MINUS = "−"
CATALOG_TITLE_URL = "https://catalog.example/title/tt"


def title_text(title: Column) -> Column:
    return F.coalesce(title, F.lit(DASH))


def catalog_link(title_id: Column, base: str = CATALOG_TITLE_URL) -> Column:
    return F.concat(F.lit(base), padded_catalog_id(title_id), F.lit("/"))


def signed_delta(delta: Column) -> Column:
    """``+11``, ``0`` or ``−3`` (U+2212 MINUS SIGN)."""
    return (F.when(delta > 0, F.concat(F.lit("+"), delta.cast("string")))
            .when(delta == 0, F.lit("0"))
            .when(delta < 0, F.concat(F.lit(MINUS), F.abs(delta).cast("string"))))


def rating_text(rating: Column) -> Column:
    """A rating in tenths shown to two significant digits: 8 -> 0.80, 75 -> 7.5, 100 -> 10.

    Zero or NULL shows a dash.  Halves round up, as a browser's ``toPrecision`` does.
    """
    r = rating.cast("bigint")
    return (F.when(r.isNull() | (r == 0), F.lit(DASH))
            .when(r.between(1, 9), F.concat(F.lit("0."), r.cast("string"), F.lit("0")))
            .when(r.between(10, 99), F.concat((r / 10).cast("bigint").cast("string"), F.lit("."),
                                              (r % 10).cast("string")))
            .when(r.between(100, 994), ((r + 5) / 10).cast("bigint").cast("string"))
            .otherwise(F.regexp_replace(F.format_string("%.1e", r / 10.0), r"e\+0*", "e+")))


def score_text(score: Column) -> Column:
    return F.when(score.isNull() | (score == 0), F.lit(DASH)).otherwise(F.concat(score.cast("string"), F.lit("%")))


def media_link(url: Column) -> Column:
    return F.when(url.isNull(), F.lit(DASH)).otherwise(F.concat(url, F.lit("?autoplay=1")))
