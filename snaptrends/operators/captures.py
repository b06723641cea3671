"""Captured documents: what was fetched, and which runs are waiting to be stored.

A capture run is a ``captures.run_id`` not yet in ``crawl_runs``.  Three kinds of
document are told apart by their address; the addresses are parameters with
neutral defaults (:class:`CaptureLayout`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



@dataclass(frozen=True)
class CaptureLayout:
    """Address patterns of the three document kinds (Java regular expressions)."""

    listing_prefix: str = "https://listings.example/browse/"
    detail_prefix: str = "https://listings.example/item/"
    metadata_prefix: str = "https://metadata.example/"
    # Listing page: category and page number; the trailing 9 is the sort order.
    listing_url: str = r"\Ahttps://listings\.example/browse/([0-9]+)/([0-9]+)/9/\z"
    detail_url: str = r"\Ahttps://listings\.example/item/([0-9]+)/\z"
    metadata_url: str = r"\Ahttps://metadata\.example/tt([0-9]+)\z"
    # Catalogue link inside a detail page; the trailing slash is required.
    catalog_link: str = r"https://catalog\.example/title/tt([0-9]+)/"
    # Listing link inside a listing row.
    item_href: str = r"^/item/([0-9]+)/"
    pages: int = 10


DEFAULT_LAYOUT = CaptureLayout()


def document_kind(url: Column, layout: CaptureLayout = DEFAULT_LAYOUT) -> Column:
    return (F.when(url.startswith(layout.listing_prefix), F.lit("listing"))
            .when(url.startswith(layout.detail_prefix), F.lit("detail"))
            .when(url.startswith(layout.metadata_prefix), F.lit("metadata"))
            .otherwise(F.lit("other")))


def capture_status(captures: DataFrame, layout: CaptureLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per capture run and document kind: documents, failed fetches, distinct URLs, repeats.

    URLs are first reduced per (run, kind, url), so the distinct count is a plain
    count on the second level and both levels aggregate map-side.
    """
    per_url = (captures.withColumn("kind", document_kind(F.col("url"), layout))
               .groupBy("run_id", "kind", "url")
               .agg(F.count(F.lit(1)).alias("docs"), F.count(F.when(F.col("body").isNull(), 1)).alias("failed")))
    out = per_url.groupBy("run_id", "kind").agg(
        F.sum("docs").cast("bigint").alias("documents"),
        F.sum("failed").cast("bigint").alias("failed"),
        F.count(F.lit(1)).cast("bigint").alias("urls"))
    return out.withColumn("repeated", F.col("documents") - F.col("urls")).select(
        "run_id", "kind", "documents", "failed", "urls", "repeated")


def _category_position(categories: Sequence[int] | None) -> Column:
    if categories is None:
        return F.col("category").cast("bigint")
    return F.array_position(F.array(*[F.lit(int(c)) for c in categories]), F.col("category"))


def listing_pages(captures: DataFrame, categories: Sequence[int] | None = None,
                  layout: CaptureLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Fetched listing pages with ``category``, ``page_no`` and visiting order ``page_order``.

    ``categories`` lists the categories in visiting order; None means every category,
    ascending.  Only pages ``0 .. layout.pages - 1`` of chosen categories with a body count.
    """
    pages = (captures.where(F.col("body").isNotNull())
             .withColumn("category", F.regexp_extract("url", layout.listing_url, 1).try_cast("int"))
             .withColumn("page_no", F.regexp_extract("url", layout.listing_url, 2).try_cast("int"))
             .where(F.col("category").isNotNull() & F.col("page_no").between(0, layout.pages - 1)))
    if categories is not None:
        pages = pages.where(F.col("category").isin([int(c) for c in categories]))
    return pages.withColumn("category_pos", _category_position(categories))


def capture_page_inventory(captures: DataFrame, categories: Sequence[int] | None = None,
                           layout: CaptureLayout = DEFAULT_LAYOUT) -> DataFrame:
    """``(run_id, category, page_no, page_order)`` of every distinct listing page fetched."""
    pages = listing_pages(captures, categories, layout).select("run_id", "category", "page_no", "category_pos").distinct()
    w = Window.partitionBy("run_id").orderBy("category_pos", "page_no")
    return pages.withColumn("page_order", F.row_number().over(w)).select("run_id", "category", "page_no", "page_order")


def capture_runs(captures: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """``(run_id, taken_at)`` of capture runs not yet registered in ``crawl_runs``."""
    runs = captures.groupBy("run_id").agg(F.min("taken_at").alias("taken_at"))
    stored = crawl_runs.select("run_id")
    return runs.join(stored, "run_id", "left_anti")


def register_runs(captures: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """New ``crawl_runs`` rows for capture runs, whether or not their fetches succeeded."""
    return capture_runs(captures, crawl_runs).select("run_id", "taken_at")
