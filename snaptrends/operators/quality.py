"""Store health: rule checks, repeated deliveries, empty runs and per-run figures.

Rule checks return one row per offending row with the *first* rule it breaks, so
accepted plus rejected rows account for the whole table.  Lookups against
``listings`` and ``titles`` are left joins whose keys are unique in the looked-up
table (the store's promise), so they never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptrends.operators.sizing import join_present
from snaptrends.functions.text import text_too_long, unwrap_embed
from snaptrends.sources.store import Tables


def _first_failure(rules: list[tuple[Column, str]]) -> Column:
    chain = None
    for failed, reason in rules:
        chain = F.when(failed, F.lit(reason)) if chain is None else chain.when(failed, F.lit(reason))
    return chain


def _known(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.select(key).where(F.col(key).isNotNull()).withColumn(flag, F.lit(True))


def listing_links(tables: Tables) -> DataFrame:
    """``(listing_id, title_id, linked)``: whether each listing's title id is a stored title."""
    known_titles = _known(tables.titles, "title_id", "title_known")
    return (join_present(tables.listings.select("listing_id", "title_id"), known_titles, "title_id")
            .select("listing_id", "title_id", F.coalesce("title_known", F.lit(False)).alias("linked")))


def check_stats(tables: Tables) -> DataFrame:
    """Distinct counter rows breaking a rule: nulls, unknown listing, unknown run."""
    runs = _known(tables.crawl_runs, "run_id", "run_known")
    rows = (tables.listing_stats
            .join(_known(tables.listings, "listing_id", "listing_known"), "listing_id", "left")
            .join(runs, "run_id", "left")
            .distinct())
    reason = _first_failure([
        (F.col("listing_id").isNull(), "listing_id null"),
        (F.col("run_id").isNull(), "run_id null"),
        (F.col("supply").isNull(), "supply null"),
        (F.col("demand").isNull(), "demand null"),
        (F.col("listing_known").isNull(), "unknown listing"),
        (F.col("run_known").isNull(), "unknown run"),
    ])
    return (rows.withColumn("reject_reason", reason).where(F.col("reject_reason").isNotNull())
            .select("listing_id", "supply", "demand", "run_id", "reject_reason"))


def check_listings(tables: Tables) -> DataFrame:
    """Listings breaking a rule: nulls, name over 100 characters, unknown title, unknown run."""
    runs = _known(tables.crawl_runs, "run_id", "run_known")
    titles = _known(tables.titles, "title_id", "title_known")
    rows = join_present(tables.listings, titles, "title_id").join(runs, "run_id", "left")
    reason = _first_failure([
        (F.col("name").isNull(), "name null"),
        (F.col("uploaded_at").isNull(), "uploaded_at null"),
        (F.col("size_bytes").isNull(), "size_bytes null"),
        (F.col("run_id").isNull(), "run_id null"),
        (text_too_long(F.col("name")), "name too long"),
        (F.col("title_id").isNotNull() & F.col("title_known").isNull(), "unknown title"),
        (F.col("run_known").isNull(), "unknown run"),
    ])
    return (rows.withColumn("reject_reason", reason).where(F.col("reject_reason").isNotNull())
            .select("listing_id", "title_id", "run_id", "reject_reason"))


def check_titles(tables: Tables) -> DataFrame:
    """Titles breaking a rule: NULL run, text over 100 characters, unknown run."""
    runs = _known(tables.crawl_runs, "run_id", "run_known")
    rows = tables.titles.join(runs, "run_id", "left")
    reason = _first_failure([
        (F.col("run_id").isNull(), "run_id null"),
        (text_too_long(F.col("title")), "title too long"),
        (text_too_long(F.col("media_url")), "media_url too long"),
        (F.col("run_known").isNull(), "unknown run"),
    ])
    return (rows.withColumn("reject_reason", reason).where(F.col("reject_reason").isNotNull())
            .select("title_id", "run_id", "reject_reason"))


def dedupe_stats(listing_stats: DataFrame) -> DataFrame:
    """One row per (listing_id, run_id); repeated deliveries collapse to one.

    Repeated rows of a pair are identical copies, so any of them is the answer; the
    column maxima are taken so the result never depends on row order, and the job
    is a plain hash aggregation with map-side combining.
    """
    return (listing_stats.groupBy("listing_id", "run_id")
            .agg(F.max("supply").alias("supply"), F.max("demand").alias("demand")))


def write_by_run(df: DataFrame, path: str) -> None:
    """Write a table partitioned by ``run_id``.

    The rebalance hint lets adaptive execution split a huge run (one run may hold a
    large share of all rows) over several writers and merge small runs.
    """
    df.hint("rebalance", "run_id").write.mode("overwrite").partitionBy("run_id").parquet(path)


def empty_runs(tables: Tables) -> DataFrame:
    """Registered runs without a single counter row."""
    seen = tables.listing_stats.select("run_id").distinct()
    return tables.crawl_runs.join(seen, "run_id", "left_anti").select("run_id", "taken_at")


def run_summary(tables: Tables) -> DataFrame:
    """Per run: distinct listings counted, how many are linked or unknown, summed counters.

    Runs without counters appear with zeros.  Both aggregation levels run on the
    partitioning of the ``listing_id`` join, so the fact rows shuffle once.
    """
    links = listing_links(tables).withColumn("known", F.lit(True))
    rows = tables.listing_stats.join(links, "listing_id", "left").distinct()
    per_listing = (rows.groupBy("run_id", "listing_id")
                   .agg(F.sum(F.col("supply").cast("bigint")).alias("supply"),
                        F.sum(F.col("demand").cast("bigint")).alias("demand"),
                        F.max(F.coalesce("linked", F.lit(False)).cast("int")).alias("linked"),
                        F.max(F.col("known").isNull().cast("int")).alias("unknown")))
    per_run = (per_listing.groupBy("run_id")
               .agg(F.count(F.lit(1)).alias("listings"),
                    F.sum("linked").cast("bigint").alias("linked"),
                    F.sum("unknown").cast("bigint").alias("unknown"),
                    F.sum("supply").alias("supply"),
                    F.sum("demand").alias("demand")))
    out = tables.crawl_runs.join(per_run, "run_id", "left")
    return out.select("run_id", "taken_at",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ["listings", "linked", "unknown", "supply", "demand"]])


def clean_media_urls(titles: DataFrame) -> DataFrame:
    """Stored trailer links with left-over embed markup replaced by the embedded address."""
    return titles.select("title_id", unwrap_embed(F.col("media_url")).alias("media_url"))


# Rows per arrival block when locating late rows: the running maximum inside a block
# is a window over at most this many rows.
ARRIVAL_BLOCK_ROWS = 1_000_000


def late_stats(listing_stats: DataFrame) -> DataFrame:
    """Counter rows that arrived after a row of a newer run.

    Files arrive in order of their modification time, and rows of a file in stored order.
    Files of one time are one delivery, of which none came first.  A table rewritten in one
    go has lost the order in which its rows once arrived; only what its files show is found.
    Rows are cut into blocks of :data:`ARRIVAL_BLOCK_ROWS`, so that a large file is no
    single task's work.  Output: the row and ``newer_run_id``, the newest run that had
    arrived before it.
    """
    rows = listing_stats.select(
        "listing_id", "supply", "demand", "run_id",
        F.col("_metadata.file_path").alias("file_path"),
        F.unix_micros(F.col("_metadata.file_modification_time")).alias("modified"),
        F.col("_metadata.row_index").alias("row_index"),
    ).withColumn("block", F.floor(F.col("row_index") / ARRIVAL_BLOCK_ROWS))
    blocks = rows.groupBy("modified", "file_path", "block").agg(F.max("run_id").alias("block_max"))
    earlier_blocks = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier_times = Window.orderBy("modified").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each delivery.
    deliveries = blocks.groupBy("modified").agg(F.max("block_max").alias("delivery_max")).withColumn(
        "max_before", F.max("delivery_max").over(earlier_times)).select("modified", "max_before")
    before = (blocks.withColumn("max_before_block", F.max("block_max").over(earlier_blocks)).join(deliveries, "modified")
              .select("file_path", "block", F.greatest("max_before", "max_before_block").alias("max_before_block")))
    within = (Window.partitionBy("file_path", "block").orderBy("row_index")
              .rowsBetween(Window.unboundedPreceding, -1))
    scored = (rows.join(before, ["file_path", "block"])
              .withColumn("max_in_block", F.max("run_id").over(within))
              .withColumn("newer_run_id", F.greatest("max_before_block", "max_in_block")))
    return (scored.where(F.col("newer_run_id") > F.col("run_id"))
            .select("listing_id", "supply", "demand", "run_id", "newer_run_id"))
