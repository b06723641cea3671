"""Schemas of the store tables and of captured documents.

The store is a periodic-snapshot model: ``listing_stats`` (one row per listing and
crawl run, the fact table) -> ``listings`` -> ``titles``, every row stamped with the
``run_id`` of a ``crawl_runs`` row.
"""

from pyspark.sql import types as T

CRAWL_RUNS = T.StructType([
    T.StructField("run_id", T.LongType(), False),
    T.StructField("taken_at", T.TimestampNTZType(), True),
])

TITLE_ATTRIBUTES = ["title", "released", "rating", "votes", "critic_score", "critic_reviews",
                    "audience_score", "audience_reviews", "media_url"]

TITLES = T.StructType([
    T.StructField("title_id", T.LongType(), False),
    T.StructField("title", T.StringType(), True),
    T.StructField("released", T.DateType(), True),
    T.StructField("rating", T.IntegerType(), True),
    T.StructField("votes", T.IntegerType(), True),
    T.StructField("critic_score", T.IntegerType(), True),
    T.StructField("critic_reviews", T.IntegerType(), True),
    T.StructField("audience_score", T.IntegerType(), True),
    T.StructField("audience_reviews", T.IntegerType(), True),
    T.StructField("media_url", T.StringType(), True),
    T.StructField("run_id", T.LongType(), False),
])

LISTINGS = T.StructType([
    T.StructField("listing_id", T.LongType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("uploaded_at", T.TimestampNTZType(), False),
    T.StructField("size_bytes", T.LongType(), False),
    T.StructField("title_id", T.LongType(), True),
    T.StructField("run_id", T.LongType(), False),
])

LISTING_STATS = T.StructType([
    T.StructField("listing_id", T.LongType(), False),
    T.StructField("supply", T.IntegerType(), False),
    T.StructField("demand", T.IntegerType(), False),
    T.StructField("run_id", T.LongType(), False),
])

CAPTURES = T.StructType([
    T.StructField("run_id", T.LongType(), False),
    T.StructField("taken_at", T.TimestampNTZType(), False),
    T.StructField("url", T.StringType(), False),
    T.StructField("body", T.StringType(), True),
])

STORE_TABLES = {
    "crawl_runs": CRAWL_RUNS,
    "titles": TITLES,
    "listings": LISTINGS,
    "listing_stats": LISTING_STATS,
}

# Longest text the store accepts in name, title and media_url (characters).
MAX_TEXT = 100
