"""A corpus pipeline: from raw documents to shuffled, balanced training shards.

``STAGES`` names the stages in order.  Each takes the session, the documents that the stage
before it kept (read from Parquet) and the folder of the tables, and returns the documents
it keeps; the last adds ``shard`` and ``slot``, in place of columns so named.  Ids may be null or
repeat: rows are told apart by the file they stand in and their place there.  Other columns
pass through unread, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaptrends.llm import benchmark, language, mixing, neardup, sharding
from snaptrends.llm.tables import read, stored
from snaptrends.session import prepare

SHARDS = 16
ROW = "row"


def numbered(docs: DataFrame) -> DataFrame:
    """``row, document``: each document with a number of its own, without writing them again.

    The number is made of the file's place among all files of ``docs``, sorted by path, and the
    row's place in it.  Unlike numbers counted by each read, it doesn't depend on how files are
    packed into partitions, which changes with the cores at hand.
    """
    place = docs.select(F.struct("*").alias("document"), "_metadata.file_path", "_metadata.row_index")
    # One row for each file, as the list of files that Spark's driver holds.
    files = docs.select("_metadata.file_path").distinct().select(
        "file_path", F.row_number().over(Window.orderBy("file_path")).cast("long").alias("file"))
    return place.join(F.broadcast(files), "file_path").select(
        (F.shiftleft("file", 36) + F.col("row_index")).alias(ROW), "document")


def by_row(rows: DataFrame) -> DataFrame:
    """What the operators read of numbered documents, under the row's number as id."""
    return rows.select(F.col(ROW).alias("doc_id"), "document.source", "document.text")


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str, least: float = 0.5) -> DataFrame:
    """Documents whose text has a language that makes up at least half of it."""
    prepare(spark)
    found = language.identify(docs.select(F.struct("*").alias("document"), "text"), docs, columns=["document"])
    return found.filter((F.col("lang_pred") != "und") & (F.col("score") >= least)).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of nearly equal texts, and all others."""
    prepare(spark)
    rows = numbered(docs)
    kept = neardup.near_duplicates(by_row(rows), percent=80).filter("kept").select(F.col("doc_id").alias(ROW))
    return rows.join(kept, ROW, "left_semi").select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of any benchmark item."""
    items = read(spark, folder, "benchmark")
    rows = numbered(docs)
    hit = benchmark.overlap(by_row(rows), items).filter("n_hit > 0").select(F.col("doc_id").alias(ROW))
    return rows.join(hit, ROW, "left_anti").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    prepare(spark)
    rows = numbered(docs)
    taken = mixing.mix_sources(by_row(rows)).filter("copies > 0").select(F.col("doc_id").alias(ROW), "copies")
    return rows.join(taken, ROW).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their shard and their slot in it."""
    prepare(spark)
    kept = [F.col(c) for c in docs.columns if c not in ("shard", "slot")]
    rows = docs.select(F.struct(*kept).alias("document"), "doc_id", "source", "text")
    return sharding.shard_rows(rows, SHARDS, ["doc_id", "source", "text"]).select("document.*", "shard", "slot")


STAGES = [
    ("language", keep_identified),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next reads it."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
