"""The corpus operators applied to whole tables of a folder, one function each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrends.llm import benchmark, language, mixing, neardup, packing, quality, repeats, rules, secrets, sharding, urls
from snaptrends.llm.tables import read


def held_out() -> Column:
    """Whether a document is kept from learning: one in four, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document."""
    docs = read(spark, folder, "documents")
    found = language.identify(docs, docs.filter(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same text, one of each kept."""
    return neardup.near_duplicates(read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    found = repeats.remove_repeats(read(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Places of secrets in every document, and how many of them look live."""
    return secrets.find_secrets(read(spark, folder, "documents"))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that aren't held out."""
    docs = read(spark, folder, "documents")
    found = quality.score_texts(docs, read(spark, folder, "labels").filter(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "score",
                        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether rules and outlier test keep it."""
    return rules.judge(read(spark, folder, "documents"))


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url."""
    return urls.filter_urls(read(spark, folder, "pages"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    mix = mixing.mix_sources(read(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).cast("long").alias("taken"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand inside benchmark passages, and the items hit."""
    found = benchmark.overlap(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle into 16 equal shards."""
    rows = sharding.size_and_checksum(read(spark, folder, "documents"))
    placed = sharding.shard_rows(rows, 16, ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of all documents stands in training sequences of 2048 tokens.

    The vocabulary lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = packing.pack(read(spark, folder, "documents"), vocabulary)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
