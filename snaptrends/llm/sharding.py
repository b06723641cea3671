"""Shuffling a corpus into equal shards with a Feistel permutation of row numbers.

Every row gets a global row number, a keyed permutation of all numbers gives its place,
and the place gives shard and slot.  Anyone who knows the seed and the number of rows can
compute where a row went, and no shuffle of the texts is needed to decide it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024
ROUNDS = 6
WALKS = 32


def numbered(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``row_number`` (0, 1, 2 ... over all rows) and ``row_total``.

    Rows are ordered by hash bucket of their keys and then by key, so numbering needs no
    single sorted stream: buckets are counted first, and each starts where the one before
    it ends.  The number depends on the keys alone; rows equal in all keys get consecutive
    numbers in any order.  Null keys are values like any other.
    """
    keyed = rows.withColumn("__hash", F.xxhash64(*keys)).withColumn("__bucket", F.pmod("__hash", F.lit(BUCKETS)))
    sizes = keyed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = sizes.select("__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"),
                          F.sum("__n").over(everything).alias("row_total"))
    within = Window.partitionBy("__bucket").orderBy("__hash", *keys)
    # `starts` never has more than BUCKETS rows.
    return (keyed.withColumn("__rank", F.row_number().over(within) - 1)
            .drop("row_total").join(F.broadcast(starts), "__bucket")
            .withColumn("row_number", F.col("__start") + F.col("__rank"))
            .drop("__hash", "__bucket", "__start", "__rank"))


def quotient(x: Column, y: Column) -> Column:
    """Whole-number division of non-negative numbers, exact for all of them."""
    return ((x - x % y) / y).cast("long")


def permuted(number: Column, total: Column, seed: int) -> Column:
    """The place of ``number`` under a keyed permutation of 0 .. total - 1.

    A number is split into two digits of about sqrt(total) values each, and every round
    shifts one digit by a hash of the other, which can be undone.  The digits can express
    slightly more than ``total`` values, fewer than sqrt(total) more; a place beyond the end
    is permuted again until it falls inside.  WALKS steps suffice with certainty up to
    WALKS ** 2 rows, and beyond that but for a chance under WALKS ** -WALKS a row; a row
    that needed more would end the job with an error rather than get a wrong place.
    """
    high = F.ceil(F.sqrt(total)).cast("long")
    low = F.ceil(total / high).cast("long")

    def once(x: Column) -> Column:
        def turn(pair: Column, i: Column) -> Column:
            size = F.when(i % 2 == 0, high).otherwise(low)
            shift = F.pmod(F.xxhash64(F.lit(seed), i, pair["b"]), size)
            return F.struct(pair["b"].alias("a"), F.pmod(pair["a"] + shift, size).alias("b"))
        start = F.struct(quotient(x, low).alias("a"), (x % low).alias("b"))
        return F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), start, turn,
                           lambda pair: pair["a"] * low + pair["b"])

    walked = F.aggregate(F.sequence(F.lit(1), F.lit(WALKS)), once(number),
                         lambda x, _: F.when(x >= total, once(x)).otherwise(x))
    return F.when(walked < total, walked).otherwise(F.raise_error(F.lit("no place found for a row")).cast("long"))


def shard_rows(rows: DataFrame, shards: int, keys: list[str], seed: int = 17) -> DataFrame:
    """Add ``shard`` and ``slot``: a reproducible shuffle of all rows into equal shards.

    Shard sizes differ by one row at most, and slots count from 0 without gaps.  Columns of
    these names, ``row_number`` and ``row_total`` are replaced.  No rows give no rows.
    """
    placed = numbered(rows, keys).withColumn("__place", permuted(F.col("row_number"), F.col("row_total"), seed))
    return (placed.withColumn("shard", (F.col("__place") % shards).cast("int"))
            .withColumn("slot", quotient(F.col("__place"), F.lit(shards)))
            .drop("__place", "row_number", "row_total"))


def size_and_checksum(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` (bytes of the text and 1) and ``text_crc32``; a null text has no bytes."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
