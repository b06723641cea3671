"""Top-k with consecutive ranks.

Ties are broken by the caller's full ordering, so ranks are 1..n with no gaps or
shared positions.  With a cap ``k`` the plan is a ``TakeOrderedAndProject`` (each
task keeps only its best k rows) and the rank is numbered on the at most k rows
that remain.  Without a cap the rows are range-partitioned by the ordering and
numbered within each range, so no single task ever holds all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptrends.operators.sizing import measured


def top_ranked(df: DataFrame, order: Sequence[Column], k: int | None, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order`` with ``rank`` 1..n (all rows if ``k`` is None)."""
    if k is not None:
        top = df.orderBy(*order).limit(k)
        return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    ranged = measured(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ranges")
    sizes = ranged.groupBy("_part").count()
    before = F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    # One row for each partition.
    starts = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (ranged.withColumn("_place", place).join(starts, "_part")
            .withColumn(rank_col, (F.col("_start") + F.col("_place")).cast("int")).drop("_part", "_place", "_start"))
