"""Weighted list ranking: sums along linked lists that are spread over a cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptrends.llm.tables import stored


def followed(values: list[str]) -> Callable:
    """Sums of ``values`` from each item to the end, for lists that lie in one task, by pointer jumping."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [frame for frame in frames if len(frame)]
        if not held:
            return
        rows = pd.concat(held, ignore_index=True)
        item, following = rows["item"].to_numpy(), rows["next"].fillna(-1).to_numpy(np.int64)
        order = np.argsort(item)
        end = len(item)
        at = np.append(order[np.minimum(np.searchsorted(item[order], following), end - 1)], end)
        at[:end][following < 0] = end
        sums = np.vstack([rows[values].to_numpy(np.int64), np.zeros((1, len(values)), np.int64)])
        while (at != end).any():
            sums, at = sums + sums[at], at[at]
        yield pd.DataFrame({"item": item} | {v: sums[:end, i] for i, v in enumerate(values)})
    return run


def sums_to_end(links: DataFrame, values: list[str], small: int = 1 << 15) -> DataFrame:
    """``item`` and, for each of ``values``, its sum over the list from the item to the end.

    ``links (item, next, *values)`` holds one row for each item, with non-negative integers as
    items; the last one of a list has a null ``next``.  In each round about a quarter of the
    items leave, none beside another, and hand their values to the item before them.  Once at
    most ``small`` items are left, one task follows them to the end; then the others come
    back in reverse order, each adding its own values to the sums of the item after it.
    """
    def leaves(turn: int) -> Column:
        heads = lambda c: F.coalesce(F.pmod(F.xxhash64(F.lit(turn), c), F.lit(2)) == 1, F.lit(False))
        return heads(F.col("item")) & ~(heads(F.col("next")) & F.col("next").isNotNull())

    rounds = [stored(links.select("item", "next", *values), "links")]
    while rounds[-1].count() > small:
        turn, left = len(rounds), rounds[-1]
        gone = left.filter(leaves(turn)).select(F.col("item").alias("next"), F.col("next").alias("after"), *[F.col(v).alias(f"{v}_gone") for v in values])
        kept = left.filter(~leaves(turn)).join(gone.withColumn("is_gone", F.lit(True)), "next", "left")
        rounds.append(stored(kept.select("item", F.when(F.col("is_gone"), F.col("after")).otherwise(F.col("next")).alias("next"),
                                         *[(F.col(v) + F.coalesce(f"{v}_gone", F.lit(0))).alias(v) for v in values]), "links"))
    types = "item long, " + ", ".join(f"{v} long" for v in values)
    found = stored(rounds[-1].repartition(1).mapInPandas(followed(values), types), "list-sums")
    for turn in range(len(rounds) - 1, 0, -1):
        gone = rounds[turn - 1].filter(leaves(turn))
        after = found.select(F.col("item").alias("next"), *[F.col(v).alias(f"{v}_after") for v in values])
        back = gone.join(after, "next", "left").select("item", *[(F.col(v) + F.coalesce(f"{v}_after", F.lit(0))).alias(v) for v in values])
        found = found.union(stored(back, "list-sums"))
    return found
