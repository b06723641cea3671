"""Mixing sources to target weights by fitting word budgets exactly.

Every source gets a budget of words.  Whole passes over a source come first; what is left
of the budget is filled with a subset of its documents whose lengths add up to it, found by
a bounded-knapsack table over the counts of documents by exact length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptrends.llm.tables import stored
from snaptrends.llm.text import word_count

TABLE_WORDS = 1 << 16
SLICES = 256


def source_targets(sizes: DataFrame, cycle: int = 3, most: int = 3) -> DataFrame:
    """Target words of each source: ``source, source_size, target``.

    Sources in code-point order, null last, weigh 1 .. ``cycle`` in turn and share all words.
    No target exceeds ``most`` times its source; the excess goes to the others by weight.
    Filling stops at one common level of words per weight, which is the largest of the levels
    reached when the sources that fill first are taken out one by one.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = (sources.withColumn("weight", turn % cycle + 1)
                .withColumn("most", F.col("source_size") * most))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0)))
             / F.sum("weight").over(after))
    return (weighted.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest below ``budget``.

    Each length first gives its even share, the longest lengths then close large gaps, and a
    reachability table over at most TABLE_WORDS words closes the rest, exactly if any subset can.
    """
    total = int((lengths * counts).sum())
    if budget <= 0 or total <= 0:
        return np.zeros(len(lengths), np.int64)
    taken = np.array([int(c) * min(budget, total) // total for c in counts], np.int64)
    left = budget - int((taken * lengths).sum())
    spare = counts - taken
    for i in np.argsort(-lengths, kind="stable"):
        if left <= TABLE_WORDS:
            break
        length = int(lengths[i])
        n = min(int(spare[i]), left // length if length > TABLE_WORDS else (left - TABLE_WORDS) // length + 1) if length else 0
        taken[i] += n
        spare[i] -= n
        left -= n * length
    left = min(left, TABLE_WORDS)
    reached, mask = 1, (1 << (left + 1)) - 1
    by = np.full(left + 1, -1, np.int64)
    items: list[tuple[int, int]] = []
    for i in np.argsort(-lengths, kind="stable"):
        length, n, step = int(lengths[i]), int(spare[i]), 1
        while n > 0 and 0 < length * min(step, n) <= left and not reached >> left & 1:
            step = min(step, n)
            new = (reached << length * step) & mask & ~reached
            if new:
                bits = np.unpackbits(np.frombuffer(new.to_bytes(left // 8 + 1, "little"), np.uint8), bitorder="little")
                by[np.flatnonzero(bits)] = len(items)
                items.append((i, step))
                reached |= new
            n -= step
            step *= 2
    at = reached.bit_length() - 1
    while at:
        i, n = items[by[at]]
        taken[i] += n
        at -= n * int(lengths[i])
    return taken


def _pick(group: pd.DataFrame) -> pd.DataFrame:
    size, target = int(group.source_size.iloc[0]), int(group.target.iloc[0])
    passes = target // size if size else 0
    extra = fit_budget(group["size"].to_numpy(), group["n"].to_numpy(), target - passes * size)
    return group[["source", "size"]].assign(passes=passes, extra=extra)


def mix_sources(docs: DataFrame, seed: int = 11, cycle: int = 3, most: int = 3) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, copies``.

    Which documents of a length get one pass more follows a seeded hash of id and text, so
    reruns agree.  A source may hold most of all documents: its lengths are counted before
    they meet, and ranks are taken within slices of the hash.  Rows that repeat an id are
    documents of their own; a null or empty text has size 0 and is never needed.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               F.xxhash64(F.lit(seed), "doc_id", "text").alias("h"))
                   .withColumn("slice", F.pmod("h", F.lit(SLICES))), "mix-sizes")
    targets = source_targets(sizes, cycle, most)
    slices = sizes.groupBy("source", "size", "slice").agg(F.count(F.lit(1)).alias("n"))
    lengths = sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    same = lambda a, b, *names: [a[c].eqNullSafe(b[c]) for c in names]
    with_targets = lengths.join(targets, same(lengths, targets, "source")).drop(targets["source"])
    picks = with_targets.groupBy("source").applyInPandas(_pick, "source string, size long, passes int, extra long")
    order = Window.partitionBy("source", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("before", F.coalesce(F.sum("n").over(order), F.lit(0))).drop("n")
    plan = starts.join(picks, same(starts, picks, "source", "size")).drop(picks["source"], picks["size"])
    rank = F.row_number().over(Window.partitionBy("source", "size", "slice").orderBy("h", "doc_id"))
    ranked = sizes.withColumn("rank", rank)
    taken = ranked.join(plan, same(ranked, plan, "source", "size", "slice")).select(
        "doc_id", ranked["source"], ranked["size"], (F.col("passes") + (F.col("before") + F.col("rank") <= F.col("extra")).cast("int")).alias("copies"))
    return taken.join(targets, same(taken, targets, "source")).select("doc_id", "size", "source_size", "target", "copies")
