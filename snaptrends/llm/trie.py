"""A trie of the prefixes that conversations share, measured along its Euler tour.

A node is a distinct sequence of first turns.  The tour enters and exits every node once;
its arcs form one linked list, and sums of weights along that list, taken by list ranking, give the
totals of each subtree as the difference between the places where the tour enters and exits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptrends.llm.lists import sums_to_end
from snaptrends.llm.tables import stored
from snaptrends.llm.text import BASE, powers
from snaptrends.llm.turns import NONE, fingerprinted, in_order

SLICES = 64
HASHES = ["a", "b", "above_a", "above_b"]
PREFIXES = "conv_id long, part int, size long, depth long, " + ", ".join(f"{h} long" for h in HASHES)


def shifted(hashes: np.ndarray, depth: int, before: np.ndarray) -> np.ndarray:
    """Hashes of sequences that continue one of ``depth`` turns with hashes ``before``."""
    return hashes * np.uint64(pow(int(BASE), depth, 1 << 64)) + before[:, None]


def prefix_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in order to the hashes of the sequence up to each turn and up to the one before it.

    Sequences start anew in each part; ``continued`` joins those that began in an earlier one.
    """
    conv_id, depth, before = None, 0, np.zeros(2, np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        conv, part, size, *prints = (np.asarray(c) for c in batch.columns)
        n = len(conv)
        starts = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
        own = np.arange(n) - np.repeat(starts, np.diff(np.append(starts, n)))
        terms = np.stack(prints).view(np.uint64) * powers(n)[0][own]
        sums = np.cumsum(terms, axis=1, dtype=np.uint64)
        here = sums - np.repeat((sums - terms)[:, starts], np.diff(np.append(starts, n)), axis=1)
        above, own = here - terms, own + 1
        if conv[0] == conv_id:
            first = slice(0, starts[1] if len(starts) > 1 else n)
            here[:, first], above[:, first] = (shifted(x[:, first], depth, before) for x in (here, above))
            own[first] += depth
        conv_id, depth, before = conv[-1], int(own[-1]), here[:, -1].copy()
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (conv, part, size, own, *here.view(np.int64), *above.view(np.int64))],
                                         ["conv_id", "part", "size", "depth", *HASHES])


def continued(carried: dict[int, tuple]) -> Callable:
    """Completes the hashes of conversations that began in an earlier part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            conv, part, size, depth = (np.array(c) for c in batch.columns[:4])
            hashes = np.stack([np.asarray(c) for c in batch.columns[4:]]).view(np.uint64).copy()
            for number in set(part.tolist()) & carried.keys():
                conv_id, done, before = carried[number]
                rows = np.flatnonzero((part == number) & (conv == conv_id))
                hashes[:, rows] = shifted(hashes[:, rows], done, np.array(before * 2, np.int64).view(np.uint64))
                depth[rows] += done
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (conv, part, size, depth, *hashes.view(np.int64))], batch.schema.names)
    return run


def prefixes(turns: DataFrame) -> DataFrame:
    """Each turn's ``conv_id, size, depth`` and the hashes of the sequences that end at it and above it."""
    rows = in_order(fingerprinted(turns).withColumn("size", F.octet_length("text").cast("long")).drop("text"))
    found = stored(rows.select("conv_id", "part", "size", "print_a", "print_b").mapInArrow(prefix_hashes, PREFIXES), "prefixes")
    # One row for each part: only its last conversation can go on in the next.
    ends = found.groupBy("part").agg(F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "depth", "a", "b")).alias("last"))
    carried, last = {}, None
    for row in sorted(ends.collect()):
        end = row["last"].asDict()
        if last and last["conv_id"] == row["first"]:
            carried[row["part"]] = last["conv_id"], last["depth"], [last["a"], last["b"]]
            if end["conv_id"] == last["conv_id"]:
                whole = shifted(np.array([[end["a"]], [end["b"]]], np.int64).view(np.uint64), last["depth"],
                                np.array([last["a"], last["b"]], np.int64).view(np.uint64)).view(np.int64)
                end |= {"depth": end["depth"] + last["depth"], "a": int(whole[0, 0]), "b": int(whole[1, 0])}
        last = end
    return found.mapInArrow(continued(carried), PREFIXES).drop("part") if carried else found.drop("part")


def euler_tour(family: DataFrame) -> DataFrame:
    """``item, next, n_leaves, saved_tokens``: the arcs that enter (2 * id) and exit (2 * id + 1) each node.

    ``family`` has ``id, parent`` (null for the root), ``saved``.  Children are ordered by slice
    and id, so that those of a node with very many are linked in several tasks.
    """
    kin = family.filter("parent is not null").select("id", "parent", F.pmod(F.xxhash64("id"), F.lit(SLICES)).alias("slice"))
    slices = kin.groupBy("parent", "slice").agg(F.min("id").alias("head"))
    after = slices.withColumn("next_head", F.lead("head").over(Window.partitionBy("parent").orderBy("slice"))).drop("head")
    within = Window.partitionBy("parent", "slice").orderBy("id")
    siblings = kin.withColumn("next", F.lead("id").over(within)).join(after, ["parent", "slice"]).select(
        "id", F.coalesce(F.col("next") * 2, F.col("next_head") * 2, F.col("parent") * 2 + 1).alias("next"))
    children = slices.groupBy(F.col("parent").alias("id")).agg(F.min_by("head", "slice").alias("child"))
    enter = family.join(children, "id", "left").select(
        (F.col("id") * 2).alias("item"), F.coalesce(F.col("child") * 2, F.col("id") * 2 + 1).alias("next"),
        F.col("child").isNull().cast("long").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    leave = family.select("id").join(siblings, "id", "left").select(
        (F.col("id") * 2 + 1).alias("item"), "next", F.lit(0).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"))
    return enter.union(leave)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of ``turns (conv_id, turn, role, text)``, and where conversations end.

    Nodes have ``a, b`` (their key), ``conv_id`` (the smallest conversation that starts with these
    turns), ``depth, parent_conv_id, n_convs, n_children, n_leaves`` (childless nodes in the
    subtree, itself included) and ``saved_tokens`` (bytes of last texts that storing each node
    once saves in the subtree).  Ends have ``a, b, conv_id``, one row for each conversation.

    ``conversations (conv_id)`` may name further ones that have no turns; they end at the root.
    Null roles and texts are empty, null turn numbers come first, and turns of one number are
    ordered by role and a hash of their text.  Turns with a null ``conv_id`` are one conversation,
    which counts as the smallest.  Without any conversation there is no node.
    """
    rows = prefixes(turns)
    ends = rows.groupBy("conv_id").agg(F.max_by(F.struct("a", "b"), "depth").alias("end"))
    if conversations is not None:
        others = conversations.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(NONE)).alias("conv_id"), F.lit(None).cast("struct<a:long,b:long>").alias("end"))
        ends = ends.union(others).groupBy("conv_id").agg(F.max("end").alias("end"))
    ends = stored(ends.select("conv_id", F.coalesce("end.a", F.lit(0)).alias("a"), F.coalesce("end.b", F.lit(0)).alias("b")), "ends")
    nodes = rows.groupBy("a", "b").agg(*[F.min(c).alias(c) for c in ["conv_id", "depth", "size", "above_a", "above_b"]], F.count(F.lit(1)).alias("n_convs"))
    zero = F.lit(0).cast("long")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0").select(
        zero.alias("a"), zero.alias("b"), "conv_id", zero.alias("depth"), zero.alias("size"), F.lit(None).cast("long").alias("above_a"), F.lit(None).cast("long").alias("above_b"), "n_convs")
    nodes = stored(nodes.union(root).withColumn("id", F.monotonically_increasing_id()), "nodes")
    above = nodes.select(F.col("a").alias("above_a"), F.col("b").alias("above_b"), F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    family = stored(nodes.join(above, ["above_a", "above_b"], "left").select(
        "id", "parent", "a", "b", "conv_id", "depth", "parent_conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("size")).alias("saved")), "family")
    sums = sums_to_end(euler_tour(family), ["n_leaves", "saved_tokens"])
    enters = F.when(F.col("item") % 2 == 0, 1).otherwise(-1)
    totals = sums.groupBy(F.shiftright("item", 1).alias("id")).agg(*[F.sum(F.col(c) * enters).alias(c) for c in ["n_leaves", "saved_tokens"]])
    children = family.groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("n_children"))
    null = lambda c: F.nullif(F.col(c), F.lit(NONE)).alias(c)
    found = family.join(children, "id", "left").join(totals, "id").select(
        "a", "b", null("conv_id"), "depth", null("parent_conv_id"), "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens")
    return found, ends.select("a", "b", null("conv_id"))
