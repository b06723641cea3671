"""Removing repeated passages by a radix sort of suffixes that stops at a fixed depth.

Two suffixes that agree in their first LENGTH bytes start a repeated string.  To find them,
suffixes are dealt into groups digit by digit, coarse digits first, and only groups that
hold different strings go on to the next pass:

1. Consecutive suffixes are handled together while they share an anchor, which is the gram
   of GRAM bytes with the smallest hash in their first LENGTH bytes.  Equal strings have the
   same anchor at the same place, so the anchor's gram is the first digit.
2. In groups that aren't settled, runs of up to STRIP suffixes are dealt by the bytes that
   all of them hold.
3. What is still open is dealt by all LENGTH bytes, one suffix at a time; equal groups are
   now exactly the repeated strings.

A run that equals an earlier one as a whole is settled at once, and a group with one member
drops out, so few suffixes get past the first pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptrends.llm.text import OTHER_VALUES, Texts, mix, pieces

LENGTH = 100
GRAM = 37
STRIP = 8
WIDTH = LENGTH - GRAM + 1
TOP = np.uint64(0xFFFFFFFF00000000)
# What is known of a run of suffixes: nothing yet, all start earlier too, or some may.
NEW, REPEATED, OPEN = 0, 1, 2
# The first digit of a run, a hash of all its bytes, its place, and its length times 4 plus its state.
RUNS = "gram long, cell long, doc long, place long, run long"


def anchored_runs(piece: Texts, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and anchor of every run of suffixes, over all texts."""
    best, done = (grams & TOP) | np.arange(len(grams), dtype=np.uint64), 1
    while done < WIDTH:
        step = min(done, WIDTH - done)
        best = np.minimum(best[:max(len(best) - step, 0)], best[step:])
        done += step
    anchors = (best & ~TOP).astype(np.int64)
    text_end = np.repeat(piece.offsets[1:], np.diff(piece.offsets))[:len(anchors)]
    starts = np.flatnonzero(np.arange(len(anchors)) + LENGTH <= text_end)
    anchors = anchors[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    return starts[first], np.diff(np.append(first, len(starts))), anchors[first]


def finer_runs(spans: Callable, starts: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs cut where a suffix's distance from its anchor is a multiple of ``width``.

    Gives start and length of each part, and where a whole part would start.
    """
    near = starts[:, None] + np.arange(WIDTH)
    anchors = starts + np.argmin(spans(near, near + GRAM) & TOP, axis=1)
    each = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    whole = each - (each - np.repeat(anchors, counts)) % width
    new = np.ones(len(each), bool)
    new[1:] = (whole[1:] != whole[:-1]) | (each[1:] != each[:-1] + 1)
    first = np.flatnonzero(new)
    return each[first], np.diff(np.append(first, len(each))), whole[first]


def joined(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of suffixes with those that touch or overlap made one."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate((starts + counts)[order])
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > ends[:-1]
    first = np.flatnonzero(new)
    return starts[first], ends[np.append(first[1:], len(starts))[:len(first)] - 1] - starts[first]


def settled_here(gram, cell, doc, place) -> tuple[np.ndarray, np.ndarray]:
    """What the runs of one piece tell about each other: their states, and who must meet others.

    A run equal to an earlier one is repeated.  Where a group holds different runs, each is
    open already, and the first of two of them stand for the group in the shuffle.
    """
    order = np.lexsort((place, doc, cell, gram))
    gram, cell, doc, place = (x[order] for x in (gram, cell, doc, place))
    new_gram, new_cell = np.ones(len(order), bool), np.ones(len(order), bool)
    new_gram[1:] = gram[1:] != gram[:-1]
    new_cell[1:] = new_gram[1:] | (cell[1:] != cell[:-1])
    begins = np.flatnonzero(new_cell)
    run = np.cumsum(new_cell) - 1
    group = np.cumsum(new_gram) - 1
    mixed = (np.bincount(group[begins]) > 1)[group]
    ends_group = np.append(new_gram[begins[1:]], True)
    later = (doc != doc[begins[run]]) | (place != place[begins[run]])
    state, shuffled = np.empty(len(order), np.int32), np.empty(len(order), bool)
    state[order] = np.where(later, REPEATED, np.where(mixed, OPEN, NEW))
    shuffled[order] = ~later & (~mixed | new_cell & (new_gram | ends_group[run]))
    return state, shuffled


def runs_to_settle(width: int | None) -> Callable:
    """Batches of ``doc, tag, text`` to the runs of a pass, with columns as in RUNS.

    Without a width all suffixes are taken, else the open ones of a fourth column ``runs``;
    runs known to be repeated are handed on.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            piece = Texts(batch.column(2))
            spans, check = piece.hasher(), piece.hasher(OTHER_VALUES)
            known = np.zeros((2, 0), np.int64)
            if width is None:
                at = np.arange(max(len(piece.bytes) - GRAM + 1, 0))
                grams = spans(at, at + GRAM)
                starts, counts, anchors = anchored_runs(piece, grams)
                gram = grams[anchors]
            else:
                starts, counts, state = listed_runs(piece, batch.column(3))
                known = np.stack([starts, counts])[:, state == REPEATED]
                starts, counts, whole = finer_runs(spans, starts[state == OPEN], counts[state == OPEN], width)
                gram = spans(whole + width - 1, whole + LENGTH)
            cell = check(starts, starts + counts + LENGTH - 1)
            docs, tags = np.asarray(batch.column(0)), np.asarray(batch.column(1))

            def placed(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                owner = np.searchsorted(piece.offsets, starts, "right") - 1
                return docs[owner], starts - piece.offsets[owner] << 32 | tags[owner]

            doc, place = placed(starts)
            state, shuffled = settled_here(gram, cell, doc, place) if len(starts) else (starts, starts > 0)
            repeated = joined(*np.hstack([known, np.stack([starts, counts])[:, state == REPEATED]]))
            settled = [(*repeated, REPEATED), (starts[state == OPEN], counts[state == OPEN], OPEN)]
            parts = [(gram[shuffled].view(np.int64), cell[shuffled].view(np.int64), doc[shuffled], place[shuffled],
                      counts[shuffled] << 2 | NEW)]
            for starts, counts, state in settled:
                doc, place = placed(starts)
                # A gram of their own spreads settled runs over all tasks.
                own = mix(doc.astype(np.uint64) ^ mix(place.astype(np.uint64))).view(np.int64)
                parts.append((own, np.zeros(len(starts), np.int64), doc, place, counts << 2 | state))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)],
                                             ["gram", "cell", "doc", "place", "run"])
    return run


def listed_runs(piece: Texts, runs: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts in the piece, lengths and states of the runs listed with each text."""
    counts = np.asarray(pc.list_value_length(runs).fill_null(0))
    start, count, state = (np.asarray(c).astype(np.int64) for c in runs.flatten().flatten())
    return start + np.repeat(piece.offsets[:-1], counts), count, state


def settle(runs: DataFrame) -> DataFrame:
    """``doc, tag, runs``: per text, the runs that are repeated or still open after a pass.

    A run is repeated if an equal one starts earlier, and open if its group holds others.
    """
    group = Window.partitionBy("gram")
    rank = F.rank().over(Window.partitionBy("gram", "cell").orderBy("doc", "place"))
    mixed = F.min("cell").over(group) != F.max("cell").over(group)
    state = F.col("run").bitwiseAND(3).cast("int")
    known = F.when(state != NEW, state).when(F.col("rank") > 1, REPEATED).when(F.col("mixed"), OPEN)
    left = (runs.repartition("gram").withColumn("rank", rank).withColumn("mixed", mixed)
            .withColumn("state", known).filter("state is not null"))
    return left.select("doc", F.col("place").bitwiseAND(0xFFFFFFFF).alias("tag"), F.struct(
        F.shiftright("place", 32).cast("int").alias("at"), F.shiftright("run", 2).cast("int").alias("n"), "state").alias("run")
    ).groupBy("doc", "tag").agg(F.collect_list("run").alias("runs"))


def without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of ``doc_id, text, runs`` to what is left of each text."""
    for batch in pieces(batches, "text"):
        piece = Texts(batch.column(1))
        starts, counts, state = listed_runs(piece, batch.column(2))
        starts, lengths = joined(starts[state == REPEATED], counts[state == REPEATED] + LENGTH - 1)
        edges = np.zeros(len(piece.bytes) + 1, np.int8)
        edges[starts], edges[starts + lengths] = 1, -1
        gone = np.cumsum(edges[:-1], dtype=np.int8) > 0
        begins = gone & np.insert(~gone[:-1], 0, True)[:len(gone)]
        first = piece.offsets[:-1][np.diff(piece.offsets) > 0]
        begins[first] = gone[first]
        before, stretches = (np.concatenate(([0], np.cumsum(x)))[piece.offsets] for x in (gone, begins))
        kept = pa.Array.from_buffers(pa.large_binary(), piece.n, [None, pa.py_buffer(piece.offsets - before), pa.py_buffer(piece.bytes[~gone])])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(piece.offsets)), pa.array(np.diff(before)),
             pa.array(np.diff(stretches)), kept.cast(pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs (doc_id, text)``.

    Removes each byte covered by a string of LENGTH bytes that also starts earlier: in a
    document with a smaller id, or further up in the same one.  ``kept`` has the other bytes.
    Null texts are empty.  Rows that share an id count as one document whose texts start
    together, and equal ones get the same result; null ids are one id, after all others.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"), F.crc32(text).alias("tag"), text.alias("text"))
    left = settle(texts.select("doc", "tag", "text").mapInArrow(runs_to_settle(None), RUNS))
    for width in (STRIP, 1):
        # All joins need the same columns of the texts, so Spark shuffles them once.
        opened = texts.join(left, ["doc", "tag"]).select("doc", "tag", "text", "runs", "doc_id")
        left = settle(opened.mapInArrow(runs_to_settle(width), RUNS))
    return texts.join(left, ["doc", "tag"], "left").select("doc_id", "text", "runs").mapInArrow(
        without_repeats, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
