"""Near-duplicate texts by an inverted join on MinHash signature coordinates.

Every distinct set of word shingles gets a signature, and is posted under each pair of
coordinate and value.  Documents similar enough agree in at least MATCHES of COORDINATES
coordinates (an agreement of 0.85 fails that for fewer than one pair in a million), so they
must meet in one of the rarest COORDINATES - MATCHES + 1 lists of either; longer lists are
skipped, which keeps passages that many documents share out of the join.  Collisions are
counted within a list, pairs above the threshold are confirmed on full sets, and a document
already merged into a group isn't compared with it again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptrends.llm.components import components
from snaptrends.llm.tables import stored
from snaptrends.llm.text import BASE, U64, Texts, mix, pieces, runs_of

COORDINATES = 32
MATCHES = 16
BLOCK_DOCUMENTS = 4096
BLOCK_SHINGLES = 4_000_000
FACTORS = np.random.default_rng(7).integers(1, 1 << 63, (COORDINATES, 2), dtype=np.uint64) | U64(1)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, in order of text, and where each text's begin."""
    piece = Texts(texts, lower=True)
    starts, ends, owner = piece.words()
    words = piece.hasher()(starts, ends)
    shingles, at = runs_of(words, owner, width)
    owners = owner[at]
    counts = np.bincount(owner, minlength=piece.n)
    first = np.concatenate(([0], np.cumsum(counts)[:-1]))
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        whole = U64(counts[i])
        with np.errstate(over="ignore"):
            for w in words[first[i]:first[i] + counts[i]]:
                whole = whole * BASE + w
        shingles, owners = np.append(shingles, mix(np.array([whole]))), np.append(owners, i)
    order = np.lexsort((shingles, owners))
    shingles, owners = shingles[order], owners[order]
    new = np.ones(len(order), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
    shingles, owners = shingles[new], owners[new]
    return shingles, np.searchsorted(owners, np.arange(piece.n + 1))


def signatures(width: int) -> Callable:
    """Batches of ``doc_id, text`` to ``doc_id, n_shingles, print_a, print_b, signature``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets, at = shingle_sets(batch.column(1), width)
            n, full = np.diff(at), np.diff(at) > 0
            minima = np.zeros((len(n), COORDINATES), np.uint64)
            prints = np.zeros((2, len(n)), np.uint64)
            if full.any():
                begin = at[:-1][full]
                for k, (a, b) in enumerate(FACTORS):
                    minima[full, k] = np.minimum.reduceat((sets ^ b) * a, begin)
                prints[0, full] = np.add.reduceat(sets, begin)
                prints[1, full] = np.add.reduceat(mix(sets ^ FACTORS[0, 0]), begin)
            keys = mix(minima + np.arange(COORDINATES, dtype=np.uint64) * BASE).view(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, COORDINATES, dtype=np.int32), keys.reshape(-1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), *(pa.array(p.view(np.int64)) for p in prints), lists],
                ["doc_id", "n_shingles", "print_a", "print_b", "signature"])
    return run


def in_blocks(rows: DataFrame, key: str, total: str, size: int) -> DataFrame:
    """Spread the groups of ``key`` over tasks so that any two members still meet in one.

    A group whose ``total`` exceeds ``size`` is cut into blocks by a hash, and each pair of
    blocks is a task's work; the others stay whole.  Adds ``block`` and sorts by group.
    """
    n = F.ceil(F.col(total) / size).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), n)
    other = F.explode(F.sequence(F.lit(0), n - 1))
    return (rows.withColumn("own", own).withColumn("other", other)
            .withColumn("block", F.greatest("own", "other") * 100_000 + F.least("own", "other")).drop("own", "other")
            .repartition(key, "block").sortWithinPartitions(key, "block"))


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of rows with equal first and last column, also across batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, block = np.asarray(batch.column(0)), np.asarray(batch.column(batch.num_columns - 1))
        cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]) | (block[1:] != block[:-1])) + 1), len(key)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if (key[start], block[start]) != last and held:
                yield pa.Table.from_batches(held)
                held = []
            last = key[start], block[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def linked(ids: np.ndarray, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of smallest and other members of the groups that all similar pairs form.

    A member found similar to one of its group is merged and not compared again.
    """
    rest, pairs, queue, root = np.argsort(ids), [], [], 0
    while len(rest):
        if not queue:
            root, rest = rest[0], rest[1:]
            queue.append(root)
        hit = similar(queue.pop(), rest)
        merged = rest[hit]
        pairs += [(ids[root], ids[x]) for x in merged]
        queue += merged.tolist()
        rest = rest[~hit]
    return pairs


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.asarray(column.combine_chunks().flatten()).reshape(-1, COORDINATES)


def collisions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link members of a posting list whose signatures agree in MATCHES coordinates."""
    found: list[tuple[int, int]] = []
    for table in groups(batches):
        if table.num_rows > 1:
            signature, ids = _matrix(table["signature"]), np.asarray(table["doc_id"])
            found += linked(ids, lambda i, rest: (signature[rest] == signature[i]).sum(1) >= MATCHES)
        if len(found) > 100_000:
            yield _pairs(found)
            found = []
    yield _pairs(found)


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(pairs[:, i])) for i in (0, 1)], ["a", "b"])


def sets_of(width: int) -> Callable:
    """Batches of ``root, doc_id, signature, weight, text`` with sets of shingles for texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets, at = shingle_sets(batch.column(4), width)
            lists = pa.ListArray.from_arrays(at.astype(np.int32), sets.view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], lists], ["root", "doc_id", "signature", "weight", "shingles"])
    return run


def confirmed(percent: int) -> Callable:
    """Link members of a candidate group whose full sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []
        for table in groups(batches):
            ids, signature = np.asarray(table["doc_id"]), _matrix(table["signature"])
            column = table["shingles"].combine_chunks()
            sizes = np.diff(np.asarray(column.offsets))
            _, codes = np.unique(np.asarray(column.flatten()), return_inverse=True)
            sets = np.split(codes, np.cumsum(sizes)[:-1])
            marked = np.zeros(codes.max(initial=0) + 1, bool)

            def similar(i: int, rest: np.ndarray) -> np.ndarray:
                low, high = np.minimum(sizes[rest], sizes[i]), np.maximum(sizes[rest], sizes[i])
                hit = (100 * low >= percent * high) & ((signature[rest] == signature[i]).sum(1) >= MATCHES)
                if hit.any():
                    near = rest[hit]
                    marked[sets[i]] = True
                    both = np.add.reduceat(marked[np.concatenate([sets[x] for x in near])].astype(np.int64),
                                           np.concatenate(([0], np.cumsum(sizes[near])[:-1])))
                    marked[sets[i]] = False
                    hit[hit] = 100 * both >= percent * (sizes[near] + sizes[i] - both)
                return hit
            found += linked(ids, similar)
        yield _pairs(found)
    return run


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs (doc_id, text)``.

    Texts are linked when their sets of ``width``-word shingles share ``percent`` of all they
    hold; a component is named after its smallest id, and that document is kept.  A text of
    fewer words is one shingle; null and blank texts have none and stand alone, as do rows
    with a null id.  Rows with equal sets are represented by one until the end, so any number
    of copies costs no comparison.
    """
    signed = stored(docs.select("doc_id", "text").mapInArrow(
        signatures(width), "doc_id long, n_shingles long, print_a long, print_b long, signature array<long>"), "signatures")
    prints = ["n_shingles", "print_a", "print_b"]
    usable = signed.filter("n_shingles > 0 and doc_id is not null")
    leaders = stored(usable.groupBy(*prints).agg(F.min("doc_id").alias("leader")), "leaders")
    distinct = usable.join(leaders.select(F.col("leader").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    distinct = stored(distinct.select("doc_id", "n_shingles", "signature"), "distinct")

    postings = distinct.select("doc_id", F.explode("signature").alias("key"))
    lists = postings.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    mine = Window.partitionBy("doc_id")
    rarest = (postings.join(lists, "key").withColumn("shared", F.count(F.lit(1)).over(mine))
              .withColumn("rank", F.row_number().over(mine.orderBy("n", "key")))
              .filter(F.col("rank") <= F.col("shared") - (MATCHES - 1)))
    posted = rarest.join(distinct, "doc_id").select("key", "doc_id", "signature", "n")
    links = in_blocks(posted, "key", "n", BLOCK_DOCUMENTS).mapInArrow(collisions, "a long, b long")
    candidates = components(links)
    roots = candidates.select("root").distinct().select("root", F.col("root").alias("node"))
    members = candidates.select("root", "node").union(roots).join(distinct, F.col("node") == distinct["doc_id"])
    weights = members.groupBy("root").agg(F.sum("n_shingles").alias("weight"))
    members = stored(members.join(weights, "root").select("root", "doc_id", "signature", "weight"), "candidates")
    sets = members.join(docs.select("doc_id", "text"), "doc_id").select("root", "doc_id", "signature", "weight", "text").mapInArrow(
        sets_of(width), "root long, doc_id long, signature array<long>, weight long, shingles array<long>")
    links = in_blocks(sets, "root", "weight", BLOCK_SHINGLES).mapInArrow(confirmed(percent), "a long, b long")
    roots = components(links)
    named = leaders.join(roots, leaders["leader"] == roots["node"], "left").select(
        *prints, F.coalesce("root", "leader").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return signed.join(named, prints, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
