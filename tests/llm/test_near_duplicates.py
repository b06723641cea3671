"""Near-duplicate groups against all pairs of shingle sets."""

import random

import pytest

from snaptrends.llm import neardup
from snaptrends.llm.components import components


def brute(docs, percent=85):
    sets = {}
    for i, text in docs:
        words = bytes(text or "", "utf8").lower().split()
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def corpus():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(500)] + ["É", "é", "THE", "the", "x y"]
    text = lambda n: [rng.choice(words) for _ in range(n)]
    docs, passage = [], text(60)
    for base in (text(120), text(300), text(40)):
        for _ in range(60):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            docs.append(rng.choice([" ", "\n", "\t "]).join(copy))
    docs += [" ".join(text(70) + passage + text(20)) for _ in range(80)]
    docs += [None, "", " \n", "one two", "One  TWO", "one", "a b c d e", "a b c d", " ".join(text(30_000))]
    rng.shuffle(docs)
    return [(3 * i + 1, t) for i, t in enumerate(docs)]


@pytest.mark.parametrize("blocks", [None, (16, 2000)])
def test_groups_equal_all_pairs(spark, monkeypatch, blocks):
    if blocks:
        monkeypatch.setattr(neardup, "BLOCK_DOCUMENTS", blocks[0])
        monkeypatch.setattr(neardup, "BLOCK_SHINGLES", blocks[1])
    docs = corpus()
    frame = spark.createDataFrame([(i, t, "x", "y") for i, t in docs], "doc_id long, text string, n_shingles string, root string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in neardup.near_duplicates(frame).collect()}
    assert got == brute(docs)


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert neardup.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = neardup.near_duplicates(spark.createDataFrame([(None, "same text"), (2, "same text"), (2, "same text"), (5, "SAME text")], schema)).collect()
    assert sorted((r["doc_id"] or 0, r["kept"]) for r in rows) == [(0, True), (2, True), (2, True), (5, False)]


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, 900), (900, 950), (7, 7)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 201)} | {1000: 900, 950: 900}
