"""Repeated passages against a plain search through all texts."""

import random

import pytest

from snaptrends.llm.repeats import remove_repeats


def by_search(rows):
    """Bytes that remain and number of removed stretches, from a set of all strings seen."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        stretches = sum(1 for i in range(len(gone)) if gone[i] and not (i and gone[i - 1]))
        out[doc_id] = (len(data), sum(gone), stretches, bytes(b for b, g in zip(data, gone) if not g))
    return out


def results(spark, rows):
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    return sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found)


@pytest.mark.parametrize("seed", range(3))
def test_equals_plain_search(spark, seed):
    rng = random.Random(seed)
    words = [" ".join(rng.choice(["le", "und", "the", "çà", "a", "stone", "river"]) for _ in range(rng.randint(5, 60))) for _ in range(12)]
    passages = words + ["z" * 150, "ab" * 90, "x" * 99, "y" * 100]
    rows = [(i, "".join(rng.choice(passages) + rng.choice(["", "\n", str(rng.random())]) for _ in range(rng.randint(1, 8))))
            for i in range(120)]
    rows += [(200, None), (201, ""), (202, rows[3][1]), (203, rows[3][1])]
    rng.shuffle(rows)
    assert results(spark, rows) == sorted((i, *v) for i, v in by_search(rows).items())


def test_repeated_and_null_ids(spark):
    text, other = "".join(map(str, range(80))), "".join(map(str, range(200, 270)))
    rows = [(1, text), (1, text), (1, other), (None, text), (2, other)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted((r.doc_id or 99, r.n_bytes, r.n_removed) for r in found.collect())
    assert got == [(1, 150, 0), (1, 150, 0), (1, 210, 0), (2, 210, 210), (99, 150, 150)]
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_texts_around_a_shared_line_stay(spark):
    """Many random texts share one line of 37 characters, too short to be removed.

    The first two were found by search: 32 bits of a hash of their surroundings agree.
    """
    line = "ghtm9skbt2u3ys2ira41i1usna6sxhpejpxhc"
    first = ("1bx1cxa6yhgrkgzm0jorg8hfbdic8ae6uezdr4beal95y6sfgvh6fkeckdjshrm" + line
             + "8bzkri4km19bmdwhd2et9p4tf7pf1mx4nd2w30z758pxctknct5tej8ro812hiw")
    second = ("4mmbgxclh72p6jgmr5zyfugjr2pzglzed2fsnligr28q01evkjd15amd880ws46" + line
              + "7v3r7vadx5tkdez87ay29c15vnylpcbgy0ydva98su4xqubt96bhbw5vsaglokm")
    rng = random.Random(8)
    some = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz0123456789") for _ in range(63))
    rows = [(0, first), (1, second)] + [(i, some() + line + some()) for i in range(2, 3000)]
    assert {removed for _, _, removed, _, _ in results(spark, rows)} == {0}
