"""Sharding, mixing, url rules and benchmark overlap against plain Python versions."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from snaptrends.llm import benchmark, mixing, sharding, urls

DOCS = "doc_id long, text string, lang string, source string, n_chars long, shard string"


def documents(spark, texts, source=lambda i: f"s{i % 4}"):
    return spark.createDataFrame([(i, t, None, source(i), None, "x") for i, t in enumerate(texts)], DOCS)


@pytest.mark.parametrize("n", [0, 1, 2, 3, 17, 400])
def test_shards_are_a_shuffle_of_all_rows(spark, n):
    docs = documents(spark, [None if i % 9 == 0 else "word " * (i % 5) for i in range(n)])
    rows = sharding.shard_rows(docs, 4, ["doc_id", "text"]).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == n and sum(map(len, slots.values())) == n
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[i]) for i in range(4)]
    assert max(sizes) - min(sizes) <= 1
    again = sharding.shard_rows(docs.repartition(7), 4, ["doc_id", "text"]).collect()
    assert {(r["doc_id"], r["shard"], r["slot"]) for r in rows} == {(r["doc_id"], r["shard"], r["slot"]) for r in again}


def test_identical_rows_get_places_of_their_own(spark):
    docs = spark.createDataFrame([(None, None)] * 30 + [(1, "a")] * 30, "doc_id long, text string")
    places = {(r["shard"], r["slot"]) for r in sharding.shard_rows(docs, 7, ["doc_id", "text"]).collect()}
    assert len(places) == 60


def test_size_and_checksum_count_bytes(spark):
    rows = sharding.size_and_checksum(documents(spark, ["né", "", None])).collect()
    assert [(r["size"], r["text_crc32"]) for r in rows] == [(4, zlib.crc32("né".encode())), (1, 0), (1, 0)]


def fill(sizes, weights, most=3):
    """Share the sum of sizes by weight, handing on what exceeds most * size, until nothing does."""
    left, open_, target = float(sum(sizes)), set(range(len(sizes))), [0.0] * len(sizes)
    while open_:
        share = left / sum(weights[i] for i in open_)
        over = [i for i in open_ if share * weights[i] > most * sizes[i]]
        for i in over or list(open_):
            target[i] = float(most * sizes[i]) if over else share * weights[i]
            open_.discard(i)
            left -= target[i] if over else 0
        if not over:
            break
    return target


def test_mix_meets_every_target(spark):
    rng = random.Random(3)
    texts = [None if i % 50 == 0 else "w " * rng.choice([0, 1, 7, 30, 30, 200]) for i in range(600)]
    source = lambda i: [None, "ü", "A", "b", "z"][min(4, i % 13)]
    docs = documents(spark, texts, source)
    rows = mixing.mix_sources(docs).collect()
    by = defaultdict(list)
    for r in rows:
        by[source(r["doc_id"])].append(r)
        assert r["size"] == len((texts[r["doc_id"]] or "").split()) and 0 <= r["copies"] <= 3
    names = [*sorted(x for x in by if x is not None), None]
    sizes = [sum(r["size"] for r in by[s]) for s in names]
    for name, size, target in zip(names, sizes, fill(sizes, [i % 3 + 1 for i in range(len(names))])):
        taken = sum(r["size"] * r["copies"] for r in by[name])
        assert by[name][0]["source_size"] == size and by[name][0]["target"] == pytest.approx(target)
        assert abs(taken - target) <= 7, (name, taken, target)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_sources(docs.repartition(5)).collect()))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_budget_is_met_exactly_where_a_subset_exists():
    rng = np.random.default_rng(1)
    for _ in range(50):
        lengths = rng.choice(np.arange(1, 40), 6, replace=False)
        counts = rng.integers(1, 9, 6)
        sums = {0}
        for length, n in zip(lengths, counts):
            sums = {s + k * int(length) for s in sums for k in range(n + 1)}
        chosen = np.array([rng.integers(0, n + 1) for n in counts])
        taken = mixing.fit_budget(lengths, counts, int((chosen * lengths).sum()))
        assert (taken <= counts).all() and (taken >= 0).all()
        assert (taken * lengths).sum() <= (chosen * lengths).sum() and int((taken * lengths).sum()) in sums
        assert (chosen * lengths).sum() - (taken * lengths).sum() <= lengths.min()


def test_longest_rule_wins_and_other_pages_get_a_verdict(spark):
    cases = {
        "http://EXAMPLE.org/es/1": ("example.org", "/es/1", "example.org/es/", "block"),
        "http://a.example.org/en/12?x#y": ("a.example.org", "/en/12", "example.org/en/1", "block"),
        "http://a.example.org/en/2": ("a.example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://x.com/de/://b": ("x.com", "/de/://b", "com/de/", "block"),
        "http://x.org?a=/": ("x.org", "", None, None),
        "no host": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
        "x://" + "a/" * 3000: ("a", "/a" * 2999 + "/", None, None),
    }
    pages = spark.createDataFrame([(i, u, "h", "mine") for i, u in enumerate(cases)], "page_id long, url string, html string, host string")
    for r in urls.filter_urls(pages).collect():
        host, path, rule, verdict = list(cases.values())[r["page_id"]]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict if verdict else r["verdict"] in ("allow", "block")
    assert urls.filter_urls(pages.limit(0)).count() == 0
    assert {r["verdict"] for r in urls.filter_urls(pages.filter("page_id >= 5")).collect()} == {"allow"}


def test_urls_that_repeat_often(spark):
    """Few distinct urls with very many copies each still train the trees."""
    pages = spark.range(60_000).selectExpr("id as page_id", "concat('http://a.com/', if(id % 2 = 0, 'de', 'fr'), '/x') as url")
    more = spark.createDataFrame([(-1, "http://b.net/other")], "page_id long, url string")
    for seed in range(3):
        found = urls.filter_urls(pages.union(more), seed=seed).groupBy("rule", "verdict").count().collect()
        assert {(r["rule"], r["verdict"]): r["count"] for r in found if r["rule"]} == {("com/de/", "block"): 30_000, ("com/fr/", "allow"): 30_000}
        assert sum(r["count"] for r in found) == 60_001


def test_trees_learn_a_lexical_difference(spark):
    """Blocked paths are long and full of digits here; pages that no rule fits follow suit."""
    rng = random.Random(2)
    rows = []
    for i in range(800):
        bad = i % 2 == 0
        path = "".join(rng.choice("0123456789") for _ in range(40)) if bad else "news"
        rows.append((i, f"http://h{i}.{'net' if i % 4 > 1 else 'com'}/{'de' if bad and i % 4 < 2 else 'fr' if i % 4 < 2 else 'xx'}/{path}"))
    got = urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string")).filter("rule is null").collect()
    assert len(got) == 400
    assert np.mean([(r["verdict"] == "block") == (r["page_id"] % 2 == 0) for r in got]) > 0.95


TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_overlap(docs, items, width=10):
    phrases = defaultdict(set)
    for item, text in items:
        words = split(text)
        for i in range(max(1, len(words) - width + 1) if words else 0):
            phrases[tuple(words[i:i + width])].add(str(item))
    out = {}
    for doc, text in docs:
        words, hit, found = split(text), set(), set()
        for length in range(1, width + 1):
            for i in range(len(words) - length + 1):
                if tuple(words[i:i + length]) in phrases:
                    hit |= set(range(i, i + length))
                    found |= phrases[tuple(words[i:i + length])]
        out[doc] = (len(words), len(hit), sorted(found))
    return out


def test_overlap_equals_a_plain_search(spark):
    rng = random.Random(5)
    vocabulary = ["The", "of", "Été", "ÉTÉ", "x1", "don't", "naïve", "a", "b", "rare", "ΣΑΣ", "İ"]
    passage = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, passage(rng.choice([0, 1, 2, 9, 10, 11, 30]))) for i in range(25)] + [(3, "the the"), (99, None), (98, "zzz never there"), (97, "the the")]
    docs = [(i, passage(rng.choice([0, 3, 50])) + rng.choice([" ", "...\n"]) + (rng.choice(items)[1] or "") + "!" + passage(4)) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "the " * 3000)]
    got = benchmark.overlap(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in got.collect()} == brute_overlap(docs, items)


def test_near_phrases_are_reported_apart(spark):
    """Up to a fifth of a phrase's words may differ, the rarest and those of no text included."""
    words = [f"w{i}" for i in range(10)]
    texts = {1: words, 2: [*words[:4], "other", *words[5:]], 3: ["other", *words[1:9], "other"], 4: [*words[:7], "x", "y", "z"],
             5: words[2:], 6: ["w4", "w4", "nothing", "else"], 7: ["w1"] * 30 + ["w2"] * 30}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    item = lambda words: spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    _, found = benchmark.find_phrases(docs, item(words))
    assert {(r["doc_id"], r["exact"]) for r in found.collect()} == {(1, True), (2, False), (3, False), (5, False)}
    _, found = benchmark.find_phrases(docs, item([*words[:4], "never", *words[5:]]))
    assert {(r["doc_id"], r["exact"]) for r in found.collect()} == {(1, False), (2, False)}
    empty = spark.createDataFrame([], "item_id long, text string")
    assert benchmark.overlap(docs, empty).filter("n_hit = 0").count() == len(texts)
    assert benchmark.overlap(docs.limit(0), item(words)).count() == 0
