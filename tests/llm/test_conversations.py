"""Repairs against all edit sequences, and the prefix trie against nested dictionaries.

All turns are made up for the tests.
"""

import hashlib
import itertools
import random
import re
import sys

import pytest
from pyspark.sql import functions as F

from snaptrends.llm import repair
from snaptrends.llm.lists import sums_to_end
from snaptrends.llm.repair import plan_repairs, repaired_turns
from snaptrends.llm.trie import prefix_trie
from snaptrends.llm.turns import checksums

TURNS = "conv_id long, turn long, role string, text string, part string"


@pytest.fixture(autouse=True)
def many_tasks(spark):
    """Keep small shuffles spread over tasks, so that long conversations cross their borders."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, before)


def faults_of(turns):
    seen, out = set(), []
    for role, text in turns:
        words = text.strip(" \t\n\v\f\r")
        out.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def by_enumeration(turns):
    """The cheapest of all edit sequences with up to three insertions in a row."""
    best = None
    gaps = [""] + ["I" * n for n in (1, 2, 3)]
    for edits in itertools.product("KRD", repeat=len(turns)):
        for holes in itertools.product(gaps, repeat=len(turns) + 1):
            audit = holes[0] + "".join(e + h for e, h in zip(edits, holes[1:]))
            cost, rows, ok = 0, iter(zip(turns, faults_of(turns))), True
            out = []
            for edit in audit:
                (role, text), fault = next(rows) if edit != "I" else (("", ""), "")
                cost += {"K": 0, "R": 2, "D": 3, "I": 2}[edit] + (edit in "KR" and fault == "truncated")
                ok &= edit in "DI" or fault not in ("blank", "duplicate")
                if edit != "D":
                    out.append((role[:1] or "-") if edit == "K" else "?")
                    kept = role if edit == "K" else None
                    out[-1] = (out[-1], kept, text)
            if ok and (best is None or (cost, audit) < best[:2]):
                pattern, roles = "".join(o[0] for o in out), None
                for target in ["", *["ua" * n for n in range(1, 9)], *["s" + "ua" * n for n in range(1, 9)]]:
                    if len(target) == len(pattern) and all(p == t or p == "?" and t != "s" for p, t in zip(pattern, target)):
                        roles = [o[1] or {"u": "user", "a": "assistant"}[t] for o, t in zip(out, target)]
                if roles is not None:
                    best = cost, audit, [(r, o[2]) for r, o in zip(roles, out)]
    return best


def test_repairs_equal_the_best_of_all_edits(spark):
    rng = random.Random(2)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool"], ["Fine.", "Why?", "cut", " ", "", "More!\n"]
    conversations = {i: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 3))] for i in range(60)}
    rows = [(c, 2 * i, *t, "x") for c, turns in conversations.items() for i, t in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS)
    plans = plan_repairs(turns)
    found = {r.conv_id: r for r in plans.collect()}
    repaired = {}
    for r in sorted(repaired_turns(turns, plans).collect()):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    for c, given in conversations.items():
        cost, audit, left = by_enumeration(given)
        faults, initials = faults_of(given), [r[0] for r, _ in given]
        got = found[c]
        assert (got.cost, got.audit, repaired.get(c, [])) == (cost, audit, left), given
        assert [got.blank, got.duplicate, got.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert got.gaps == len(given) - 1


def test_long_conversations_are_parsed_in_spans(spark, monkeypatch):
    """One conversation with most turns, over several tasks, equals a parse in one piece."""
    rng = random.Random(5)
    roles = [rng.choice(["user", "assistant"]) for _ in range(9000)]
    rows = [(7, i + i // 100, r, f"{i}.", "x") for i, r in enumerate(roles)] + [(8, None, None, None, None), (8, 1, "user", "Hm.", "x")]
    rows += [(None, 3, "user", "No id.", "x"), (9, 1, "user", "Same.", "x"), (9, 1, "user", "Same.", "x"), (9, 5, "user", "Same.", "x")]
    turns = spark.createDataFrame(rows, TURNS)
    found = {r.conv_id: r for r in plan_repairs(turns).collect()}
    cells = repair.parse("".join(r[0] for r in roles), (0,) * 9000)
    assert (found[7].cost, found[7].audit) == min(c for c in (cells[0], cells[3]) if c)
    assert found[7].gaps == 89 and found[7].illegal == sum(a == b for a, b in zip(roles, roles[1:]))
    assert (found[8].blank, found[8].audit, found[8].gaps) == (1, "DKI", 0)
    assert (found[9].duplicate, found[9].audit, found[9].gaps) == (2, "KDDI", 3)
    assert found[None].audit == "KI"
    kept = repaired_turns(turns, plan_repairs(turns)).filter("conv_id = 7").orderBy("place").collect()
    assert re.fullmatch("(ua)*", "".join(r.role[0] for r in kept)) and [r.place for r in kept] == list(range(len(kept)))
    none = spark.createDataFrame([], TURNS)
    assert plan_repairs(none).collect() == [] and repaired_turns(none, plan_repairs(none)).collect() == []


def test_checksums_join_lines_in_order(spark):
    rows = [(a, None if a else 0, i, f"é{i}") for a in range(4) for i in range(a + 1)]
    found = checksums(spark.createDataFrame(rows[::-1], "a long, b long, place long, line string"), "\n").collect()
    assert {r.a: r.sha256 for r in found} == {a: hashlib.sha256("\n".join(f"é{i}" for i in range(a + 1)).encode()).hexdigest() for a in range(4)}


@pytest.mark.parametrize("small", [1, 50, 10_000])
def test_sums_along_lists(spark, small):
    rng = random.Random(small)
    items = rng.sample(range(5000), 700)
    lists = [items[:400], items[400:401], items[401:]]
    rows, expected = [], {}
    for items in lists:
        total = 0
        for item, after in reversed(list(zip(items, [*items[1:], None]))):
            value = rng.randrange(9)
            total += value
            rows.append((item, after, value))
            expected[item] = total
    links = spark.createDataFrame(rows, "item long, next long, value long")
    found = sums_to_end(links, ["value"], small=small).collect()
    assert len(found) == 700 and {r.item: r.value for r in found} == expected


def by_dictionary(conversations):
    sys.setrecursionlimit(5000)
    nodes = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    children = {}
    for path in nodes:
        if path:
            children.setdefault(path[:-1], []).append(path)

    def below(path):
        parts = [below(c) for c in children.get(path, [])]
        saved = (len(nodes[path]) - 1) * len(path[-1][1].encode()) if path else 0
        return (sum(p[0] for p in parts) or 1, saved + sum(p[1] for p in parts))
    return sorted((min(m), len(p), min(nodes[p[:-1]]) if p else -1, len(m), len(children.get(p, [])), *below(p),
                   tuple(sorted(c for c in m if len(conversations[c]) == len(p)))) for p, m in nodes.items())


@pytest.mark.parametrize("seed", range(2))
def test_trie_equals_nested_dictionaries(spark, seed):
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["a", "bé", "", "long text"]))
    conversations = {c: [turn() for _ in range(rng.randint(0, 5))] for c in range(200)}
    conversations |= {c: [("user", "common")] * 40 for c in range(200, 260)}
    conversations[300] = [("user", "common")] * 900 + [("user", "other")]
    rows = [(c, i, r, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    nodes, ends = prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    ended = {(r.a, r.b): tuple(sorted(r.members)) for r in ends.groupBy("a", "b").agg(F.collect_list("conv_id").alias("members")).collect()}
    found = sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves,
                    r.saved_tokens, ended.get((r.a, r.b), ())) for r in nodes.collect())
    assert found == by_dictionary(conversations)


def test_trie_without_turns_and_with_null_ids(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(none)[0].collect() == []
    root = prefix_trie(none, spark.createDataFrame([(4,), (3,)], "conv_id long"))[0].collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_leaves) for r in root] == [(3, 0, 2, 1)]
    nodes, _ = prefix_trie(spark.createDataFrame([(None, None, None, None, None), (2, 1, "user", "x", "")], TURNS))
    assert sorted((r.conv_id or 0, r.depth, r.n_convs) for r in nodes.collect()) == [(0, 0, 2), (0, 1, 1), (2, 1, 1)]
