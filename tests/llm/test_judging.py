"""Secrets, line quality and quality rules on small made-up rows."""

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from snaptrends.llm.quality import Chain, score_texts
from snaptrends.llm.rules import distance_limit, judge
from snaptrends.llm.secrets import find_secrets

DOCS = "doc_id long, text string, lang string, source string, kept string"


def rows(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, "en", source, "x") for i, t in texts], DOCS)


def test_secrets_and_their_places(spark):
    # All credentials here are made up for the test.
    bare = "Ab3dEf6hIj9lMn2pQr5tUv8x"
    texts = [(1, 'é Token: "abc123def"'), (2, "secret=abc"), (3, "AKIA" + "Z9" * 8), (4, "f0" * 12), (5, None), (6, ""),
             (None, "api_key = 0123456789abcdef01234567"), (7, "see " + bare)]
    got = {r.doc_id: r for r in find_secrets(rows(spark, texts)).collect()}
    assert len(got) == 8
    assert {i: got[i].spans for i in got} == {
        1: "assign:2:19", 2: "", 3: "access:0:20", 4: "hex:0:24", 5: "", 6: "",
        None: "assign:0:34,hex:10:34", 7: "bare:4:28"}
    assert got[7].base_sha256 == hashlib.sha256(b"").hexdigest() and got[7].n_live == 1
    spread = rows(spark, [(1, bare)], "a").union(rows(spark, [(2, bare)], "b")).union(rows(spark, [(3, bare)], "c"))
    assert {r.spans for r in find_secrets(spread).collect()} == {""}
    many = rows(spark, [(i, f"text {i} {bare}") for i in range(120)])
    assert {r.n_live for r in find_secrets(many).collect()} == {0}
    assert {r.n_live for r in find_secrets(many.limit(90)).collect()} == {1}
    assert find_secrets(rows(spark, [])).collect() == []


def test_counts_and_outliers(spark):
    plain = "The river runs past the old mill and under the stone bridge number {} before it meets the wide and quiet sea again."
    texts = [(i, plain.format(i)) for i in range(300)]
    line = "one two three four five six seven eight nine"
    texts += [(900, " ".join(f"w{i}&&&%%%" for i in range(60))), (901, None), (902, ""), (903, f"{line}\n\n{line}\nç#"), (None, plain)]
    got = {r.doc_id: r for r in judge(rows(spark, texts)).collect()}
    assert len(got) == len(texts)
    assert all(got[i].kept for i in range(300)) and got[None].kept
    assert not got[900].kept and not got[900].base_failed
    assert got[901].base_failed and got[902].base_failed and not got[901].kept
    odd = got[903]
    assert (odd.n_words, odd.word_chars, odd.n_symbols, odd.n_dup_lines, odd.n_repeat_words) == (19, 74, 1, 1, 18)
    assert judge(rows(spark, [])).collect() == []


def test_small_sources_are_measured_by_their_language(spark):
    """Texts of a language with long words are kept in a small source, and junk alone in its source is not."""
    short = "the river runs past the old mill and under the stone bridge before it meets the wide and quiet sea again {}"
    long = " ".join(f"{chr(97 + i) * 3}longunbrokenrunofletterswithoutblanks{chr(98 + i)}" for i in range(22)) + " {}"
    docs = [(i, short.format(i), "en", f"s{i % 6}", "x") for i in range(600)]
    docs += [(1000 + i, long.format(i), "th", f"t{i % 2}", "x") for i in range(60)]
    docs += [(2000, " ".join(f"w{i}&&&%%%" for i in range(60)), "en", "alone", "x")]
    got = {r.doc_id: r.kept for r in judge(spark.createDataFrame(docs, DOCS)).collect()}
    assert [i for i in got if not got[i]] == [2000]


def test_quality_of_unseen_texts(spark):
    good = [(i, f"A calm line about the sea.\nAnother line, number {i}, about hills and rain.") for i in range(60)]
    bad = [(100 + i, f"BUY!! NOW!! {i}!!\nCHEAP### DEALS%%% {i}&&&") for i in range(60)]
    docs = rows(spark, good + bad + [(300, None), (301, ""), (None, good[0][1])])
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in good[:40] + bad[:40]], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in score_texts(docs, labels).collect()}
    assert len(got) == 123 and got[300] == got[301] == 0
    assert min(got[i] for i, _ in good) > 0.7 > max(got[i] for i, _ in bad)
    assert {r.score for r in score_texts(docs, labels.filter("quality = 1")).collect()} == {0.0, 0.5}


def test_line_chances_equal_those_over_all_labellings():
    rng = np.random.default_rng(3)
    counts = [1, 7, 2, 5]
    owner = np.repeat([0, 1, 3, 4], counts)
    unary, ties = rng.normal(0, 2, len(owner)), rng.normal(0, 1, (2, 2))
    chances, moves = [], np.zeros((2, 2))
    for lines in np.split(unary, np.cumsum(counts)[:-1]):
        labellings = np.array(list(itertools.product((0, 1), repeat=len(lines))))
        weight = np.exp(labellings @ lines + np.array([ties[x[:-1], x[1:]].sum() for x in labellings]))
        weight /= weight.sum()
        chances += list(weight @ labellings)
        for w, x in zip(weight, labellings):
            np.add.at(moves, (x[:-1], x[1:]), w)
    got, pairs = Chain(owner).marginals(unary, ties)
    assert got == pytest.approx(chances) and pairs == pytest.approx(moves)


def test_very_many_short_lines_are_scored(spark):
    long = "a b\n" * 400_000
    docs = rows(spark, [(1, "one calm line"), (2, "BUY!! ###"), (3, long)])
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    got = {r.doc_id: r for r in score_texts(docs, labels).collect()}
    assert got[3].n_lines == 400_000 and 0 <= got[3].score <= 1


def plain_spans(text):
    """Base spans by going through all maximal runs of the characters that each kind allows."""
    runs = lambda allowed: [(m.start(), m.end()) for m in re.finditer(f"[{allowed}]+", text)]
    found = [(a, 2, b) for a, b in runs("0-9a-f") if b - a >= 24]
    for a, b in runs("A-Z0-9"):
        at = text.find("AKIA", a, b)
        if at >= 0 and at + 4 < b and b - at >= 20:
            found.append((at, 1, b))
    end = 0
    for i in range(len(text)):
        if i < end:
            continue
        name = next((n for n in ("password", "passwd", "secret", "token", "api_key", "apikey") if text[i:i + len(n)].lower() == n), None)
        if name is None:
            continue
        rest = re.match("[\"']?\x20*[:=]\x20*[\"']?", text[i + len(name):])
        start = rest and i + len(name) + rest.end()
        value = re.match("[A-Za-z0-9+/_.=-]+", text[start:]) if rest else None
        if value:
            end = start + value.end()
            if value.end() >= 6:
                found.append((i, 0, end))
    return ",".join(f"{('assign', 'access', 'hex')[kind]}:{a}:{b}" for a, kind, b in sorted(found))


def test_base_spans_equal_a_plain_search(spark):
    # All credentials here are made up for the test.
    rng = random.Random(11)
    parts = ["token", "Secret", "api_key", "APIKEY", "passwd", "=", ": ", '"', "'", " ", "\n", "é", "abc", "x1", "0f" * 12, "a" * 23,
             "AKIA", "Q7" * 8, "Q7" * 9, "tokens", "-", "==", "hunter22"]
    texts = [(i, "".join(rng.choices(parts, k=rng.randint(1, 30)))) for i in range(1500)]
    got = {r.doc_id: r.base_sha256 for r in find_secrets(rows(spark, texts)).collect()}
    wrong = [t for i, t in texts if got[i] != hashlib.sha256(plain_spans(t).encode()).hexdigest()]
    assert not wrong, wrong[:3]


def test_counts_equal_a_plain_count(spark):
    rng = random.Random(12)
    parts = ["a", "b", "ç#", "a b a b a b a b a", "*", "\n", "\n", " \n", "\t", " ", " ", "word", "\u00a0"]
    texts = [(i, "".join(rng.choices(parts, k=rng.randint(0, 60)))) for i in range(800)]
    got = {r.doc_id: r for r in judge(rows(spark, texts)).collect()}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(tuple(words[j:j + 8]) for j in range(len(words) - 7))
        inside = {j + k for j in range(len(words) - 7) if windows[tuple(words[j:j + 8])] > 1 for k in range(8)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside)), text
        assert r.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))


def test_distance_limits_are_those_of_normal_data():
    squares = (np.random.default_rng(4).normal(size=(200_000, 8)) ** 2).sum(1)
    for beyond in (0.5, 0.01, 0.001):
        assert distance_limit(beyond) == pytest.approx(np.quantile(squares, 1 - beyond), rel=0.03)
