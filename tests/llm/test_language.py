"""Languages learned from made-up words, and texts judged apart from their neighbours."""

import random

from snaptrends.llm.language import identify

WORDS = {"aa": ["the", "river", "stone", "under", "quiet"], "bb": ["der", "fluss", "stein", "unter", "leise"],
         "cc": ["\u0440\u0435\u043a\u0430", "\u043a\u0430\u043c\u0435\u043d\u044c", "\u0442\u0438\u0445\u043e"]}


def text(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def test_languages_and_mixtures(spark):
    rng = random.Random(1)
    labelled = spark.createDataFrame([(text(rng, lang, 30), lang) for lang in WORDS for _ in range(30)] + [(None, "aa"), ("x", None)], "text string, lang string")
    texts = {i: text(rng, "abc"[i % 3] * 2, rng.randint(5, 40)) for i in range(90)}
    texts |= {100: None, 101: "", 102: "12 34 !?", 103: text(rng, "aa", 70) + " " + text(rng, "bb", 30), 104: text(rng, "cc", 60_000)}
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts.items()], "doc_id long, text string, lang string, lang_pred string")
    got = {r.doc_id: r for r in identify(docs, labelled).collect()}
    assert all(got[i].lang_pred == "abc"[i % 3] * 2 for i in range(90))
    assert {(got[i].lang_pred, got[i].score) for i in (100, 101, 102)} == {("und", 0.0)}
    assert got[103].lang_pred == "aa" and 0.6 < got[103].score < 0.8 and got[104].lang_pred == "cc"
    assert {r.lang_pred for r in identify(docs, labelled.limit(0)).collect()} == {"und"}
    assert identify(docs.limit(0), labelled).collect() == []


def test_scores_do_not_depend_on_neighbours(spark):
    rng = random.Random(2)
    labelled = spark.createDataFrame([(text(rng, lang, 30), lang) for lang in WORDS for _ in range(20)], "text string, lang string")
    mixed = [" ".join(text(rng, rng.choice(list(WORDS)), rng.randint(1, 5)) for _ in range(rng.randint(1, 6))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(mixed)), "doc_id long, text string").repartition(1)
    together = {r.doc_id: r.score for r in identify(docs, labelled).collect()}
    alone = {r.doc_id: r.score for r in identify(docs.repartition(100), labelled).collect()}
    assert together == alone
