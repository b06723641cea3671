"""Stages of the corpus pipeline keep the rows that their operators chose."""

import random

import pytest

import corpus_pipeline

SPLIT = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated, corpus_pipeline.mix_sources])
def test_rows_stay_the_same_when_files_are_packed_anew(spark, tmp_path, stage):
    """Each read after the first gets a partition per file, as when a cluster gains cores."""
    rng = random.Random(4)
    passage = lambda: " ".join(rng.choice("abcdefghijklmnop") + str(rng.randrange(99)) for _ in range(30))
    leak, texts = passage(), [passage() for _ in range(40)]
    texts = [t if i % 4 else f"{t} {leak}" for i, t in enumerate(texts)] + texts[:20]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, "ab"[i % 3 == 0], t) for i, t in enumerate(texts)], "doc_id long, source string, text string")
    docs.repartition(6).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    before, cost = spark.conf.get(SPLIT), spark.conf.get("spark.sql.files.openCostInBytes")

    def kept(later):
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        try:
            spark.conf.set(SPLIT, before)
            out = stage(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
            spark.conf.set(SPLIT, later)
            return sorted(r["doc_id"] for r in out.collect())
        finally:
            spark.conf.set(SPLIT, before)
            spark.conf.set("spark.sql.files.openCostInBytes", cost)
            spark.conf.unset("spark.sql.files.minPartitionNum")

    whole = kept(before)
    assert 0 < len(set(whole)) < len(texts) or stage is corpus_pipeline.mix_sources
    assert kept("1k") == whole


def test_all_stages_keep_other_columns(spark, tmp_path):
    """Columns named like those that stages work with come out as they went in."""
    rng = random.Random(9)
    words = {"en": ["the", "river", "stone", "quiet", "under"], "de": ["der", "fluss", "stein", "leise", "unter"]}
    text = lambda lang: " ".join(rng.choice(words[lang]) + str(rng.randrange(50)) for _ in range(40))
    names = ["copies", "score", "lang_pred", "row_number", "row_total", "row", "document", "file_path", "kept", "slot"]
    rows = [(i, lang, "ab"[i % 2], text(lang), *[f"{n} {i}" for n in names]) for i in range(60) for lang in [("en", "de")[i % 3 == 0]]]
    rows += [(100, None, None, None, *names), (101, "en", "a", "", *names), (None, "en", "a", rows[1][3], *names)]
    columns = ", ".join(f"{n} string" for n in names)
    docs = spark.createDataFrame(rows, f"doc_id long, lang string, source string, text string, {columns}")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, rows[5][3])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == [*docs.columns[:-1], "shard", "slot"]
    out = found.collect()
    ids = {r["doc_id"] for r in out}
    assert 5 not in ids and 100 not in ids and 101 not in ids and len(ids & {1, None}) < 2 and len(ids) > 40
    for r in out:
        assert r["doc_id"] is None or all(r[n] == f"{n} {r['doc_id']}" for n in names[:-1])
