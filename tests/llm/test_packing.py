"""Packing against the tokenizer's own ids: every token stands in one place, and nothing is padded."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snaptrends.llm.packing import Windows, pack

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check(spark, rows, length, most_open=4096):
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    pieces = pack(docs, VOCABULARY, length=length, most_open=most_open).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    documents, sequences = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        documents.setdefault(p.doc_id, []).append((p.start, ids, p.doc_tokens))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for doc_id, text, _ in rows:
        whole = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        found = sorted(documents.pop(doc_id))
        assert [i for _, ids, _ in found for i in ids] == whole
        assert {n for _, _, n in found} == {len(whole)}
        assert [s for s, _, _ in found] == np.cumsum([0] + [len(ids) for _, ids, _ in found])[:-1].tolist()
    assert not documents
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0] + [n for _, n in places])[:-1].tolist()
        total = sum(n for _, n in places)
        assert total == length or total < length and total & total - 1 == 0


def test_every_token_has_one_place(spark):
    words = ["the", " river's", "\n\n", "  çà", " 1234", "日本", "<|endoftext|>", " a", "!?", "\t x", "\x1c\x1f ", "\x00", " 're", "\xa0\x85", "x²½", "µªº", "×÷"]
    rng = np.random.default_rng(1)
    rows = [(i, "".join(rng.choice(words, rng.integers(0, 400))), "x") for i in range(200)]
    rows += [(i, "".join(rng.choice([w for w in words if max(w) < "\u0100"], 200)), "x") for i in range(200, 300)]
    rows += [(1000, None, None), (1001, ""), (1002, "long " * 30000), (1003, "z" * 5000)]
    check(spark, [(*r, "x")[:3] for r in rows], 256)


def test_windows_that_never_fill_are_cut(spark):
    """Documents of 150 tokens leave 106 free in a window of 256, where no other fits."""
    check(spark, [(i, " a" * 149, "x") for i in range(400)], 256, most_open=20)


def test_empty_table_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert pack(spark.createDataFrame([], schema), VOCABULARY).collect() == []
    found = pack(spark.createDataFrame([(None, "a"), (None, "a"), (7, "a")], schema), VOCABULARY)
    assert found.groupBy().agg(F.sum("length")).first()[0] == 6


@pytest.mark.parametrize("seed", range(3))
def test_place_takes_the_least_sum_of_squares(seed):
    rng, length = np.random.default_rng(seed), 12
    windows, levels = Windows(length), []
    for size in rng.integers(1, length, 300):
        def squares(at):
            after = levels.copy()
            if at:
                after.remove(at)
            after += [at + size] if at + size < length else []
            return sum(after.count(x) ** 2 for x in set(after))
        options = {at: squares(at) for at in {0, *levels} if at + size <= length}
        windows.place(("d", 0, b"\0" * 4 * int(size)), int(size))
        now = sorted(level for level, stock in enumerate(windows.stock) for _ in stock)
        assert sum(now.count(x) ** 2 for x in set(now)) == min(options.values())
        levels = now
