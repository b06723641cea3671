"""Language identification as inference of a mixture of languages.

Byte trigrams of labelled texts give every language a likelihood for each word.
Expectation-maximisation finds in what proportions the languages make up a text, and the
set of languages kept is the one whose likelihood is best after a penalty for its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrends.llm.text import IS_SPACE, Texts, pieces

GRAMS = 1 << 16
FLOOR = -12.0


def trigrams(piece: Texts) -> np.ndarray:
    """A number below GRAMS for each byte and the two before it; GRAMS for blanks."""
    b = np.where(IS_SPACE[piece.bytes], 32, piece.bytes).astype(np.uint32)
    code = b.copy()
    code[1:] |= b[:-1] << 8
    code[2:] |= b[:-2] << 16
    first = piece.offsets[:-1][np.diff(piece.offsets) > 0]
    code[first] = b[first] | 32 << 8 | 32 << 16
    second = first[first + 1 < len(b)] + 1
    code[second] = b[second] | b[second - 1] << 8 | 32 << 16
    return np.where(b == 32, GRAMS, (code * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int32)


def gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts of the texts of each language in a piece of a batch."""
    for batch in pieces(batches, "text"):
        langs = np.array(batch.column(1).to_pylist(), object)
        for lang in sorted(set(langs)):
            texts = batch.column(0).filter(pa.array(langs == lang))
            counts = np.bincount(trigrams(Texts(texts, lower=True)), minlength=GRAMS + 1)[:GRAMS]
            gram = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()), pa.array(gram), pa.array(counts[gram])],
                                             ["lang", "gram", "n"])


def learn(labelled: DataFrame, documents: int = 2000, seed: int = 3) -> tuple[list[str], np.ndarray]:
    """Languages and their log probabilities of trigrams, from ``labelled (text, lang)``.

    About ``documents`` texts of each language are read, taken by a hash of the text.
    """
    labelled = labelled.filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, documents / n)).otherwise(share)
    chosen = labelled.filter(F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 20)) < share * (1 << 20))
    counts = (chosen.select("text", "lang").mapInArrow(gram_counts, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(counts["lang"].unique())
    table = np.zeros((len(langs), GRAMS))
    table[[langs.index(x) for x in counts["lang"]], counts["gram"].astype(int)] = counts["n"]
    return langs, np.log((table + 0.05) / (table.sum(1, keepdims=True) + 0.05 * GRAMS)).astype(np.float32)


def mixtures(chances: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best language and its proportion for each text.

    ``chances`` has the likelihood of each word (rows) in each language, scaled by its best.
    Languages enter by falling proportion, as long as each pays for its penalty.
    """
    def fit(shares: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(rounds):
            parts = chances * np.repeat(shares, counts, axis=0)
            whole = parts.sum(1)
            parts /= whole[:, None]
            shares = np.add.reduceat(parts, starts) / counts[:, None]
        return shares, np.add.reduceat(np.log(whole), starts)

    n, k = len(counts), chances.shape[1]
    full, _ = fit(np.full((n, k), 1 / k, np.float32), 4)
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1, kind="stable")
    best, chosen, open_ = np.full(n, -np.inf), full, np.ones(n, bool)
    for size in range(1, k + 1):
        start = np.where(rank < size, full + 1e-6, 0)
        shares, fitness = fit((start / start.sum(1, keepdims=True)).astype(np.float32), 1 if size == 1 else 3)
        fitness = fitness - 0.5 * size * np.log(counts + 1)
        # A text is done at the first size that doesn't pay, whatever its neighbours do.
        open_ &= (better := open_ & (fitness > best))
        chosen = np.where(better[:, None], shares, chosen)
        best = np.where(better, fitness, best)
        if not open_.any():
            break
    return chosen.argmax(1), chosen.max(1)


def predictor(langs: list[str], table: np.ndarray, columns: list[str]) -> Callable:
    """Batches with a ``text`` to ``columns`` of theirs, ``lang_pred`` and ``score``."""
    padded = np.hstack([table, np.zeros((len(langs), 1), np.float32)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            texts = batch.column(batch.schema.get_field_index("text"))
            piece = Texts(texts, lower=True)
            starts, _, owner = piece.words()
            label, score = np.full(piece.n, "und", object), np.zeros(piece.n)
            letters = np.zeros(len(piece.bytes) + 1, np.int64)
            np.cumsum((piece.bytes >= 97) & (piece.bytes <= 122), out=letters[1:])
            lettered = np.diff(letters[piece.offsets]) > 0
            for i in np.flatnonzero(~lettered & (np.diff(piece.offsets) > 0)):
                lettered[i] = any(c.isalpha() for c in texts[i].as_py())
            if len(starts) and langs:
                grams = trigrams(piece)
                words = np.stack([np.add.reduceat(row[grams], starts) for row in padded], axis=1)
                words = np.exp(np.maximum(words - words.max(1, keepdims=True), FLOOR))
                filled, first = np.unique(owner, return_index=True)
                best, share = mixtures(words, first, np.diff(np.append(first, len(owner))))
                label[filled], score[filled] = np.array(langs, object)[best], share
            label[~lettered], score[~lettered] = "und", 0
            kept = [batch.column(batch.schema.get_field_index(c)) for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(label, pa.string()), pa.array(np.clip(score, 0, 1))],
                                             [*columns, "lang_pred", "score"])
    return run


def identify(docs: DataFrame, labelled: DataFrame, documents: int = 2000, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The main language of each text and its proportion: ``columns`` of ``docs``, ``lang_pred, score``.

    ``und`` with score 0 for null texts, texts without a letter, or when nothing is labelled.
    Very long texts are read whole.  Columns of ``docs`` named like the results can't be kept.
    """
    model = learn(labelled, documents)
    columns = [c for c in columns if c not in ("lang_pred", "score")]
    rows = docs.select(*dict.fromkeys([*columns, "text"]))
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*columns).schema)
    return rows.mapInArrow(predictor(*model, columns), kept + "lang_pred string, score double")
