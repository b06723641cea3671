"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  A line's own features and those of its neighbours speak for a
label, and transition weights tie the labels of consecutive lines.  The probability of
each line being good, by forward and backward passes, is averaged by line length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrends.llm.rules import CAPITALS, DIGITS, MARKS, SYMBOLS, repeated_after_first
from snaptrends.llm.text import Texts, byte_class, mix, pieces

OWN_FEATURES = 9
LONG_TEXT = 1 << 18


def line_features(piece: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, byte lengths and text numbers of all lines with a word."""
    starts, ends, owner = piece.lines()
    word_starts, word_ends, _ = piece.words()
    spans = piece.hasher()
    line_of = np.searchsorted(starts, word_starts, "right") - 1
    words = np.bincount(line_of, minlength=len(starts))
    again, _ = repeated_after_first(mix(spans(word_starts, word_ends) + line_of.astype(np.uint64)))
    copies, _ = repeated_after_first(mix(spans(starts, ends) + owner.astype(np.uint64)))
    length = ends - starts
    share = lambda chosen: np.sqrt(piece.counter(chosen)(starts, ends) / np.maximum(length, 1))
    own = np.stack([np.log(length + 1), np.log((length + 5) / (words + 1)), share(SYMBOLS), share(byte_class("!")),
                    share(CAPITALS), share(DIGITS), share(MARKS),
                    np.bincount(line_of[again], minlength=len(starts)) / np.maximum(words, 1), copies], axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = owner[1:] == owner[:-1]
    before[1:][same] = own[:-1][same]
    after[:-1][same] = own[1:][same]
    return np.hstack([own, before, after]), length, owner


def _products(steps: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Column sums of the product of each matrix with all before it in its text, up to a factor.

    ``place`` is each matrix's place in its text.  Products of neighbours double their reach in
    every pass, so a text of many lines takes few passes.
    """
    total, reach = steps.copy(), 1
    while (at := np.flatnonzero(place >= reach)).size:
        longer = np.einsum("nij,njk->nik", total[at - reach], total[at])
        total[at] = longer / longer.max((1, 2), keepdims=True)
        reach *= 2
    sums = total.sum(1)
    return sums / sums.sum(1, keepdims=True)


class Chain:
    """Lines of several texts, in order."""

    def __init__(self, owner: np.ndarray):
        _, first, counts = np.unique(owner, return_index=True, return_counts=True)
        self.place = np.arange(len(owner)) - np.repeat(first, counts)
        self.left = np.repeat(counts, counts) - 1 - self.place

    def marginals(self, unary: np.ndarray, ties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each line being good, and expected numbers of transitions."""
        good = 1 / (1 + np.exp(-np.clip(unary, -30, 30)))
        local, step = np.stack([1 - good, good], axis=1), np.exp(ties - ties.max())
        later = np.flatnonzero(self.place > 0)
        # From the line before to each line; a text's first line has none before.
        steps = local[:, None, :] * np.eye(2)
        steps[later] = local[later][:, None, :] * step
        onward = np.broadcast_to(np.eye(2), steps.shape).copy()
        onward[later - 1] = steps[later].transpose(0, 2, 1)
        forward = _products(steps, self.place)
        backward = _products(onward[::-1], self.left[::-1])[::-1]
        pairs = forward[later - 1][:, :, None] * steps[later] * backward[later][:, None, :]
        both = forward * backward
        return both[:, 1] / both.sum(1), (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)


def fit(features: np.ndarray, owner: np.ndarray, label: np.ndarray, rounds: int = 150) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights, transition weights and the features' scales, by gradient ascent.

    ``label`` has 0 or 1 for each line.  Both labels weigh the same over all lines.
    """
    scale = np.stack([features.mean(0), features.std(0) + 1e-3])
    x = np.hstack([(features - scale[0]) / scale[1], np.ones((len(features), 1))])
    chain, n = Chain(owner), len(x)
    inner = owner[1:] == owner[:-1]
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[:-1][inner], label[1:][inner]), 1)
    weights, ties = np.zeros(x.shape[1]), np.zeros((2, 2))
    moves = [np.zeros_like(weights), np.zeros_like(ties)]
    squares = [np.zeros_like(weights), np.zeros_like(ties)]
    for i in range(1, rounds + 1):
        chance, pairs = chain.marginals(x @ weights, ties)
        slopes = [x.T @ (label - chance) / n - 1e-4 * weights, (seen - pairs) / n - 1e-2 * ties]
        for k, value in enumerate((weights, ties)):
            moves[k] = 0.9 * moves[k] + 0.1 * slopes[k]
            squares[k] = 0.99 * squares[k] + 0.01 * slopes[k] ** 2
            value += 0.1 * (moves[k] / (1 - 0.9 ** i)) / (np.sqrt(squares[k] / (1 - 0.99 ** i)) + 1e-6)
    return weights, ties, scale


def _sampled_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of ``text, quality`` to one row of flattened features for each text."""
    for batch in pieces(batches, "text"):
        features, _, owner = line_features(Texts(batch.column(0)))
        at = np.searchsorted(owner, np.arange(batch.num_rows + 1)) * features.shape[1]
        lists = pa.ListArray.from_arrays(at.astype(np.int32), features.astype(np.float32).reshape(-1))
        yield pa.RecordBatch.from_arrays([lists, batch.column(1)], ["features", "quality"])


def learn(docs: DataFrame, labels: DataFrame, documents: int = 3000, seed: int = 9):
    """A model from the texts that ``labels (doc_id, quality)`` marks, or None when a label is missing.

    It is fitted on at most ``documents`` ids of each label, taken by a hash of the id, and
    one text of each; texts of LONG_TEXT bytes and more are not used for fitting.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    picked = [labels.filter((F.col("quality") == value) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
              .orderBy(order, "doc_id").limit(documents) for value in (0, 1)]
    # At most twice ``documents`` rows.
    chosen = (docs.select("doc_id", "text").filter(F.octet_length("text") < LONG_TEXT)
              .join(F.broadcast(picked[0].union(picked[1])), "doc_id")
              .groupBy("doc_id").agg(F.min("text").alias("text"), F.min("quality").cast("int").alias("quality")))
    rows = chosen.select("text", "quality").mapInArrow(_sampled_lines, "features array<float>, quality int").toPandas()
    rows = rows[rows["features"].map(len) > 0]
    if rows["quality"].nunique() < 2:
        return None
    counts = rows["features"].map(len).to_numpy() // (3 * OWN_FEATURES)
    features = np.concatenate(rows["features"].to_list()).astype(float).reshape(-1, 3 * OWN_FEATURES)
    return fit(features, np.repeat(np.arange(len(rows)), counts), np.repeat(rows["quality"].to_numpy(), counts))


def scorer(model) -> Callable:
    """Batches of ``doc_id, text`` to ``doc_id, score, n_lines, n_good_lines``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            piece = Texts(batch.column(1))
            features, length, owner = line_features(piece)
            good = np.full(len(owner), 0.5)
            if model is not None and len(owner):
                weights, ties, (center, spread) = model
                good, _ = Chain(owner).marginals((features - center) / spread @ weights[:-1] + weights[-1], ties)
            total = np.bincount(owner, length, piece.n)
            score = np.bincount(owner, length * good, piece.n) / np.maximum(total, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.clip(score, 0, 1)), pa.array(np.bincount(owner, minlength=piece.n)),
                 pa.array(np.bincount(owner[good >= 0.5], minlength=piece.n))], ["doc_id", "score", "n_lines", "n_good_lines"])
    return run


def score_texts(docs: DataFrame, labels: DataFrame, documents: int = 3000) -> DataFrame:
    """``doc_id, score, n_lines, n_good_lines`` for every row of ``docs (doc_id, text)``.

    The score is the length-weighted probability of the text's lines being good: 0 for a
    null text or one without words, 0.5 for others when there is nothing to learn from.
    """
    return docs.select("doc_id", "text").mapInArrow(
        scorer(learn(docs, labels, documents)), "doc_id long, score double, n_lines long, n_good_lines long")
