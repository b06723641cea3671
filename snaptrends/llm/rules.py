"""Quality rules: fixed limits first, then robust multivariate outliers.

Each text gets a vector of transformed statistics.  Documents of one language and source
form a pool, whose centre and spread are estimated from the most central part of it
(minimum covariance determinant), so that junk doesn't shape the measure it is judged by.
The fewer documents a pool has, the more its estimate leans on that of its language.
Texts far from the centre by Mahalanobis distance are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptrends.llm.tables import stored
from snaptrends.llm.text import IS_SPACE, Texts, byte_class, mix, pieces, runs_of

SYMBOLS = byte_class("#*$%&|<>")
CAPITALS = byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = byte_class("0123456789")
MARKS = byte_class("!?.,;:\"'()[]{}")
CHARACTER_STARTS = (np.arange(256) & 0xC0) != 0x80
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
VECTOR = ["word_length", "symbols", "capitals", "digits", "marks", "dup_lines", "repeats", "doubled"]
# Spread that each statistic has at least, so that one constant in a pool can't reject a text alone.
LEAST_SPREAD = (0.05, 0.04, 0.04, 0.05, 0.04, 0.15, 0.12, 0.08)
# So many typical documents of its language are added to each pool's estimate.
LANGUAGE_ROWS = 200
MOMENTS = "pool string, n double, sums array<double>, products array<double>, center array<double>, inverse array<double>"


def repeated_after_first(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs earlier, and whether it occurs at all elsewhere."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    shared[order[1:]] |= same
    shared[order[:-1]] |= same
    return later, shared


def text_counts(piece: Texts, window: int = 8) -> dict[str, np.ndarray]:
    """The counts of COUNTS, of further character classes and of words that follow themselves, for each text."""
    starts, ends, owner = piece.words()
    first, last = piece.offsets[:-1], piece.offsets[1:]
    out = {"n_words": np.bincount(owner, minlength=piece.n)}
    out["word_chars"] = piece.counter(CHARACTER_STARTS & ~IS_SPACE)(first, last)
    for name, chosen in (("n_symbols", SYMBOLS), ("capitals", CAPITALS), ("digits", DIGITS), ("marks", MARKS)):
        out[name] = piece.counter(chosen)(first, last)
    spans = piece.hasher()
    line_starts, line_ends, line_owner = piece.lines()
    again, _ = repeated_after_first(mix(spans(line_starts, line_ends) + line_owner.astype(np.uint64)))
    out["n_lines"] = np.bincount(line_owner, minlength=piece.n)
    out["n_dup_lines"] = np.bincount(line_owner[again], minlength=piece.n)
    words = spans(starts, ends)
    out["doubled"] = np.bincount(owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])], minlength=piece.n)
    runs, at = runs_of(words, owner, window)
    _, shared = repeated_after_first(mix(runs + owner[at].astype(np.uint64)))
    edges = np.zeros(len(starts) + 1, np.int64)
    np.add.at(edges, at[shared], 1)
    np.add.at(edges, at[shared] + window, -1)
    out["n_repeat_words"] = np.bincount(owner[np.cumsum(edges)[:-1] > 0], minlength=piece.n)
    return out


def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of ``doc_id, lang, source, text`` to the counts and the transformed vector."""
    for batch in pieces(batches, "text"):
        c = text_counts(Texts(batch.column(3)))
        # A few characters or words are added below the line, or short texts would vary most.
        chars, words = c["word_chars"] + 50, c["n_words"] + 10
        vector = [np.log((c["word_chars"] + 50) / (c["n_words"] + 10)),
                  *(np.sqrt(c[k] / chars) for k in ("n_symbols", "capitals", "digits", "marks")),
                  np.sqrt(c["n_dup_lines"] / (c["n_lines"] + 5)), *(np.sqrt(c[k] / words) for k in ("n_repeat_words", "doubled"))]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], *(pa.array(c[k]) for k in COUNTS), *map(pa.array, vector)],
                                         ["doc_id", "lang", "source", *COUNTS, *VECTOR])


def distance() -> Column:
    """Squared Mahalanobis distance of a row's vector under the estimate joined to it."""
    off = [F.col(name) - F.col("center")[i] for i, name in enumerate(VECTOR)]
    d = len(VECTOR)
    return sum((off[i] * off[j] * F.col("inverse")[i * d + j] * (1 if i == j else 2)
                for i in range(d) for j in range(i, d)), F.lit(0.0))


def _inverse(moments: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds centre and inverse covariance to the sums of a pool's values and products."""
    d = len(VECTOR)
    upper = np.triu_indices(d)
    for frame in moments:
        n = frame["n"].to_numpy(float)[:, None]
        center = np.array(frame["sums"].tolist(), float).reshape(-1, d) / n
        spread = np.zeros((len(frame), d, d))
        spread[:, upper[0], upper[1]] = np.array(frame["products"].tolist(), float).reshape(-1, len(upper[0])) / n
        spread[:, upper[1], upper[0]] = spread[:, upper[0], upper[1]]
        spread -= center[:, :, None] * center[:, None, :]
        inverse = np.linalg.inv(spread + np.diag(np.square(LEAST_SPREAD)))
        yield frame.assign(**{"center": center.tolist(), "inverse": inverse.reshape(-1, d * d).tolist()})


def _leaning(own: str, wider: str, weight: float) -> Column:
    """Sums of a pool with ``weight`` times the means of the wider pool added."""
    return F.zip_with(own, wider, lambda a, b: a + b * weight / F.col("wider_n"))


def estimates(rows: DataFrame, wider: DataFrame | None = None, weight: float = 0.0, central: float = 0.7, steps: int = 3) -> DataFrame:
    """``pool, n, sums, products, center, inverse, typical``: the estimate of each pool of ``rows``.

    Starts from the medians and concentrates: each step measures all rows under the last
    estimate, and takes mean and covariance of the ``central`` share nearest to its centre.
    Only sums leave a task, so a pool of any size can be estimated.  ``typical`` is the
    median squared distance.  With estimates of ``wider`` pools, which ``rows`` name in a column
    ``wider``, each pool counts as if it had ``weight`` more documents like those of its wider one.
    """
    d = len(VECTOR)
    if wider is not None:
        wider = stored(rows.select("pool", "wider").distinct().join(wider.select(
            F.col("pool").alias("wider"), F.col("n").alias("wider_n"), F.col("sums").alias("wider_sums"),
            F.col("products").alias("wider_products"), F.col("typical").alias("wider_typical")), "wider").drop("wider"), "pools")
    plain = F.array(*[F.lit(LEAST_SPREAD[i] ** -2 if i == j else 0.0) for i in range(d) for j in range(d)])
    found = stored(rows.groupBy("pool").agg(F.array(*[F.percentile_approx(c, 0.5, 1000) for c in VECTOR]).alias("center"))
                   .withColumn("inverse", plain), "pools")
    products = [F.sum(F.col(VECTOR[i]) * F.col(VECTOR[j])) for i in range(d) for j in range(i, d)]
    for _ in range(steps):
        measured = rows.join(found, "pool").select("pool", *VECTOR, distance().alias("distance"))
        limits = stored(measured.groupBy("pool").agg(F.percentile_approx("distance", central, 1000).alias("limit")), "pools")
        moments = measured.join(limits, "pool").filter("distance <= limit").groupBy("pool").agg(
            F.count(F.lit(1)).cast("double").alias("n"), F.array(*[F.sum(c) for c in VECTOR]).alias("sums"), F.array(*products).alias("products"))
        if wider is not None:
            moments = moments.join(wider, "pool").select(
                "pool", (F.col("n") + weight).alias("n"), _leaning("sums", "wider_sums", weight).alias("sums"),
                _leaning("products", "wider_products", weight).alias("products"))
        found = stored(moments.mapInPandas(_inverse, MOMENTS), "pools")
    typical = rows.join(found, "pool").groupBy("pool").agg(F.percentile_approx(distance(), 0.5, 1000).alias("typical"))
    found = found.join(typical, "pool")
    if wider is not None:
        share = weight / F.col("n")
        found = found.join(wider, "pool").withColumn("typical", F.col("typical") * (1 - share) + F.col("wider_typical") * share)
    return found.select("pool", "n", "sums", "products", "center", "inverse", "typical")


def distance_limit(beyond: float) -> float:
    """Squared distance that a share ``beyond`` of normal data exceeds (Wilson and Hilferty's approximation)."""
    spread = 2 / (9 * len(VECTOR))
    return len(VECTOR) * (1 - spread + NormalDist().inv_cdf(1 - beyond) * spread ** 0.5) ** 3


def judge(docs: DataFrame, beyond: float = 1e-6, language_rows: int = LANGUAGE_ROWS) -> DataFrame:
    """``doc_id``, the counts of COUNTS, ``base_failed``, ``distance`` and ``kept`` for every row.

    ``docs`` has ``doc_id, text, lang, source``.  A text fails the base rules with under 20
    words, or over 30 % of its words in repeated windows of 8; null and empty texts do.
    Others are rejected at a squared distance that a share ``beyond`` of normal data exceeds; distances are measured
    in units that make a pool's median what it is for normal data, but never below 1.  Each
    pool's estimate is drawn towards its language's as by ``language_rows`` more documents, so
    no size makes a pool change its measure at once; null languages and sources are values
    like any other.
    """
    counts = ", ".join(f"{c} long" for c in COUNTS)
    vector = ", ".join(f"{c} double" for c in VECTOR)
    rows = docs.select("doc_id", "lang", "source", "text").mapInArrow(
        statistics, f"doc_id long, lang string, source string, {counts}, {vector}")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    pool, wider = F.to_json(F.struct("lang", "source")), F.to_json(F.struct("lang"))
    rows = stored(rows.select("doc_id", pool.alias("pool"), wider.alias("wider"), *COUNTS, *VECTOR, failed.alias("base_failed")), "statistics")
    judged = rows.filter("not base_failed")
    languages = stored(estimates(judged.select(F.col("wider").alias("pool"), *VECTOR)), "languages")
    found = stored(estimates(judged, languages, language_rows), "pools").select("pool", "center", "inverse", "typical")
    scaled = distance() / F.greatest(F.col("typical") / distance_limit(0.5), F.lit(1.0))
    return (rows.join(found, "pool", "left").withColumn("distance", scaled)
            .select("doc_id", *COUNTS, "base_failed", "distance",
                    (~F.col("base_failed") & F.coalesce(F.col("distance") <= distance_limit(beyond), F.lit(True))).alias("kept")))
