"""Finding secrets in texts, and telling live-looking ones from widely copied examples.

Patterns give candidates.  The hash of each candidate's value is counted over the whole
corpus, by the texts (repositories) and sources (owners) it occurs in: a value that many
owners hold, or that stands in very many texts of one, is an example that gets copied
around; one that few hold looks live.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptrends.llm.tables import stored
from snaptrends.llm.text import pieces

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kind, pattern, group that holds the value, and characters it has at least.
KINDS = (
    ("assign", re.compile(ASSIGN, re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
    ("bare", re.compile(r"[A-Za-z0-9+/_-]+"), 0, 24),
)
# A quick test that every text with a match of the kind passes.
HINTS = ("(?i)(password|passwd|secret|token|api_?key)", "AKIA[A-Z0-9]{16}", "[0-9a-f]{24}", "[A-Za-z0-9+/_-]{24}")
MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])")
SPAN = "struct<start:int,end:int,kind:int,value:string>"


def spans_of(text: str, kinds: list[int]) -> list[dict]:
    """Matches of some kinds in a text, by start and then kind; ends are exclusive.

    A bare value is one that no other kind touches, with digits and letters of either case.
    """
    found = []
    for kind in kinds:
        _, pattern, group, least = KINDS[kind]
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) < least:
                continue
            if kind == 3 and (not MIXED.match(m[0]) or any(s["start"] < m.end() and m.start() < s["end"] for s in found)):
                continue
            found.append({"start": m.start(), "end": m.end(), "kind": kind, "value": m[group]})
    return sorted(found, key=lambda s: (s["start"], s["kind"]))


def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of ``doc_id, source, text`` to ``doc_id, source, spans``."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()), ("value", pa.string())]))
    for batch in pieces(batches, "text"):
        texts = batch.column(2).fill_null("")
        hints = [pc.match_substring_regex(texts, h).to_numpy(zero_copy_only=False) for h in HINTS]
        spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        for i in sum(hints).nonzero()[0]:
            spans[i] = spans_of(texts[i].as_py(), [k for k in range(len(KINDS)) if hints[k][i]])
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(spans, kind)], ["doc_id", "source", "spans"])


def ownership(found: DataFrame) -> DataFrame:
    """``value_hash, repositories, owners``: in how many texts and sources each value occurs."""
    seen = found.select("row", "source", F.explode(F.array_distinct(F.transform("spans", lambda s: _hash(s["value"])))).alias("value_hash"))
    return (seen.groupBy("value_hash", "source").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("value_hash").agg(F.sum("n").alias("repositories"), F.count(F.lit(1)).alias("owners")))


def _hash(value: Column) -> Column:
    return F.sha2(value, 256)


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k[0]) for k in KINDS])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])))


def find_secrets(docs: DataFrame, most_owners: int = 2, most_repositories: int = 100) -> DataFrame:
    """Places of secrets in each text of ``docs (doc_id, source, text)``.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_live`` for every row.
    Assignments, access keys and hexadecimal runs are always reported.  Bare values are
    reported when no more than ``most_owners`` sources and ``most_repositories`` texts hold them,
    and ``n_live`` counts all spans of which this is true.  Starts and ends are in characters.  Null and empty texts
    have no spans; a null source is an owner like any other; repeated rows count as copies.
    """
    found = docs.select("doc_id", "source", "text").mapInArrow(candidates, f"doc_id long, source string, spans array<{SPAN}>")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "secrets")
    some = found.filter(F.size("spans") > 0)
    rare = ownership(some).filter((F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories)).select("value_hash")
    live = (some.select("row", F.explode("spans").alias("span")).withColumn("value_hash", _hash(F.col("span.value")))
            .join(rare, "value_hash").groupBy("row").agg(F.collect_list("span").alias("live")))
    base = F.filter("spans", lambda s: s["kind"] < 3)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    none = F.array().cast(f"array<{SPAN}>")
    live_spans = F.coalesce("live", none)
    bare = F.filter(live_spans, lambda s: s["kind"] == 3)
    return found.join(live, "row", "left").select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.array_sort(F.concat(base, bare), _by_place)).alias("spans"),
        F.size(live_spans).cast("long").alias("n_live"))


def _by_place(a: Column, b: Column) -> Column:
    left, right = (F.struct(s["start"], s["kind"]) for s in (a, b))
    return F.when(left < right, -1).when(left > right, 1).otherwise(0)
