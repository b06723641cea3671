"""Repairing the structure of conversations by weighted interval parsing.

A good conversation is an optional system turn and then pairs of a user and an assistant
turn.  The grammar for it is in Chomsky normal form: its symbols are pairs of states
``[p, q]``, meaning that a span of turns leads from p to q, with rules
``[p, q] -> [p, r] [r, q]`` and ``[p, q] -> one edit``.  The table has one cell for each span
and symbol, holding the cheapest edits as ``(cost, audit)``; an audit is the string of their
initials, and the smaller one wins ties.  Turns can be inserted before and after every
edit, so cells are closed under insertion.

Spans are combined bottom-up by length.  All splits of a span give the same cell here, because
any edit sequence passes some state at the split; one split of each span is enough, so long
conversations take time in proportion to their length and their spans can be parsed in
different tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrends.llm.tables import stored
from snaptrends.llm.turns import NONE, ORDER, fingerprinted, in_order, records, written

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
# Where a role's initial leads from a state; other steps aren't allowed.
STEPS = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
COMPLETE = (START, ASSISTANT)
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
FAULTS = ("", "blank", "duplicate", "truncated")
SPAN = 4096

Cells = tuple[tuple[int, str] | None, ...]


def joined(left: Cells, right: Cells) -> Cells:
    """Cells of two neighbouring spans taken together."""
    out = []
    for p in STATES:
        for q in STATES:
            ways = [(left[p * 4 + r], right[r * 4 + q]) for r in STATES]
            out.append(min(((a[0] + b[0], a[1] + b[1]) for a, b in ways if a and b), default=None))
    return tuple(out)


def cells_of(edits: dict[tuple[int, int], tuple[int, str]]) -> Cells:
    return tuple(edits.get((p, q)) for p in STATES for q in STATES)


@lru_cache(1)
def insertions() -> Cells:
    """Cells of a span without turns: any number of insertions, also none."""
    stay = {(p, p): (0, "") for p in STATES}
    cells = cells_of({(p, q): (INSERT, "I") for (role, p), q in STEPS.items() if role != "s"} | stay)
    while (longer := joined(cells, cells)) != cells:
        cells = longer
    return cells


@lru_cache(1000)
def turn_cells(initial: str, fault: int) -> Cells:
    """Cells of one turn with what may be inserted around it."""
    edits = {(p, p): (DELETE, "D") for p in STATES}
    if FAULTS[fault] not in ("blank", "duplicate"):
        more = TRUNCATED if FAULTS[fault] == "truncated" else 0
        for (role, p), q in STEPS.items():
            if role == initial:
                edits[p, q] = (more, "K")
            elif role != "s":
                edits[p, q] = (REROLE + more, "R")
    return joined(joined(insertions(), cells_of(edits)), insertions())


@lru_cache(100_000)
def parse(initials: str, faults: tuple[int, ...]) -> Cells:
    """Cells of a span of turns, from spans of one turn upwards."""
    spans = [turn_cells(i, f) for i, f in zip(initials, faults)] or [insertions()]
    while len(spans) > 1:
        spans = [joined(*spans[i:i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return spans[0]


CELL = pa.struct([("cost", pa.int64()), ("audit", pa.string())])
SPANS = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("faults", pa.list_(pa.int64())),
                   ("illegal", pa.int64()), ("initials", pa.list_(pa.string())), ("turns", pa.list_(pa.int64())),
                   ("distinct", pa.int64()), ("cells", pa.list_(CELL))])


def illegal_pairs(initials: list[str]) -> int:
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def parsed_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in order to one row for each span of up to SPAN turns, with its counts and cells."""
    def summary(conv_id: int, part: int, span: list[tuple]) -> tuple:
        initials, faults, numbers = zip(*span)
        known = [n for n in numbers if n != NONE]
        return (conv_id, part, [faults.count(f) for f in range(len(FAULTS))], illegal_pairs(initials),
                [initials[0], initials[-1]], [known[0], known[-1]] if known else [], len(set(known)),
                [c and {"cost": c[0], "audit": c[1]} for c in parse("".join(i or " " for i in initials), faults)])

    def spans() -> Iterator[tuple]:
        span, conv_id, last, number = [], None, None, 0
        for conv, turn, role, a, b, fault, first, part in records(batches):
            if span and (conv != conv_id or len(span) == SPAN):
                yield summary(conv_id, number, span)
                span = []
            # Equal turns of one number stand side by side; those of later numbers know the first.
            again = turn > first or (conv, turn, a, b) == last
            conv_id, last, number = conv, (conv, turn, a, b), max(number + 1, part << 32)
            span.append((role[:1], FAULTS.index("duplicate") if again and fault != FAULTS.index("blank") else fault, turn))
        if span:
            yield summary(conv_id, number, span)
    yield from written(spans(), SPANS)


PLANS = pa.schema([("conv_id", pa.int64()), *[(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                   ("audit", pa.string())])


def combined_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans in order to one row for each conversation."""
    def plan(conv_id, faults, illegal, initials, turns, distinct, cells) -> tuple:
        cost, audit = min(cells[START * 4 + q] for q in COMPLETE if cells[START * 4 + q])
        gaps = turns[1] - turns[0] + 1 - distinct if turns else 0
        return conv_id, gaps, *faults[1:], illegal, cost, audit

    def plans() -> Iterator[tuple]:
        now = None
        for conv_id, _, faults, illegal, initials, turns, distinct, cells in records(batches):
            cells = tuple(c and (c["cost"], c["audit"]) for c in cells)
            if now and now[0] == conv_id:
                _, before, wrong, ends, seen, known, left = now
                shared = bool(seen and turns and seen[1] == turns[0])
                now = (conv_id, [x + y for x, y in zip(before, faults)], wrong + illegal + illegal_pairs([ends[1], initials[0]]),
                       [ends[0], initials[1]], [*seen, *turns][:1] + [*seen, *turns][-1:], known + distinct - shared, joined(left, cells))
            else:
                if now:
                    yield plan(*now)
                now = conv_id, faults, illegal, initials, turns, distinct, cells
        if now:
            yield plan(*now)
    yield from written(plans(), PLANS)


def sql_type(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.string(): "string", pa.list_(pa.int64()): "array<long>", pa.list_(pa.string()): "array<string>",
             pa.list_(CELL): "array<struct<cost:long,audit:string>>"}
    return ", ".join(f"`{f.name}` {names[f.type]}" for f in schema)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation of ``turns (conv_id, turn, role, text)``.

    Returns ``conv_id, gaps`` (missing turn numbers), ``blank, duplicate, truncated`` (turns by
    their first fault), ``illegal`` (neighbouring roles that don't belong together), ``cost`` and
    ``audit``, with a letter for each edit: Keep, Rerole, Delete, Insert.  Blank turns and
    repeated ones must go.  Null roles and texts are empty, null turn numbers come first, and
    turns with one number are ordered by role and then by a hash of their text.  Turns with a null
    ``conv_id`` are one conversation.  Conversations without turns have no row.
    """
    text, last = F.col("text"), r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\z)"
    ending = F.regexp_extract(text, last, 0)
    fault = F.when(ending == "", 1).when(~ending.isin(".", "!", "?"), 3).otherwise(0)
    slim = stored(fingerprinted(turns).select(*ORDER, fault.cast("long").alias("fault")), "turns")
    same = ["conv_id", "print_a", "print_b"]
    again = slim.groupBy(same).agg(F.min("turn").alias("first"), F.max("turn").alias("last")).filter("first < last").drop("last")
    known = slim.join(again, same, "left").select(*ORDER, "fault", F.coalesce("first", "turn").alias("first"))
    spans = in_order(known).mapInArrow(parsed_spans, sql_type(SPANS))
    plans = spans.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(combined_spans, sql_type(PLANS))
    return stored(plans.withColumn("conv_id", F.nullif("conv_id", F.lit(NONE))), "repairs")


REPAIRED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's audit and then its turns in order to the repaired turns."""
    def turns() -> Iterator[tuple]:
        conv_id, audit, at, place, last = None, "", 0, 0, ""
        for conv, is_turn, _, role, _, _, text in records(batches):
            if not is_turn:
                conv_id, audit, at, place, last = conv, text, 0, 0, ""
            else:
                edit = audit[at]
                at += 1
                if edit != "D":
                    if edit == "R":
                        role = "assistant" if last == "u" else "user"
                    yield conv_id, place, role, text
                    place, last = place + 1, role[:1]
            while audit[at:at + 1] == "I":
                last = "a" if last == "u" else "u"
                yield conv_id, place, "assistant" if last == "a" else "user", ""
                at, place = at + 1, place + 1
    yield from written(turns(), REPAIRED)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, place, role, text``: the turns that are left or new after the planned repairs.

    A conversation's texts pass through one task, one at a time.
    """
    rows = fingerprinted(turns).select("conv_id", F.lit(1).alias("is_turn"), *ORDER[1:], "text")
    audits = plans.select(F.coalesce("conv_id", F.lit(NONE)).alias("conv_id"), F.lit(0), F.lit(NONE), F.lit(""), F.lit(0), F.lit(0), "audit")
    dealt = rows.union(audits).repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *ORDER[1:])
    return dealt.mapInArrow(edited, sql_type(REPAIRED)).withColumn("conv_id", F.nullif("conv_id", F.lit(NONE)))
