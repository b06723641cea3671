"""Turns of conversations in order, however many one conversation has.

Turns are dealt to tasks by range, so a very long conversation spreads over several of
them, and each task sees its share in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stands for a null conversation id or turn number; sorts before all others.
NONE = -(1 << 63)
ORDER = ["conv_id", "turn", "role", "print_a", "print_b"]


def fingerprinted(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` without nulls, and two hashes of role and text.

    Turns of one number are told apart by role and hashes, which complete their order.
    """
    whole = turns.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(NONE)).alias("conv_id"),
                         F.coalesce(F.col("turn").cast("long"), F.lit(NONE)).alias("turn"),
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return whole.select("*", *[F.xxhash64(F.lit(i), "role", "text").alias(n) for i, n in enumerate(["print_a", "print_b"])])


def in_order(turns: DataFrame) -> DataFrame:
    """Turns sorted and dealt by range, with the number of their ``part``, which grows along the order."""
    return turns.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).withColumn("part", F.spark_partition_id())


def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches, one by one."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def written(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of up to ``size`` rows."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def checksums(rows: DataFrame, separator: str) -> DataFrame:
    """``a, b, sha256`` for each pair ``a, b`` of ``rows (a, b, place, line)``.

    The checksum is that of the lines joined in order of their place.  Lines pass through a
    task one at a time, so groups of any size need no more memory than small ones.
    """
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sums() -> Iterator[tuple]:
            now, state = None, hashlib.sha256()
            for a, b, _, line in records(batches):
                if now != (a, b):
                    if now:
                        yield *now, state.hexdigest()
                    now, state = (a, b), hashlib.sha256(line.encode())
                else:
                    state.update(f"{separator}{line}".encode())
            if now:
                yield *now, state.hexdigest()
        yield from written(sums(), schema)

    dealt = rows.select("a", "b", "place", "line").repartition("a", "b").sortWithinPartitions("a", "b", "place")
    return dealt.mapInArrow(run, "a long, b long, sha256 string")
