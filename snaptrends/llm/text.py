"""Words of texts, as SQL expressions and as numpy arrays over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

U64 = np.uint64
BASE = U64(0x9E3779B97F4A7C15 | 1)
BASE_INVERSE = U64(pow(0x9E3779B97F4A7C15 | 1, -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(20240301).integers(1, 1 << 63, 256, dtype=np.uint64) | U64(1)
OTHER_VALUES = np.random.default_rng(20240302).integers(1, 1 << 63, 256, dtype=np.uint64) | U64(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

def byte_class(characters: str) -> np.ndarray:
    """A flag for each byte value: whether it is one of some ASCII characters."""
    return np.isin(np.arange(256), np.frombuffer(characters.encode(), np.uint8))


BLANKS = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of blank-separated words; 0 for a null text."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")).cast("long")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one to one)."""
    x = x ^ (x >> U64(32))
    x = x * U64(0xD6E8FEB86659FD93)
    x = x ^ (x >> U64(32))
    x = x * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


class Texts:
    """The UTF-8 bytes of a piece of a batch in one array, and where each text starts."""

    def __init__(self, column: pa.Array, lower: bool = False):
        binary = column.cast(pa.binary()) if not pa.types.is_large_string(column.type) else column.cast(pa.large_binary())
        binary = binary.fill_null(b"")
        wide = pa.types.is_large_binary(binary.type)
        _, offsets, data = binary.buffers()
        at = np.frombuffer(offsets, np.int64 if wide else np.int32)[binary.offset:binary.offset + len(binary) + 1]
        self.offsets = at.astype(np.int64) - int(at[0])
        raw = np.frombuffer(data, np.uint8)[int(at[0]):int(at[-1])] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
        self.bytes = LOWER[raw] if lower else raw
        self.n = len(column)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every word."""
        word = np.zeros(len(self.bytes) + 1, bool)
        word[:-1] = ~IS_SPACE[self.bytes]
        cut = np.zeros(len(self.bytes) + 1, bool)
        cut[self.offsets] = True
        before = np.concatenate(([False], word[:-1]))
        starts = np.flatnonzero(word & (~before | cut))
        ends = np.flatnonzero(before & (~word | cut))
        return starts, ends, np.searchsorted(self.offsets, starts, "right") - 1

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every line that holds a word."""
        starts = np.union1d(self.offsets[:-1], np.flatnonzero(self.bytes == 10) + 1)
        starts = starts[starts < len(self.bytes)]
        ends = np.append(starts[1:], len(self.bytes))[:len(starts)]
        ends = ends - (self.bytes[ends - 1] == 10)
        filled = self.counter(~IS_SPACE)(starts, ends) > 0
        starts, ends = starts[filled], ends[filled]
        return starts, ends, np.searchsorted(self.offsets, starts, "right") - 1

    def counter(self, chosen: np.ndarray):
        """A function counting the bytes of a class (a flag for each byte value) in spans."""
        sums = np.zeros(len(self.bytes) + 1, np.int64)
        np.cumsum(chosen[self.bytes], out=sums[1:])
        return lambda starts, ends: sums[ends] - sums[starts]

    def hasher(self, values: np.ndarray = BYTE_VALUES):
        """A function giving a 64-bit hash of each byte span [start, end)."""
        up, down = powers(len(self.bytes) + 1)
        sums = np.zeros(len(self.bytes) + 1, np.uint64)
        np.cumsum(values[self.bytes] * up[:len(self.bytes)], out=sums[1:])
        return lambda starts, ends: mix((sums[ends] - sums[starts]) * down[starts])


_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((BASE, BASE_INVERSE)):
            factors = np.full(max(n, 1 << 21), base, np.uint64)
            factors[0] = 1
            _POWERS[i] = np.multiply.accumulate(factors)
    return _POWERS[0][:n], _POWERS[1][:n]


def runs_of(values: np.ndarray, owners: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first position of every ``width`` consecutive values of one owner."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = total * BASE + values[i:i + n]
    at = np.flatnonzero(owners[:n] == owners[width - 1:])
    return mix(total[at]), at


def pieces(batches: Iterator[pa.RecordBatch], text: str, size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``size`` bytes of text (a longer text stands alone)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text))
        lengths = np.asarray(pc.binary_length(column).fill_null(0))
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(start, end - start)
            start = end


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else.

    ``lower`` is the fast way for texts without other capitals; the few with some go letter
    by letter.
    """
    capitals = r"[^\x00-\x7F&&[\p{IsUppercase}\p{Lt}]]"
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(text.rlike(capitals), F.translate(text, letters, letters.lower())).otherwise(F.lower(text))
