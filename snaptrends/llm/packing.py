"""Packing tokenised documents into training sequences with the sum-of-squares rule.

Windows of a fixed length fill up online: each document goes to the fill level that makes
the sum of squared counts of partly filled windows smallest.  An array holds these counts,
one for each level.  The rule keeps all levels in stock, so that later documents find a
window they fill exactly.

Every task packs the documents it reads; nothing is shuffled.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snaptrends.llm.text import pieces

# How byte-level BPE vocabularies split a text; no token crosses these borders.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same for texts of Latin-1 characters, with letters, numbers and blanks listed, which is faster.
LETTERS, NUMBERS, BLANKS = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0"
LATIN_PIECES = (f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{BLANKS}{LETTERS}{NUMBERS}]+"
                f"|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]+")
# Byte-level vocabularies write printable bytes as themselves and others from character 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SIGNS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
ID_BYTES = 4
PACKED = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class PieceIds(dict):
    """Token ids of each piece of text, as little-endian 32-bit numbers, remembered while few and short."""

    def __init__(self, tokenizer: Tokenizer, most: int = 1 << 19, longest: int = 64):
        super().__init__()
        self.model, self.most, self.longest = tokenizer.model, most, longest

    def __missing__(self, piece: str) -> bytes:
        tokens = self.model.tokenize(piece.encode().decode("latin-1").translate(BYTE_SIGNS))
        ids = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        if len(piece) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[piece] = ids
        return ids


@lru_cache(1)
def encoder(tokenizer: str) -> Callable[[str], bytes]:
    """A function giving the ids of a text, kept for all tasks of a Python worker."""
    known, any_split, latin_split = PieceIds(Tokenizer.from_file(tokenizer)), regex.compile(PIECES), re.compile(LATIN_PIECES)

    def encode(text: str) -> bytes:
        try:
            text.encode("latin-1")
            split = latin_split
        except UnicodeEncodeError:
            split = any_split
        return b"".join(map(known.__getitem__, split.findall(text)))
    return encode


class Windows:
    """Partly filled windows of one task, each a list of pieces ``(document, start, ids)``.

    ``place`` and ``recut`` return the windows that they finish.
    """

    def __init__(self, length: int):
        self.length = length
        # Number of windows at each level.  A new window (level 0) costs as much as half a window
        # in stock, and a full one isn't counted, so that one subtraction compares all choices.
        self.levels = np.zeros(length + 1)
        self.levels[0], self.levels[length] = 0.5, -0.5
        self.stock: list[list[list[tuple]]] = [[] for _ in range(length)]
        self.open = 0

    def put(self, window: list[tuple], level: int) -> None:
        """Keep a partly filled window in stock."""
        self.stock[level].append(window)
        self.levels[level] += 1
        self.open += 1

    def place(self, piece: tuple, size: int) -> list[list[tuple]]:
        """Put a piece shorter than a window where the squares grow least; the fullest window wins ties."""
        before = self.levels[:self.length - size + 1]
        growth = np.where(before > 0, self.levels[size:] - before, np.inf)
        level = self.length - size - int(np.argmin(growth[::-1]))
        window = []
        if level:
            window = self.stock[level].pop()
            self.levels[level] -= 1
            self.open -= 1
        window.append(piece)
        if level + size == self.length:
            return [window]
        self.put(window, level + size)
        return []

    def recut(self, last: bool) -> list[list[tuple]]:
        """Cut what partly filled windows hold into full ones.

        The rest stays open; at the ``last`` call it is cut into lengths that are powers of
        two, which need no padding.
        """
        held = [piece for level in self.stock for window in level for piece in window]
        self.__init__(self.length)
        count, rest = divmod(sum(len(ids) for _, _, ids in held) // ID_BYTES, self.length)
        powers = [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
        done = []
        for size in [self.length] * count + (powers if last else [rest] if rest else []):
            window = []
            while size:
                document, start, ids = held.pop()
                part, later = ids[:size * ID_BYTES], ids[size * ID_BYTES:]
                window.append((document, start, part))
                size -= len(part) // ID_BYTES
                if later:
                    held.append((document, start + len(part) // ID_BYTES, later))
            done.append(window)
        if rest and not last:
            self.put(done.pop(), rest)
        return done


def packer(tokenizer: str, end_id: int, length: int, most_open: int) -> Callable:
    """Batches of ``doc_id, text`` to packed pieces with columns as in PACKED."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        end, whole = np.array([end_id], "<u4").tobytes(), length * ID_BYTES
        windows, number = Windows(length), TaskContext.get().partitionId() << 33

        def written(done: list[list[tuple]]) -> Iterator[pa.RecordBatch]:
            nonlocal number
            rows = []
            for window in done:
                offset = 0
                for (doc_id, tokens), start, ids in window:
                    size = len(ids) // ID_BYTES
                    rows.append((doc_id, start, size, ids, tokens, number, offset))
                    offset += size
                number += 1
            if rows:
                types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in pieces(batches, "text"):
            done = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encode(text or "") + end
                document, rest = (doc_id, len(ids) // ID_BYTES), len(ids) - len(ids) % whole
                done += [[(document, at // ID_BYTES, ids[at:at + whole])] for at in range(0, rest, whole)]
                if rest < len(ids):
                    done += windows.place((document, rest // ID_BYTES, ids[rest:]), (len(ids) - rest) // ID_BYTES)
                if windows.open > most_open:
                    done += windows.recut(last=False)
            yield from written(done)
        yield from written(windows.recut(last=True))
    return run


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = 2048, most_open: int = 4096) -> DataFrame:
    """Every token of ``docs (doc_id, text)`` in exactly one sequence of at most ``length`` tokens.

    Returns one row for each piece of a document: ``doc_id, start`` (its first token's place in
    the document), ``length, ids`` (little-endian unsigned 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` there.  ``tokenizer`` is a file that all executors can read,
    of a byte-level BPE vocabulary; ``end_id`` follows each document.  Strings of special tokens
    are ordinary text.

    A document longer than a sequence fills whole ones first, and its rest is placed.  What
    stands in partly filled windows is cut anew when a task ends or has more than ``most_open``
    of them, so no sequence needs padding: each has ``length`` tokens or a power of two, at most one
    of each power for a task.  Null and empty texts have the end id alone.  Null and repeated ids
    stay as they are, each row being a document of its own.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(packer(tokenizer, end_id, length, most_open), PACKED)
