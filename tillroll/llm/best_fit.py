"""Training sequences that keep documents whole and leave little padding.

Only a document longer than a sequence is cut: into full sequences and one
shorter first piece. Which pieces share a sequence depends on their lengths
alone, so the plan is made from the number of pieces of each length, at most
1024 numbers however many documents there are:

1. For every length, from the longest on, the gap it leaves is looked up among
   the lengths, the sums of two and the sums of three lengths that are still
   available. A combination that fills the gap exactly is used as often as the
   numbers allow.
2. What stays is packed by best fit: an exact combination where there is one,
   else the longest piece that fits.

The plan says which pieces of a length, counted over all tasks, go where, so each
piece finds its sequence by its own number.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillroll.llm.packing import encoder
from tillroll.llm.scratch import stored
from tillroll.llm.words import slices

END_OF_DOCUMENT = 2


class Shelf(NamedTuple):
    """``times`` sequences that each hold, one after the other, the pieces of ``parts`` (length, number)."""

    times: int
    parts: list[tuple[int, int]]


def _times(counts: np.ndarray, lengths: tuple[int, ...]) -> int:
    """How often pieces of all these lengths can be taken together."""
    return min(int(counts[x]) // lengths.count(x) for x in lengths)


class Complements:
    """Combinations of one, two or three lengths by their sum, those with the longest piece first."""

    def __init__(self) -> None:
        self.pairs: dict[int, np.ndarray] = {}
        self.triples: dict[int, np.ndarray] = {}

    def _pairs(self, total: int) -> np.ndarray:
        if total not in self.pairs:
            a = np.arange(total - 1, (total - 1) // 2, -1)
            self.pairs[total] = np.stack((a, total - a))
        return self.pairs[total]

    def _triples(self, total: int) -> np.ndarray:
        if total not in self.triples:
            parts = []
            for a in range(total - 2, (total - 1) // 3, -1):
                b = np.arange(min(a, total - a - 1), (total - a - 1) // 2, -1)
                parts.append(np.stack((np.full(len(b), a), b, total - a - b)))
            self.triples[total] = np.concatenate(parts, axis=1) if parts else np.zeros((3, 0), np.int64)
        return self.triples[total]

    def find(self, total: int, counts: np.ndarray, most: int) -> tuple[int, ...]:
        """At most ``most`` available lengths with exactly this sum, or nothing."""
        if most and counts[total]:
            return (total,)
        longest = np.flatnonzero(counts)[-1:].sum()
        for n, index in ((2, self._pairs), (3, self._triples)):
            if n > most or n * longest < total:
                continue
            lengths = index(total)
            at = np.flatnonzero((counts[lengths] > 0).all(axis=0))
            for k in at:
                found = tuple(lengths[:, k].tolist())
                if _times(counts, found):
                    return found
        return ()


def shelves(counts: np.ndarray) -> list[Shelf]:
    """The plan for ``counts[n]`` pieces of each length n, the last being the length of a sequence.

    Where short pieces are rare, combinations of many of them waste what other
    gaps need, so plans with smaller combinations are tried too, and that with
    the fewest sequences is taken.
    """
    index = Complements()
    return min((_filled(counts, index, most) for most in (3, 2, 1, 0)), key=lambda plan: sum(s.times for s in plan))


def _filled(counts: np.ndarray, index: Complements, most: int) -> list[Shelf]:
    """The plan with at most ``most`` pieces to complete a sequence exactly."""
    left, length, out = counts.astype(np.int64), len(counts) - 1, []

    def take(lengths: tuple[int, ...]) -> None:
        times = _times(left, lengths)
        parts = [(x, lengths.count(x)) for x in dict.fromkeys(lengths)]
        for x, n in parts:
            left[x] -= times * n
        out.append(Shelf(times, parts))

    if left[length]:
        take((length,))
    for first in range(length - 1, 0, -1):
        while left[first]:
            left[first] -= 1  # the piece whose gap is filled
            found = index.find(length - first, left, most)
            left[first] += 1
            if not found:
                break
            take((first, *found))
    for first in range(length - 1, 0, -1):
        while left[first]:
            row, free, rest = [first], length - first, left.copy()
            rest[first] -= 1
            while free and rest[1:free + 1].any():
                found = index.find(free, rest, most) or (int(np.flatnonzero(rest[:free + 1])[-1]),)
                for x in found:
                    row.append(x)
                    free -= x
                    rest[x] -= 1
            take(tuple(row))
    return out


class Places:
    """Sequence and offset of the n-th piece of each length, by ``shelves``."""

    def __init__(self, plan: list[Shelf], length: int):
        taken, sequence, rows = np.zeros(length + 1, np.int64), 0, []
        for times, parts in plan:
            offset = 0
            for x, n in parts:
                rows.append((x, taken[x], n, sequence, offset))
                taken[x] += times * n
                offset += x * n
            sequence += times
        rows.sort()
        self.length, self.first, self.each, self.sequence, self.offset = np.array(rows, np.int64).reshape(-1, 5).T
        self.starts = np.searchsorted(self.length, np.arange(length + 2))

    def find(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequences and offsets of pieces given by length and number within it."""
        row = np.zeros(len(lengths), np.int64)
        for x in np.unique(lengths):
            own = lengths == x
            start, stop = self.starts[x], self.starts[x + 1]
            row[own] = start + np.searchsorted(self.first[start:stop], numbers[own], side="right") - 1
        nth = numbers - self.first[row]
        return self.sequence[row] + nth // self.each[row], self.offset[row] + nth % self.each[row] * lengths


def cut(counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, number, start and length of each piece of documents with ``counts`` tokens (one at least)."""
    pieces = -(-counts // length)
    doc = np.repeat(np.arange(len(counts)), pieces)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = counts - (pieces - 1) * length
    start = np.where(nth > 0, first[doc] + (nth - 1) * length, 0)
    return doc, nth, start, np.where(nth > 0, length, first[doc])


def _numbered(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """The place of each piece among those of its length; ``seen`` counts the earlier ones and is brought up to date."""
    order = np.argsort(lengths, kind="stable")
    ordered = lengths[order]
    number = np.empty(len(lengths), np.int64)
    number[order] = np.arange(len(lengths)) - np.searchsorted(ordered, ordered) + seen[ordered]
    seen += np.bincount(lengths, minlength=len(seen))
    return number


def document_pieces(docs: DataFrame, vocabulary: str, length: int = 1024, id_col: str = "doc_id",
                    text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32, and the piece's task and number among that task's pieces of its length."""
    with open(vocabulary, "rb") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, task, seen = encoder(definition), TaskContext.get().partitionId(), np.zeros(length + 1, np.int64)
        for batch in batches:
            done = 0
            for texts in slices(batch.column("text")):
                ids, counts = coder.batch(texts)
                ids = np.insert(ids.astype("<u4"), np.cumsum(counts), END_OF_DOCUMENT)
                counts = counts + 1
                doc, nth, start, size = cut(counts, length)
                begin = (np.cumsum(counts) - counts)[doc] + start
                parts = [ids[a:b] for a, b in zip(begin.tolist(), (begin + size).tolist())]
                columns = {
                    "doc_id": batch.column("doc_id").slice(done, len(texts)).take(pa.array(doc)),
                    "piece": pa.array(nth.astype(np.int32)), "start": pa.array(start), "length": pa.array(size),
                    "ids_crc32": pa.array([zlib.crc32(x) for x in parts], pa.int64()),
                    "task": pa.array(np.full(len(doc), task, np.int32)), "number": pa.array(_numbered(size, seen)),
                }
                if with_ids:
                    columns["ids"] = pa.array([x.astype(np.int32) for x in parts], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)
                done += len(texts)

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, task int, "
                             "number bigint" + ", ids array<int>" * with_ids))


def best_fit_pieces(docs: DataFrame, vocabulary: str, length: int = 1024, id_col: str = "doc_id",
                    text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most ``length`` ids.

    doc_id, piece (from 0), start (the document's ids before it), length,
    ids_crc32 (of the ids as little-endian 32-bit numbers), sequence_id and
    offset; with ``with_ids`` also ids. ``vocabulary`` is the path of
    byte_bpe_50k.json. A null or empty text has one id, the end of the
    document. Repeated rows are packed as often as they occur; pieces of equal
    length are interchangeable. An empty table gives no pieces. Other columns
    are not read.
    """
    pieces = stored(document_pieces(docs, vocabulary, length, id_col, text_col, with_ids))
    by_task = stored(pieces.groupBy("task", "length").agg(F.count("*").alias("n")))
    counts = np.zeros(length + 1, np.int64)
    for size, n in by_task.groupBy("length").agg(F.sum("n")).collect():  # one row per length
        counts[size] = n
    places = Places(shelves(counts), length)

    @arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(size: pa.Array, number: pa.Array) -> pa.Array:
        found = places.find(size.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (pieces.join(before, ["task", "length"])
            .withColumn("at", place("length", F.col("before") + F.col("number")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset", *["ids"] * with_ids))
