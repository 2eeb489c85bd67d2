"""Fixed-length training sequences: concatenate all token ids, then cut.

The first pass tokenizes every document once and stores its ids together with
its place inside its partition. Token totals per partition, summed in order,
give each partition its global offset; adding the two places every document in
one long row of ids. The second pass cuts that row at multiples of the sequence
length. Only the last sequence has padding. A document that crosses a cut has
one piece, a boundary record, on either side.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.scratch import stored
from tillroll.llm.words import gathered, slices

#: How byte_bpe_50k splits a text before merging, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
END_OF_DOCUMENT = 0
_SPACE = r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: Texts where a space has white space beside it, or that begin or end with some.
_UNEVEN = f"^{_SPACE}|{_SPACE}$| {_SPACE}|{_SPACE} "


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary, and its byte."""
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}


class Encoder:
    """Token ids of whole string batches.

    A token never reaches from a word into the white space after it, so a text
    without runs of white space has the tokens of its parts between single
    spaces. Each different part is encoded once for a batch. With ``plain``,
    the strings of special tokens are text like any other.
    """

    def __init__(self, definition: bytes, plain: bool = False):
        letters = _byte_letters()
        merges = {bytes(letters[c] for c in token): i
                  for token, i in json.loads(definition)["model"]["vocab"].items() if token not in SPECIAL}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=SPECIAL)
        self.definition, self.plain = definition, plain
        self.spelled = [b""] * (max(SPECIAL.values()) + 1)
        for token, i in [*merges.items(), *((k.encode(), v) for k, v in SPECIAL.items())]:
            self.spelled[i] = token
        self.sizes = np.array([len(token) for token in self.spelled], np.int64)

    @cached_property
    def exact(self) -> tokenizers.Tokenizer:
        """The slower tokenizer that takes every text, made only when one needs it."""
        tokenizer = tokenizers.Tokenizer.from_buffer(self.definition)
        tokenizer.encode_special_tokens = self.plain
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        try:
            ids = self.encoding.encode_ordinary(text) if self.plain else self.encoding.encode(text, allowed_special="all")
        except ValueError:  # the fast splitter gives up on very long runs of white space
            ids = self.exact.encode(text, add_special_tokens=False).ids
        return np.array(ids, np.uint32)

    def _parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of " a b c", and the number of ids of each of the parts a, b, c."""
        if not len(parts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        ids = self.encode(" " + " ".join(parts.to_pylist()))
        ends = np.cumsum(pc.binary_length(parts).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        cuts = np.searchsorted(np.cumsum(self.sizes[ids]), ends, side="left") + 1
        return ids, np.diff(cuts, prepend=0)

    def batch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each text."""
        uneven = pc.match_substring_regex(texts, _UNEVEN).to_numpy(zero_copy_only=False)
        lists = pc.split_pattern(pc.if_else(pa.array(uneven), "", texts), " ")
        starts = lists.offsets.to_numpy().astype(np.int64)
        coded = lists.values.slice(starts[0], starts[-1] - starts[0]).dictionary_encode()
        starts = starts - starts[0]
        codes = coded.indices.to_numpy().astype(np.int64)
        # The first part of a text has no space before it; uneven texts are one part.
        used = np.ones(len(codes), bool)
        used[starts[:-1]] = False
        again = np.unique(codes[used])
        pool, counts = self._parts(coded.dictionary.take(pa.array(again)))
        place = np.zeros(len(coded.dictionary), np.int64)
        place[again] = np.arange(len(again))
        codes = place[codes]
        firsts = coded.dictionary.take(coded.indices.take(pa.array(starts[:-1]))).to_pylist()
        for i in np.flatnonzero(uneven):
            firsts[i] = texts[int(i)].as_py()
        different = {x: len(counts) + k for k, x in enumerate(dict.fromkeys(firsts))}
        alone = [self.encode(x) for x in different]
        codes[starts[:-1]] = [different[x] for x in firsts]
        counts = np.concatenate((counts, [len(x) for x in alone])).astype(np.int64)
        pool = np.concatenate((pool, *alone))
        ids, _ = gathered(pool, counts, codes)
        return ids, np.add.reduceat(counts[codes], starts[:-1])


@cache
def encoder(definition: bytes, plain: bool = False) -> Encoder:
    """One encoder per worker process."""
    return Encoder(definition, plain)


def tokenized(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_tokens, ids (little-endian 16-bit) and the place in the partition of each document.

    Each document ends with END_OF_DOCUMENT. ``vocabulary`` is the path of
    byte_bpe_50k.json, read here and sent to the tasks.
    """
    with open(vocabulary, "rb") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, task, place = encoder(definition), TaskContext.get().partitionId(), 0
        for batch in batches:
            done = 0
            for texts in slices(batch.column("text")):
                ids, counts = coder.batch(texts)
                ends = np.cumsum(counts)
                ids = np.insert(ids.astype(np.uint16), ends, END_OF_DOCUMENT)
                counts, ends = counts + 1, np.cumsum(counts + 1)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(done, len(texts)), pa.array(np.full(len(texts), task, np.int32)),
                    pa.array(place + ends - counts), pa.array(counts),
                    pa.Array.from_buffers(pa.binary(), len(texts), [
                        None, pa.py_buffer(np.concatenate(([0], ends * 2)).astype(np.int32)), pa.py_buffer(ids)]),
                ], ["doc_id", "task", "place", "n_tokens", "ids"])
                done += len(texts)
                place += int(ends[-1])
    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"doc_id {id_type}, task int, place bigint, n_tokens bigint, ids binary"))


def packed_pieces(docs: DataFrame, vocabulary: str, length: int = 1024, id_col: str = "doc_id",
                  text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per piece of a document in a sequence of ``length`` ids.

    doc_id, start (the document's ids before the piece), length, ids_crc32 (of
    the ids as little-endian 32-bit numbers), doc_tokens, sequence_id and
    offset (the piece's place in its sequence); with ``with_ids`` also ids.
    A null or empty text has one id, the end of the document. Repeated rows
    are packed as often as they occur. An empty table gives no pieces. Other
    columns are not read.
    """
    tokens = stored(tokenized(docs, vocabulary, id_col, text_col))
    totals = dict(tokens.groupBy("task").agg(F.sum("n_tokens")).collect())  # one row per partition
    before, offsets = 0, {}
    for task in sorted(totals):
        offsets[task] = before
        before += totals[task]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch.column("n_tokens").to_numpy()
            if not len(counts):
                continue
            begin = batch.column("place").to_numpy() + np.array([offsets[t] for t in batch.column("task").to_pylist()])
            pieces = (begin + counts - 1) // length - begin // length + 1
            doc = np.repeat(np.arange(len(counts)), pieces)
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = begin[doc] // length + nth
            start = np.maximum(begin[doc], sequence * length)
            stop = np.minimum(begin[doc] + counts[doc], (sequence + 1) * length)
            ids = [np.frombuffer(x, "<u2").astype("<u4") for x in batch.column("ids").to_pylist()]
            parts = [ids[d][a:b] for d, a, b in zip(doc, start - begin[doc], stop - begin[doc])]
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(doc)), "start": pa.array(start - begin[doc]),
                "length": pa.array(stop - start), "ids_crc32": pa.array([zlib.crc32(x) for x in parts], pa.int64()),
                "doc_tokens": pa.array(counts[doc]), "sequence_id": pa.array(sequence), "offset": pa.array(start % length),
            }
            if with_ids:
                columns["ids"] = pa.array([x.astype(np.int32) for x in parts], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    id_type = docs.schema[id_col].dataType.simpleString()
    return tokens.mapInArrow(cut, f"doc_id {id_type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
                                  "sequence_id bigint, offset bigint" + ", ids array<int>" * with_ids)


def sequences(pieces: DataFrame, length: int = 1024, padding: int = END_OF_DOCUMENT) -> DataFrame:
    """sequence_id, ids (exactly ``length``) and n_ids without padding, from pieces made with their ids."""
    return (pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
            .select("sequence_id", F.flatten(F.col("parts.ids")).alias("ids"))
            .select("sequence_id", F.concat("ids", F.array_repeat(F.lit(padding), F.lit(length) - F.size("ids"))).alias("ids"),
                    F.size("ids").alias("n_ids")))


def default_vocabulary() -> str:
    """byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
