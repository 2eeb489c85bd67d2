"""Which tokens of two tokenizers cover the same bytes of each text.

All texts of a slice are aligned at once, as Arrow tables. The ids of each
tokenizer are one flat column with the document they belong to; a running sum of
token sizes gives each token the place where it ends, and since both tokenizers
spell the same bytes, that place is the same key on both sides. An outer join on
it yields every place where a token ends. Between two such places lies exactly one
token of either side: a link. Where both end, a group of tokens ends.

How many documents hold a pair of ids linked is counted per slice and summed over
all slices. Each slice then gets back the sums of its own pairs only, so neither
a task nor the driver holds the counts of the whole corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.packing import encoder
from tillroll.llm.scratch import stored
from tillroll.llm.words import slices

#: Text bytes aligned at once; the tables made from them take some fifty times as much.
ALIGNED_BYTES = 1 << 20
#: Ids of the second tokenizer stay below this, so that a pair of ids is one number.
SPAN = 1 << 20


class Side(NamedTuple):
    """A tokenizer: how it encodes a text, and the bytes that each of its ids stands for."""

    encode: object
    spelled: pa.Array

    def tokens(self, texts: list[str]) -> pa.ListArray:
        ids = [np.asarray(self.encode(text), np.int32) for text in texts]
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))

    def restored(self, tokens: pa.ListArray) -> pa.Array:
        """The bytes of each text's tokens."""
        return pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, self.spelled.take(tokens.values)), b"")


@cache
def byte_side(definition: bytes) -> Side:
    """A byte-level vocabulary over a space and the text; the strings of special tokens are plain text."""
    coder = encoder(definition, plain=True)
    return Side(lambda text: coder.encode(" " + text), pa.array(coder.spelled, pa.binary()))


@cache
def piece_side(model: bytes) -> Side:
    """Sentence pieces, which put the space before the text themselves."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    spelled = [bytes([int(p[1:-1], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
    return Side(pieces.encode, pa.array(spelled, pa.binary()))


def _ends(side: Side, tokens: pa.ListArray, name: str) -> pa.Table:
    """Every token with its document and the place where it ends, counted over all texts in a row."""
    ids = pc.list_flatten(tokens)
    sizes = pc.binary_length(side.spelled).cast(pa.int64()).take(ids)
    return pa.table({"end": pc.cumulative_sum(sizes), name: ids, f"{name}_doc": pc.list_parent_indices(tokens)})


def aligned(a: Side, b: Side, texts: pa.Array) -> tuple[pa.Table, pa.ListArray, pa.ListArray]:
    """One row per link, in order, and the tokens of both sides.

    Links have doc, a, b, a_ends and b_ends: whether the token ends with this
    link. A text has no tokens if it is empty, or if a side doesn't spell it out
    as a space and the text.
    """
    plain = texts.to_pylist()
    wanted = pc.binary_join_element_wise(b" ", texts.cast(pa.binary()), b"")
    good = pc.not_equal(texts, "")
    both = []
    for side in (a, b):
        tokens = side.tokens(plain)
        good = pc.and_(good, pc.equal(side.restored(tokens), wanted))
        both.append(tokens)
    empty = pa.scalar([], both[0].type)
    left, right = (pc.if_else(good, tokens, empty) for tokens in both)
    links = (_ends(a, left, "a").join(_ends(b, right, "b"), "end", join_type="full outer", use_threads=False)
             .sort_by("end").combine_chunks())
    return pa.table({
        "doc": pc.coalesce(links["a_doc"], links["b_doc"]),
        "a": pc.fill_null_backward(links["a"]), "b": pc.fill_null_backward(links["b"]),
        "a_ends": pc.is_valid(links["a"]), "b_ends": pc.is_valid(links["b"]),
    }), left, right


def _numbers(count: int) -> pa.Array:
    """The decimal text of every id, followed by each of the marks that can stand after it."""
    return pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(count)])


@cache
def _all_numbers() -> tuple[pa.Array, int]:
    count = 1 << 16
    return _numbers(count), count


def group_digests(links: pa.Table, docs: int) -> list[str]:
    """SHA-256 of ``a1,a2|b1;a3|b2,b3`` for each document: its groups of ids; empty for one without tokens."""
    numbers, count = _all_numbers()
    a, b, doc, a_ends, b_ends = (links[c].to_numpy() for c in ("a", "b", "doc", "a_ends", "b_ends"))
    group_ends = a_ends & b_ends
    group = np.cumsum(group_ends) - group_ends
    last = np.flatnonzero(np.diff(doc, append=-1))  # the last link of each document
    a_group, b_group = group[a_ends], group[b_ends]
    a_stop, b_stop = (np.searchsorted(g, np.arange(group_ends.sum()), side="right") for g in (a_group, b_group))
    # In the text, the first side's ids of a group stand before those of the second.
    a_at = np.arange(len(a_group)) + np.concatenate(([0], b_stop))[a_group]
    b_at = np.arange(len(b_group)) + a_stop[b_group]
    final = np.zeros(len(doc), bool)
    final[last] = True
    coded = np.empty(len(a_at) + len(b_at), np.int32)
    coded[a_at] = a[a_ends] + count * group_ends[a_ends]
    coded[b_at] = b[b_ends] + count * (2 * group_ends[b_ends] + final[b_ends])
    text = numbers.take(pa.array(coded))
    _, offsets, data = text.buffers()
    stops = np.frombuffer(offsets, np.int32)[np.concatenate(([0], b_at[final[b_ends]] + 1))]
    digests, view = [""] * docs, memoryview(data)
    for d, start, stop in zip(doc[last].tolist(), stops[:-1].tolist(), stops[1:].tolist()):
        digests[d] = hashlib.sha256(view[start:stop]).hexdigest()
    return digests


def _lists(owner: np.ndarray, values: pa.Array, docs: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(docs + 1)).astype(np.int32)), values)


def _slice_rows(a: Side, b: Side, ids: pa.Array, texts: pa.Array, number: int) -> pa.RecordBatch:
    docs = len(texts)
    links, left, right = aligned(a, b, texts)
    doc = links["doc"].to_numpy()
    pairs = pa.table({"doc": doc, "pair": links["a"].to_numpy().astype(np.int64) * SPAN + links["b"].to_numpy()})
    held = pairs.group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")])
    known = held.group_by("pair", use_threads=False).aggregate([([], "count_all")])
    held = held.append_column("place", pc.index_in(held["pair"], known["pair"].combine_chunks())).sort_by([("doc", "ascending"), ("place", "ascending")])
    owner = held["doc"].to_numpy()
    first = pa.array(np.concatenate(([0], np.full(docs, len(known)))).astype(np.int32))  # the first row holds the slice's pairs
    groups = (links["a_ends"].to_numpy() & links["b_ends"].to_numpy())
    return pa.RecordBatch.from_pydict({
        "doc_id": ids, "slice": pa.array(np.full(docs, number)),
        "n_a": pc.list_value_length(left).cast(pa.int64()), "n_b": pc.list_value_length(right).cast(pa.int64()),
        "n_groups": pa.array(np.bincount(doc[groups], minlength=docs)), "n_links": pa.array(np.bincount(doc, minlength=docs)),
        "groups_sha256": pa.array(group_digests(links, docs), pa.string()),
        "places": _lists(owner, held["place"].combine_chunks().cast(pa.int32()), docs),
        "times": _lists(owner, held["count_all"].combine_chunks().cast(pa.int32()), docs),
        "pairs": pa.ListArray.from_arrays(first, known["pair"].combine_chunks()),
        "holders": pa.ListArray.from_arrays(first, known["count_all"].combine_chunks()),
    })


def aligned_documents(docs: DataFrame, vocabulary: str, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row, with its alignment and its pairs of linked ids.

    ``places`` and ``times`` name the document's pairs by their place in
    ``pairs`` and say how often each is linked. ``pairs`` and ``holders`` (how
    many of the slice's documents hold the pair) stand in the first row of each slice.
    """
    with open(vocabulary, "rb") as file:
        definition = file.read()
    with open(model, "rb") as file:
        pieces = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            done = 0
            for texts in slices(batch.column("text"), ALIGNED_BYTES):
                yield _slice_rows(byte_side(definition), piece_side(pieces), batch.column("doc_id").slice(done, len(texts)), texts, number)
                done += len(texts)
                number += 1

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"doc_id {id_type}, slice bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
                             "places array<int>, times array<int>, pairs array<bigint>, holders array<bigint>"))


def pair_counts(parts: DataFrame) -> DataFrame:
    """pair, the number of documents that hold it linked, and whether no other pair of its first id has more."""
    counts = (parts.select(F.explode(F.arrays_zip("pairs", "holders")).alias("p"))
              .groupBy("p.pairs").agg(F.sum("p.holders").alias("n_docs")).withColumnRenamed("pairs", "pair"))
    counts = stored(counts)
    most = counts.groupBy(F.shiftright("pair", SPAN.bit_length() - 1).alias("a")).agg(F.max("n_docs").alias("most"))
    return (counts.withColumn("a", F.shiftright("pair", SPAN.bit_length() - 1)).join(most, "a")
            .select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("is_best")))


def _weighed(key: tuple, parts: pa.Table, known: pa.Table) -> pa.Table:
    """Sums over the links of each document of a slice."""
    known = known.sort_by("place")
    docs = len(parts)
    places, times = (pc.list_flatten(parts[c]).to_numpy() for c in ("places", "times"))
    doc = pc.list_parent_indices(parts["places"]).to_numpy()
    n_docs, best = known["n_docs"].to_numpy(), known["is_best"].to_numpy()
    sums = np.zeros(docs + 1, np.int64)
    best_links = np.zeros(docs + 1, np.int64)
    np.add.at(sums, doc, n_docs[places] * times)
    np.add.at(best_links, doc, best[places] * times.astype(np.int64))
    return (parts.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
            .append_column("n_best", pa.array(best_links[:docs])).append_column("count_sum", pa.array(sums[:docs]))
            .append_column("groups_sha256", parts["groups_sha256"]))


def token_alignment(docs: DataFrame, vocabulary: str, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: how the tokens of two tokenizers align in it.

    ``vocabulary`` is the path of byte_bpe_50k.json, ``model`` that of
    piece_bpe_32k.model. doc_id, n_a and n_b (tokens), n_groups, n_links,
    n_best (links whose pair of ids is held by as many documents as any pair of
    the first id), count_sum (documents that hold the pair, over all links) and
    groups_sha256. Null and empty texts, and those with a character that a
    tokenizer alters, have no tokens and an empty groups_sha256. Repeated rows
    count as documents of their own. An empty table gives an empty result. Other
    columns are not read.
    """
    parts = stored(aligned_documents(docs, vocabulary, model, id_col, text_col))
    pairs = parts.select(F.col("slice").alias("of"), F.posexplode("pairs").alias("place", "pair"))
    known = pairs.join(pair_counts(parts), "pair").select("of", "place", "n_docs", "is_best")
    id_type = docs.schema[id_col].dataType.simpleString()
    return (parts.drop("pairs", "holders").groupBy("slice").cogroup(known.groupBy("of"))
            .applyInArrow(_weighed, f"doc_id {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
                                    "count_sum bigint, groups_sha256 string"))
