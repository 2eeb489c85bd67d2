"""Exact duplicate texts by composable polynomial fingerprints and a chunkwise comparison.

A text's bytes are the digits of a number in base B, taken modulo a prime. The
fingerprint of two joined parts follows from theirs: ``H(ab) = H(a) * B^len(b)
+ H(b)``. So a huge text is hashed in chunks, side by side, and the chunk
hashes are shifted by length and added. Four bases give 124 bits, and the
byte length belongs to the key.

Only texts whose fingerprint occurs again are then compared, chunk by chunk:
equal chunks collapse in a partial aggregate before anything is shuffled, so a
text with very many copies costs a few rows per task. Should unequal texts
share a fingerprint, that group is divided by the SHA-256 of the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillroll.llm.scratch import stored
from tillroll.llm.words import slices

PRIME = (1 << 31) - 1
BASES = (1_000_003, 998_244_353, 715_827_883, 1_640_531_527)
#: Bytes hashed at once. 255 * PRIME * CHUNK stays below 2^53, so float products are exact.
CHUNK = 512
#: Bytes of a text compared at once.
COMPARED = 64 * 1024
KEY = ["n_bytes", "print_a", "print_b"]


def _powers(base: int, count: int, prime: int = PRIME) -> np.ndarray:
    """base^0, base^1, ... modulo ``prime``."""
    out = np.ones(1, np.uint64)
    while len(out) < count:
        out = np.concatenate((out, out * np.uint64(pow(base, len(out), prime)) % np.uint64(prime)))
    return out[:count]


def combine(left: int, right: int, right_bytes: int, base: int, prime: int = PRIME) -> int:
    """Fingerprint of two joined parts from the fingerprints of each."""
    return (left * pow(base, right_bytes, prime) + right) % prime


def fingerprints(texts: pa.Array, bases: tuple[int, ...] = BASES, prime: int = PRIME) -> np.ndarray:
    """One row per text, one residue per base."""
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    chunks = -(-lengths // CHUNK)
    ends = np.cumsum(chunks) * CHUNK
    # Zero digits in front don't change a number, so each text is filled up at its start.
    digits = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for start, stop, end in zip(offsets[:-1], offsets[1:], ends):
        digits[end - (stop - start):end] = data[start:stop]
    digits = digits.reshape(-1, CHUNK)
    out = np.zeros((len(texts), len(bases)), np.uint64)
    if not len(digits):
        return out
    weights = np.stack([_powers(b, CHUNK, prime)[::-1] for b in bases], axis=1).astype(np.float64)
    hashed = np.concatenate([digits[i:i + 2048].astype(np.float64) @ weights
                             for i in range(0, len(digits), 2048)]).astype(np.uint64) % np.uint64(prime)
    full = np.flatnonzero(chunks)
    first = (np.cumsum(chunks) - chunks)[full]
    after = np.repeat(np.cumsum(chunks)[full], chunks[full]) - 1 - np.arange(len(digits))
    for k, base in enumerate(bases):
        shift = _powers(pow(base, CHUNK, prime), int(chunks.max()), prime)
        out[full, k] = np.add.reduceat(hashed[:, k] * shift[after] % np.uint64(prime), first) % np.uint64(prime)
    return out


def _packed(residues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shift = np.uint64(31)
    return ((residues[:, 0] << shift | residues[:, 1]).view(np.int64),
            (residues[:, 2] << shift | residues[:, 3]).view(np.int64))


def fingerprint_column(text: F.Column, prime: int = PRIME, slots: np.ndarray | None = None) -> F.Column:
    """Struct of n_bytes, print_a, print_b and may_repeat; a null text counts as empty.

    ``may_repeat`` is the bit of the fingerprint in the bit map ``slots``, true without one.
    """
    @arrow_udf("struct<n_bytes: bigint, print_a: bigint, print_b: bigint, may_repeat: boolean>")
    def fingerprint(texts: pa.Array) -> pa.Array:
        parts = []
        for part in slices(texts):
            a, b = _packed(fingerprints(part, prime=prime))
            sizes = pc.cast(pc.binary_length(part), pa.int64())
            at = a & (64 * len(slots) - 1) if slots is not None else a
            again = (slots[at >> 6] >> (at & 63)) & 1 == 1 if slots is not None else np.ones(len(a), bool)
            parts.append(pa.StructArray.from_arrays([sizes, pa.array(a), pa.array(b), pa.array(again)], [*KEY, "may_repeat"]))
        return pa.concat_arrays(parts)
    return fingerprint(text)


def _slot(print_a: F.Column, bits: int) -> F.Column:
    return print_a.bitwiseAND(F.lit((1 << bits) - 1))


def _repeated_slots(repeated: DataFrame, bits: int) -> np.ndarray:
    """Bit map with a set bit wherever a repeated fingerprint may be; its size is fixed by ``bits``."""
    rows = (repeated.select(_slot(F.col("print_a"), bits).alias("slot"))
            .groupBy(F.shiftright("slot", 6).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63L as int)))").alias("bits")).toArrow())
    out = np.zeros(1 << (bits - 6), np.int64)
    out[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return out


def duplicate_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    filter_bits: int = 24, prime: int = PRIME) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256 and the fingerprint.

    Texts are equal when their bytes are; null counts as empty. Of equal texts
    the row with the largest id stays, null ids being the smallest; of rows
    that also share that id, one stays. An empty table gives an empty result.
    Other columns are not read.

    ``filter_bits`` sets the size of the bit map (2^bits bits, held by every
    task) that keeps most unrepeated texts out of the comparison. A full map
    only lets more texts through.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    prints = stored(rows.select("doc_id", fingerprint_column(F.col("text"), prime).alias("p"),
                                F.sha2("text", 256).alias("text_sha256"))
                    .select("doc_id", *(f"p.{k}" for k in KEY), "text_sha256", F.monotonically_increasing_id().alias("row_no")))
    repeated = prints.groupBy(*KEY).agg(F.count("*").alias("n")).filter("n > 1")
    slots = _repeated_slots(repeated, filter_bits)

    again = (rows.select("text", fingerprint_column(F.col("text"), prime, slots).alias("p")).filter("p.may_repeat")
             .select("p.*", F.col("text").cast("binary").alias("data")))
    chunks = again.select(*KEY, F.posexplode(F.expr(
        f"transform(sequence(0L, n_bytes div {COMPARED}), k -> substring(data, cast(k * {COMPARED} + 1 as int), {COMPARED}))"
    )).alias("chunk_no", "chunk"))
    contents = chunks.groupBy(*KEY, "chunk_no", "chunk").agg(F.count("*").alias("n"))
    unequal = stored(contents.groupBy(*KEY, "chunk_no").agg(F.count("*").alias("n")).filter("n > 1")
                     .select(*KEY, F.lit(True).alias("unequal")).distinct())

    keyed = prints.withColumn("variant", F.lit(""))
    if not unequal.isEmpty():  # a join would bring all copies of a text into one partition before they are counted
        keyed = (prints.join(unequal, KEY, "left")
                 .withColumn("variant", F.when(F.col("unequal"), F.col("text_sha256")).otherwise(F.lit(""))).drop("unequal"))
    group = [*KEY, "variant"]
    groups = (keyed.groupBy(*group)
              .agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "row_no")).alias("stays"))
              .filter("group_size > 1"))
    return keyed.join(groups, group, "left").select(
        "doc_id",
        F.when(F.col("stays").isNull(), F.col("doc_id")).otherwise(F.col("stays.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("stays.row_no") == F.col("row_no"), F.lit(True)).alias("kept"),
        "text_sha256", *KEY)


def without_rows(rows: DataFrame, gone: DataFrame, key: list[str], filter_bits: int = 24) -> DataFrame:
    """``rows`` whose ``key`` (null being a value) isn't in ``gone``.

    A bit map of fixed size tells most rows that stay; only the others are
    joined, so texts that stay aren't shuffled.
    """
    slots = _repeated_slots(gone.select(F.xxhash64(*key).alias("print_a")), filter_bits)

    @arrow_udf("boolean")
    def may_go(hashes: pa.Array) -> pa.Array:
        at = hashes.to_numpy(zero_copy_only=False) & ((1 << filter_bits) - 1)
        return pa.array((slots[at >> 6] >> (at & 63)) & 1 == 1)
    marked = rows.withColumn("_may_go", may_go(F.xxhash64(*key)))
    looked_up = gone.select(*(F.col(c).alias(f"_{c}") for c in key))
    stays = marked.filter("_may_go").join(looked_up, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key], "left_anti")
    return marked.filter("not _may_go").union(stays).drop("_may_go")


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each different text, all columns as they were.

    Null counts as empty. Of equal texts the row with the largest id stays (null
    ids are the smallest), and any one of those that share it. An empty table
    gives an empty result.
    """
    key = ["doc_id", "sha"]
    copies = stored(duplicate_texts(docs, id_col, text_col).filter("group_size > 1")
                    .groupBy("doc_id", F.col("text_sha256").alias("sha")).agg(F.max("kept").alias("stays"), F.count("*").alias("n")))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"), F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("sha"))
    kept = without_rows(rows, copies.filter("not stays or n > 1"), key)
    repeated = copies.filter("stays and n > 1").select(*(F.col(c).alias(f"_{c}") for c in key))
    if not repeated.isEmpty():  # rows that share id and text: one of them stays
        kept = kept.union(rows.join(repeated, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key], "left_semi").dropDuplicates(key))
    return kept.select("row.*")
