"""A reproducible shuffle into shards whose result can be computed for any row.

All rows get gapless global numbers in the order of their ids. A Feistel
network permutes the numbers below the next power of four; numbers that leave
the table are sent through again until they return (cycle walking). The
permuted number p then names shard ``p % shards`` and slot ``p // shards``, so
shard sizes differ by one row at most, and ``row_at`` finds the row that lies
in a given slot without reading the shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillroll.llm.scratch import stored
from tillroll.llm.words import mixed

ROUNDS = 6


def _half_bits(rows: int) -> int:
    return max(1, (max(rows - 1, 1).bit_length() + 1) // 2)


def _network(x: np.ndarray, half: int, seed: int, rounds: range) -> np.ndarray:
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mixed(np.arange(ROUNDS, dtype=np.uint64) + np.uint64(seed) * np.uint64(ROUNDS))
    for k in rounds:
        left, right = x >> shift, x & mask
        if rounds.step > 0:
            left, right = right, left ^ (mixed(right + keys[k]) & mask)
        else:
            left, right = right ^ (mixed(left + keys[k]) & mask), left
        x = left << shift | right
    return x


def permuted(numbers: np.ndarray, rows: int, seed: int = 0, inverse: bool = False) -> np.ndarray:
    """The place of each row number in the shuffled order of ``rows`` rows, or back with ``inverse``."""
    half = _half_bits(rows)
    rounds = range(ROUNDS - 1, -1, -1) if inverse else range(ROUNDS)
    out = _network(np.asarray(numbers).astype(np.uint64), half, seed, rounds)
    while (outside := out >= rows).any():
        out[outside] = _network(out[outside], half, seed, rounds)
    return out.astype(np.int64)


def row_at(shard: int, slot: int, shards: int, rows: int, seed: int = 0) -> int:
    """Number of the row that lies in ``slot`` of ``shard``."""
    return int(permuted(np.array([slot * shards + shard]), rows, seed, inverse=True)[0])


def shuffled_shards(docs: DataFrame, shards: int = 40, seed: int = 0, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, size, text_crc32, row_number, shard, slot.

    ``size`` is the text's UTF-8 bytes plus 16; a null text has none. Rows are
    numbered by id (null first), then by size and checksum; rows equal in all
    three are interchangeable. An empty table gives an empty result. Other
    columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    order = ["doc_id", "size", "text_crc32"]
    rows = (docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"))
            .repartitionByRange(*order).sortWithinPartitions(*order))
    # The upper bits of the increasing id name the partition, the lower 33 the place in it.
    placed = stored(rows.withColumn("_at", F.monotonically_increasing_id()))
    totals = dict(placed.groupBy(F.shiftright("_at", 33)).count().collect())  # one row per partition
    count, before = 0, {}
    for part in sorted(totals):
        before[part] = count
        count += totals[part]
    starts = np.zeros(max(before, default=0) + 1, np.int64)
    starts[list(before)] = list(before.values())

    @arrow_udf("struct<row_number: bigint, place: bigint>")
    def place(at: pa.Array) -> pa.Array:
        at = at.to_numpy(zero_copy_only=False)
        number = starts[at >> 33] + (at & ((1 << 33) - 1))
        return pa.StructArray.from_arrays([pa.array(number), pa.array(permuted(number, count, seed))], ["row_number", "place"])

    return (placed.withColumn("p", place("_at"))
            .select(*order, "p.row_number", (F.col("p.place") % shards).cast("int").alias("shard"),
                    F.floor(F.col("p.place") / shards).alias("slot")))
