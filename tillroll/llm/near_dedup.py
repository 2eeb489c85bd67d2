"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. Each text becomes its set of five-word shingles, a digest of that set, 100
   or more minima, a band key of every five minima, and two low bits of the first
   100 minima packed into four words. Texts with equal sets are one class from here on.
2. Classes that share a band key are a bucket. There are so many bands that they
   miss a pair at the threshold with a probability of at most 1e-5, and less
   above: 20 for 0.85, 29 for 0.8. Buckets with the same members in several bands
   count once.
3. A bucket is divided into blocks, and each pair of blocks is one unit of
   work of bounded size. There, bit counts of the packed signatures estimate
   the similarity, corrected for chance agreement; pairs near or above the
   threshold and not yet connected are compared on their full sets. A unit
   returns a spanning forest of its links, never all its pairs.
4. Connected components join the forests.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillroll.llm.components import components, joined_spread
from tillroll.llm.exact_dedup import without_rows
from tillroll.llm.scratch import stored
from tillroll.llm.words import mixed, shingle_sets, slices

#: Least number of bands, and the minima in each.
BANDS, ROWS = 20, 5
#: Most probable miss of a pair at the threshold.
MISSED = 1e-5
#: Minima whose low bits are kept.
MINIMA = BANDS * ROWS
#: Low bits kept of each minimum, and the 64-bit words that hold them.
LOW_BITS, SIGNATURE_WORDS = 2, 4
LANES = SIGNATURE_WORDS * 64 // LOW_BITS
#: Estimates have a standard deviation of 0.04 near the threshold; pairs this far below it are not compared.
MARGIN = 0.25
BLOCK = 256
SKETCH = "struct<n_shingles: bigint, set_a: bigint, set_b: bigint, bands: array<bigint>, signature: binary>"


def _factors(count: int, seed: int) -> np.ndarray:
    return mixed(np.arange(seed, seed + count, dtype=np.uint64)) | np.uint64(1)


def band_count(percent: int) -> int:
    """Bands that miss a pair with a similarity of ``percent`` with probability MISSED at most."""
    shared = min(percent / 100, 0.85) ** ROWS
    return max(BANDS, math.ceil(math.log(MISSED) / math.log(1 - shared)))


def set_digest(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums over each set that tell sets apart."""
    a = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)
    b = np.array([mixed(s ^ np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64) for s in sets], np.uint64)
    return a.view(np.int64), b.view(np.int64)


def minima(sets: list[np.ndarray], count: int = MINIMA) -> np.ndarray:
    """``count`` 32-bit minima for each set; the sets must not be empty."""
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    out = np.empty((count, len(sets)), np.uint32)
    turned = np.empty_like(flat)
    for k, factor in enumerate((_factors(count, 1000) >> np.uint64(20)).astype(np.uint32) | np.uint32(1)):
        np.multiply(flat, factor, out=turned)
        out[k] = np.minimum.reduceat(turned, starts)
    return out.T


def band_keys(low: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of ROWS minima."""
    rows = low.reshape(len(low), -1, ROWS).astype(np.uint64)
    keys = (rows * _factors(ROWS, 2000)).sum(axis=2, dtype=np.uint64) + _factors(rows.shape[1], 3000)
    return mixed(keys).view(np.int64)


def packed(low: np.ndarray) -> np.ndarray:
    """The low bits of the first MINIMA minima, packed into SIGNATURE_WORDS words; unused lanes are zero."""
    lanes = np.zeros((len(low), LANES), np.uint64)
    lanes[:, :MINIMA] = low[:, :MINIMA] & np.uint32((1 << LOW_BITS) - 1)
    lanes = lanes.reshape(len(low), SIGNATURE_WORDS, -1)
    return np.bitwise_or.reduce(lanes << (np.arange(lanes.shape[2], dtype=np.uint64) * np.uint64(LOW_BITS)), axis=2)


def estimated(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Similarity of all pairs of packed signatures: the share of equal lanes less chance agreement."""
    differ = left[:, None, :] ^ right[None, :, :]
    differ = (differ | differ >> np.uint64(1)) & np.uint64(0x5555555555555555)
    unequal = np.bitwise_count(differ).sum(axis=2, dtype=np.int32)
    chance = 1 / (1 << LOW_BITS)
    return (1 - unequal / MINIMA - chance) / (1 - chance)


def sketcher(bands: int) -> Callable[[pa.Array], pa.Array]:
    def sketch(texts: pa.Array) -> pa.Array:
        parts = []
        for part in slices(texts):
            sets = shingle_sets(part)
            sizes = np.array([len(s) for s in sets], np.int64)
            a, b = set_digest(sets)
            full = np.flatnonzero(sizes)
            keys = np.zeros((len(full), bands), np.int64)
            signatures = np.full(len(sets), b"", object)
            if len(full):
                low = minima([sets[i] for i in full], bands * ROWS)
                keys = band_keys(low)
                signatures[full] = [x.tobytes() for x in packed(low)]
            offsets = np.concatenate(([0], np.cumsum(np.where(sizes > 0, bands, 0)))).astype(np.int32)
            parts.append(pa.StructArray.from_arrays(
                [pa.array(sizes), pa.array(a), pa.array(b), pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel())),
                 pa.array(signatures, pa.binary())], ["n_shingles", "set_a", "set_b", "bands", "signature"]))
        return pa.concat_arrays(parts)
    return sketch


def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle sets of ``text``, handed on in small batches, since a set takes more room than its text."""
    for batch in batches:
        done = 0
        for texts in slices(batch.column("text")):
            own = batch.slice(done, len(texts))
            yield pa.RecordBatch.from_arrays([own.column("node"), own.column("signature"), pa.array([s.tobytes() for s in shingle_sets(texts)], pa.binary())],
                                             ["node", "signature", "shingles"])
            done += len(texts)


def linked_in_block(nodes: np.ndarray, sides: np.ndarray, signatures: np.ndarray, sets: list[np.ndarray],
                    percent: int) -> list[tuple[int, int]]:
    """(node, smallest node connected to it here) for the members of one pair of blocks.

    ``sides`` tells the two blocks apart; members of one block alone are
    compared among themselves, those of two blocks only across.
    """
    left = np.flatnonzero(sides == sides.min())
    right = np.flatnonzero(sides == sides.max())
    sizes = np.array([len(s) for s in sets])
    likely = estimated(signatures[left], signatures[right])
    small, large = (f.outer(sizes[left], sizes[right]) for f in (np.minimum, np.maximum))
    maybe = (likely >= percent / 100 - MARGIN) & (100 * small >= percent * large)
    i, j = np.nonzero(maybe)
    order = np.argsort(-likely[i, j], kind="stable")
    i, j = left[i[order]], right[j[order]]
    parent = np.arange(len(nodes))
    if sides.min() == sides.max():
        i, j = i[i < j], j[i < j]
    while len(i):
        # Pairs that are connected by now need no comparison.
        apart = parent[i] != parent[j]
        i, j = i[apart], j[apart]
        for done, (x, y) in enumerate(zip(i, j), 1):
            if parent[x] == parent[y]:
                continue
            shared = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
            if 100 * shared >= percent * (sizes[x] + sizes[y] - shared):
                parent[parent == parent[y]] = parent[x]
                break
        else:
            break
        i, j = i[done:], j[done:]
    out = []
    for root in np.unique(parent):
        own = nodes[parent == root]
        if len(own) > 1:
            out += [(int(x), int(own.min())) for x in own if x != own.min()]
    return out


def _forests(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by unit; a unit may go on in the next batch."""
        held: list[pa.RecordBatch] = []

        def finished(rows: pa.Table) -> pa.RecordBatch | None:
            units = rows["unit"].to_numpy()
            nodes, sides = rows["node"].to_numpy(), rows["block"].to_numpy()
            cuts = np.flatnonzero(units[1:] != units[:-1]) + 1
            signatures = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint64).reshape(-1, SIGNATURE_WORDS)
            sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"].to_pylist()]
            links = []
            for start, stop in zip([0, *cuts], [*cuts, len(units)]):
                if stop - start > 1:
                    links += linked_in_block(nodes[start:stop], sides[start:stop], signatures[start:stop], sets[start:stop], percent)
            a, b = zip(*links) if links else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            units = batch.column("unit").to_numpy()
            last = int(np.searchsorted(units, units[-1]))
            if last:
                yield finished(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            elif held and held[-1].column("unit")[-1].as_py() != units[-1]:
                yield finished(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(last))
        if held:
            yield finished(pa.Table.from_batches(held))
    return run


def _grouped(docs: DataFrame, id_col: str, text_col: str, percent: int, block: int) -> DataFrame:
    """doc_id, text_hash and n_shingles of each row, and ``lead``: the first row of its component by id (null last), then text hash."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    key = ["n_shingles", "set_a", "set_b"]
    sketches = stored(rows.select("doc_id", F.xxhash64("text").alias("text_hash"), arrow_udf(sketcher(band_count(percent)), SKETCH)("text").alias("s"))
                      .select("doc_id", "text_hash", "s.*"))
    classes = stored(sketches.filter("n_shingles > 0").groupBy(*key)
                     .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first"), F.first("bands").alias("bands"),
                          F.first("signature").alias("signature"))
                     .withColumn("node", F.monotonically_increasing_id()))

    members = classes.select("node", F.explode("bands").alias("bucket"))
    buckets = (members.groupBy("bucket")
               .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("who"), F.min("node").alias("low"))
               .filter("n > 1").groupBy("n", "who", "low").agg(F.min("bucket").alias("bucket")))
    blocks = F.ceil(F.col("n") / block)
    placed = (members.join(buckets.select("bucket", blocks.alias("blocks")), "bucket")
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("node", "block", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("unit")))
    placed = stored(placed)

    # Candidates are found by id and text hash, so only their sets are made a second time.
    wanted = (placed.select("node").distinct().join(classes, "node")
              .select("node", "signature", F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash")))
    sets = (rows.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")))
            .select("node", "signature", "text").mapInArrow(full_sets, "node bigint, signature binary, shingles binary")
            .dropDuplicates(["node"]))
    links = (placed.join(sets, "node").repartition("unit").sortWithinPartitions("unit")
             .mapInArrow(_forests(percent), "a bigint, b bigint"))
    roots = components(links)

    labelled = (classes.select("node", "first", *key).join(roots, "node", "left")
                .withColumn("root", F.coalesce("root", "node")))
    leads = labelled.groupBy("root").agg(F.min("first").alias("lead"), F.count("*").alias("n"))
    found = joined_spread(labelled, leads, "root", classes.count()).select(*key, "lead")
    return sketches.select("doc_id", "text_hash", *key).join(found, key, "left").select("doc_id", "text_hash", "n_shingles", "lead")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85,
                    block: int = BLOCK) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id, kept, text_hash (of the text as it is).

    Documents are linked when ``100 * shared >= percent * union`` holds for
    their shingle sets; component_id is the smallest id reachable over links.
    A null, empty or blank text has no shingles, is linked with nothing and
    stays. Repeated rows belong together; a null id is never a component_id
    unless all ids of the component are null. An empty table gives an empty
    result. Other columns are not read.
    """
    component = F.coalesce("lead.doc_id", "doc_id")
    return (_grouped(docs, id_col, text_col, percent, block)
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept"), "text_hash"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns as they were.

    The row with the smallest id stays, and of several the one with the smallest
    text hash. Rows are told apart by id and text, so a row that goes takes no
    other with the same or a null id along. Repeated rows go or stay together.
    """
    gone = (_grouped(docs, id_col, text_col, percent, BLOCK)
            .filter("lead IS NOT NULL AND NOT (doc_id <=> lead.doc_id AND text_hash = lead.text_hash)")
            .select("doc_id", "text_hash").distinct())
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"))
    return without_rows(rows, stored(gone), ["doc_id", "text_hash"]).select("row.*")
