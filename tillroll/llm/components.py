"""Connected components of a link table by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.scratch import stored


#: Keys with more than one of so many parts of all rows are hot; there can't be more of them than this number.
HOT = 1000


def joined_spread(rows: DataFrame, values: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` with the other columns of ``values``, which has each key once and the number of its rows as ``n``.

    What belongs to a hot key is sent to its rows, wherever they are, so they
    never meet in one task. ``total`` is the number of rows.
    """
    hot = F.col("n") > total / HOT
    found = rows.join(F.broadcast(values.filter(hot).withColumn("_hot", F.lit(True)).drop("n")), key, "left")  # HOT rows at most
    others = [c for c in values.columns if c not in (key, "n")]
    rest = found.filter("_hot is null").drop("_hot", *others).join(values.filter(~hot).drop("n"), key)
    return found.filter("_hot").drop("_hot").unionByName(rest)


def _with_lowest(links: DataFrame, total: int) -> DataFrame:
    """``links`` (a, b) with ``low``, the smallest neighbour of a or a itself."""
    return joined_spread(links, links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"), F.count("*").alias("n")), "a", total)


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), root being the smallest node reachable.

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest; the rounds end when the links form stars, after a number
    that grows with the logarithm of the table. Only sums of each round reach
    the driver. Links from a node to itself and repeated links are allowed.
    """
    now = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .filter("a != b").distinct())
    before, total = None, now.count()
    while True:
        both = now.union(now.select("b", "a"))
        large = _with_lowest(both, 2 * total).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.filter("a != b").distinct()
        small = _with_lowest(large, total)
        small = (small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(small.select("a", F.col("low").alias("b"))).filter("a != b").distinct())
        now = stored(small)
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1000003)).first()
        if state == before:
            break
        before, total = state, state[0]
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
