"""Exact co-occurrence counts of item pairs across groups, safe against huge groups.

A plain self-join on the group key lists every pair inside each group in one
task, so a single group holding a large share of all rows blows up
quadratically.  Here groups are split by size:

* small groups (at most ``big_group`` items) are paired by a self-join, at
  most ``big_group**2 / 2`` pairs per group;
* for every pair seen in at least one small group, the number of big groups
  holding both items is added by keyed joins, without pairing inside big
  groups;
* a pair seen in no small group can only reach ``min_groups`` if both items sit
  in at least ``min_groups`` big groups, so only such items are paired inside
  big groups, and that pairing is cut into blocks of about ``big_group`` items
  so that no task holds a whole group.

The counts are exact: every pair is counted in exactly one of the two parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _count_by_item(members: DataFrame, item: str, name: str) -> DataFrame:
    return members.groupBy(item).agg(F.count(F.lit(1)).alias(name))


def _pairs_in_small(small: DataFrame, group: str, item: str) -> DataFrame:
    a = small.select(group, F.col(item).alias("item_a"))
    b = small.select(group, F.col(item).alias("item_b"))
    return (a.join(b, group).where(F.col("item_a") < F.col("item_b"))
            .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("small_groups")))


def _big_groups_of_pairs(pairs: DataFrame, big: DataFrame, group: str, item: str) -> DataFrame:
    """For each pair, the number of big groups holding both items."""
    of_a = big.select(F.col(item).alias("item_a"), group)
    of_b = big.select(F.col(item).alias("item_b"), group)
    return (pairs.select("item_a", "item_b").join(of_a, "item_a")
            .join(of_b, ["item_b", group], "left_semi")
            .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("big_groups")))


def _pairs_in_big(big: DataFrame, group: str, item: str, block: int) -> DataFrame:
    """All pairs inside big groups, each group cut into item blocks paired block by block."""
    n_blocks = (big.groupBy(group).agg(F.count(F.lit(1)).alias("_k"))
                .select(group, F.greatest(F.lit(1), F.ceil(F.col("_k") / F.lit(block))).cast("int").alias("_nb")))
    blocked = big.join(n_blocks, group).select(
        group, item, "_nb", F.pmod(F.xxhash64(F.col(item)), F.col("_nb")).cast("int").alias("_blk"))
    # Block x of a group meets block y (x <= y) under the key (group, x, y).
    a = blocked.select(group, F.col(item).alias("item_a"), F.col("_blk").alias("_x"),
                       F.explode(F.sequence(F.col("_blk"), F.col("_nb") - 1)).alias("_y"))
    b = blocked.select(group, F.col(item).alias("item_b"), F.col("_blk").alias("_y"),
                       F.explode(F.sequence(F.lit(0), F.col("_blk"))).alias("_x"))
    met = a.join(b, [group, "_x", "_y"]).where((F.col("_x") < F.col("_y")) | (F.col("item_a") < F.col("item_b")))
    return (met.select(F.least("item_a", "item_b").alias("item_a"), F.greatest("item_a", "item_b").alias("item_b"))
            .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("groups")))


def co_occurring_pairs(members: DataFrame, group: str, item: str, min_groups: int,
                       big_group: int = 1000) -> DataFrame:
    """Unordered item pairs (item_a < item_b) held together by at least ``min_groups`` groups.

    ``members`` holds (group, item) rows; repeats count once.  Returns
    item_a, item_b and groups, the exact number of distinct groups holding both.
    """
    lines = members.select(group, item).where(F.col(group).isNotNull() & F.col(item).isNotNull()).distinct()
    # A pair reaches min_groups only if each of its items does.
    frequent = _count_by_item(lines, item, "_n").where(F.col("_n") >= min_groups).select(item)
    # Every branch below reads these rows: one copy in the shared checkpoint
    # folder instead of recomputing the input for each.
    kept = lines.join(frequent, item, "left_semi").checkpoint(eager=True)
    big_ids = (kept.groupBy(group).agg(F.count(F.lit(1)).alias("_k"))
               .where(F.col("_k") > big_group).select(group))
    if big_ids.isEmpty():
        return (_pairs_in_small(kept, group, item).where(F.col("small_groups") >= min_groups)
                .select("item_a", "item_b", F.col("small_groups").cast("long").alias("groups")))
    small = kept.join(big_ids, group, "left_anti")
    big = kept.join(big_ids, group, "left_semi")

    seen_small = _pairs_in_small(small, group, item)
    with_big = (seen_small.join(_big_groups_of_pairs(seen_small, big, group, item), ["item_a", "item_b"], "left")
                .select("item_a", "item_b",
                        (F.col("small_groups") + F.coalesce(F.col("big_groups"), F.lit(0))).alias("groups")))

    in_enough_big = _count_by_item(big, item, "_n").where(F.col("_n") >= min_groups).select(item)
    big_only = (_pairs_in_big(big.join(in_enough_big, item, "left_semi"), group, item, big_group)
                .join(seen_small.select("item_a", "item_b"), ["item_a", "item_b"], "left_anti"))
    return (with_big.unionByName(big_only).where(F.col("groups") >= min_groups)
            .select("item_a", "item_b", F.col("groups").cast("long").alias("groups")))
