"""A Merkle manifest of a table: one root digest for all rows, and a proof for each.

Every row is a leaf, and the leaves of one group (such as a language) are numbered
in a fixed order. On each level a node finds its siblings by computed numbers: each
of the nodes 1, 2, ... of a run is shifted to the number of node 0 and joined to it,
so a run's digests meet in the row of its first node, which emits the parent. The
group roots, in order, are the leaves of one more tree.

The proof of a row names, level by level, the run that its node lies in and its
place there. Folding a row's digest through its proof gives the root only if the
row is unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.scratch import stored

#: Characters of a digest.
DIGEST = 64
PROOF = "array<struct<slot: int, run: string>>"


def record_digest(*fields: Column | str) -> Column:
    """SHA-256 of a row's fields, each as its UTF-8 byte count, a colon and its text, or ``-`` for null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def siblings_digest(proof: Column | str) -> Column:
    """SHA-256 of all digests that a row's proof adds to its own, from the leaves up."""
    others = F.transform(proof, lambda step: F.overlay(step.run, F.lit(""), step.slot * DIGEST + 1, F.lit(DIGEST)))
    return F.sha2(F.array_join(others, ""), 256)


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda digest, step: F.sha2(F.overlay(step.run, digest, step.slot * DIGEST + 1, F.lit(DIGEST)), 256))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their gapless ``number`` within ``tree`` and the tree's number of rows, ``nodes``.

    Rows are sorted over all tasks; where a tree's rows begin in each task follows
    from the counts of the earlier tasks. No task holds a whole tree.
    """
    at = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                .withColumn("_at", F.monotonically_increasing_id()).withColumn("_task", F.shiftright("_at", 33)))
    tasks = at.groupBy("tree", "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("_n").over(tree.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    tasks = tasks.select("tree", "_task", (F.coalesce(earlier, F.lit(0)) - F.col("_first")).alias("_shift"),
                         F.sum("_n").over(tree).alias("nodes"))
    return at.join(tasks, ["tree", "_task"]).withColumn("number", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift")


def _runs(nodes: DataFrame, arity: int) -> DataFrame:
    """tree, the parent's number and level size, and the joined digests of each run of ``arity`` siblings."""
    slot = F.col("number") % arity
    runs = nodes.filter(slot == 0).select("tree", "number", "nodes", F.col("digest").alias("_0"))
    for k in range(1, arity):
        first = F.col("number").bitwiseXOR(F.lit(1)) if arity == 2 else F.col("number") - k
        runs = runs.join(nodes.filter(slot == k).select("tree", first.alias("number"), F.col("digest").alias(f"_{k}")),
                         ["tree", "number"], "left")
    return runs.select("tree", F.floor(F.col("number") / arity).alias("number"), F.ceil(F.col("nodes") / arity).alias("nodes"),
                       F.concat_ws("", *(f"_{k}" for k in range(arity))).alias("run"))


def _levels(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """The runs of every level, from the leaves up, until each tree has one node."""
    levels, nodes = [], leaves
    while (nodes.agg(F.max("nodes")).first()[0] or 0) > 1:
        levels.append(stored(_runs(nodes.filter("nodes > 1"), arity)))
        nodes = levels[-1].select("tree", "number", "nodes", F.sha2("run", 256).alias("digest"))
    return levels


def _roots(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """tree, its root's digest, and the level of that root."""
    found = [leaves.filter("nodes = 1").select("tree", "digest", F.lit(0).alias("level"))]
    found += [runs.filter("nodes = 1").select("tree", F.sha2("run", 256).alias("digest"), F.lit(k).alias("level"))
              for k, runs in enumerate(levels, 1)]
    return reduce(DataFrame.union, found)


def _with_proofs(leaves: DataFrame, levels: list[DataFrame], above: DataFrame, arity: int) -> DataFrame:
    """``leaves`` with a proof that goes on as ``above`` (tree, level, subroot, proof) says for their tree's root."""
    def step(nodes: DataFrame, parents: DataFrame) -> DataFrame:
        slot = (F.col("number") % arity).cast("int").alias("slot")
        longer = F.concat(F.array(F.struct(slot, F.col("_run").alias("run"))), "proof")
        return (nodes.withColumn("_parent", F.floor(F.col("number") / arity))
                .join(parents, ["tree", "_parent"])
                .withColumn("proof", F.when(F.col("_run").isNull(), F.col("proof")).otherwise(longer))
                .drop("_parent", "_run"))

    def ends(level: int) -> DataFrame:
        """Trees whose root lies on this level: no run follows."""
        return above.filter(F.col("level") == level).select(
            "tree", F.lit(0).cast("long").alias("_parent"), F.lit(None).cast("string").alias("_run"), "subroot", "proof")

    parents = ends(len(levels))
    for k in range(len(levels) - 1, -1, -1):
        runs = step(levels[k].drop("nodes"), parents)
        parents = ends(k).union(runs.select("tree", F.col("number").alias("_parent"), F.col("run").alias("_run"), "subroot", "proof"))
    return step(leaves, parents)


def merkle_manifest(leaves: DataFrame, tree_col: str, order_col: str, leaf_col: str = "leaf", arity: int = 8) -> DataFrame:
    """``leaves`` with subroot (of its group), root (of all) and proof.

    Rows with one value of ``tree_col`` form a group, null being a group of its
    own, before all others; groups follow in the order of their UTF-8 bytes. In a
    group, rows ascend by ``order_col`` (null first), equal ones by digest. While a
    level has several nodes, every ``arity`` consecutive ones have the SHA-256 of
    their joined digests as parent. Repeated rows are leaves of their own. An
    empty table gives an empty result.
    """
    names = [f"_in{k}" for k in range(len(leaves.columns))]
    own = dict(zip(leaves.columns, names))
    rows = leaves.toDF(*names)
    rows = rows.withColumns({"tree": F.coalesce(F.concat(F.lit("="), F.col(own[tree_col]).cast("string")), F.lit("-")),
                             "digest": F.col(own[leaf_col])})
    rows = _numbered(rows, [own[order_col], "digest"])
    levels = _levels(rows, arity)
    groups = _roots(rows, levels).select(F.lit("").alias("tree"), F.col("tree").alias("_group"), "digest", F.col("level").alias("_level"))
    groups = _numbered(groups, ["_group"])
    top = _levels(groups, arity)
    root = _roots(groups, top).first()
    whole = _roots(groups, top).select("tree", "level", F.col("digest").alias("subroot"), F.array().cast(PROOF).alias("proof"))
    above = stored(_with_proofs(groups, top, whole, arity).select(
        F.col("_group").alias("tree"), F.col("_level").alias("level"), F.col("digest").alias("subroot"), "proof"))
    return (_with_proofs(rows, levels, above, arity)
            .select(*(F.col(n).alias(c) for c, n in own.items()), "subroot",
                    F.lit(root.digest if root else None).cast("string").alias("root"), "proof"))
