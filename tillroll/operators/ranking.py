"""Global ranks computed without gathering all rows into one task.

A window with no partition key moves every row to a single task.  Instead the
rows are range-partitioned by the ordering, each partition computes running
sums locally, and the totals of earlier partitions (one row per partition,
so a bounded broadcast) are added as offsets.  Ties must be broken by a key,
so a hot value is spread over range partitions like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def cumulative_before(df: DataFrame, order: Sequence[Column], weight: str | None = None,
                      name: str = "before") -> DataFrame:
    """Add ``name`` = sum of ``weight`` (1 per row if None) over rows strictly earlier in ``order``.

    ``order`` must be a total order over the rows (ties broken by a key), so
    that "earlier" is well defined.
    """
    if weight is None:
        df = df.withColumn("_w", F.lit(1).cast("long"))
        weight = "_w"
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id()))
    schema = StructType(ranged.schema.fields + [StructField("_local", LongType())])
    wcol = weight

    def running(batches):
        total = 0
        for pdf in batches:
            w = pdf[wcol].fillna(0).to_numpy(dtype="int64")
            cs = w.cumsum()
            pdf["_local"] = total + cs - w
            total += int(w.sum())
            yield pdf

    # The range bounds come from a sample whose rows depend on shuffle fetch
    # order, so the partitioned rows are materialized once (a reliable
    # checkpoint in the shared checkpoint folder) and both the running sums
    # and the per-partition totals are read from that one copy.
    local = ranged.mapInPandas(running, schema).checkpoint(eager=True)
    totals = local.groupBy("_pid").agg(F.sum(weight).alias("_t"))
    # One row per partition: a window over it is tiny and bounded.
    offsets = totals.select(
        "_pid",
        F.coalesce(F.sum("_t").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).cast("long").alias("_offset"))
    out = (local.join(F.broadcast(offsets), "_pid")
           .withColumn(name, (F.col("_local") + F.col("_offset")).cast("long"))
           .drop("_pid", "_local", "_offset"))
    if weight == "_w":
        out = out.drop("_w")
    return out


def strictly_before_count(df: DataFrame, value: str, ascending: bool, name: str) -> DataFrame:
    """Add ``name`` = number of rows whose ``value`` comes strictly before this row's value.

    Equal values get equal counts.  Rows are first reduced to one row per
    distinct value with its multiplicity, then ranked.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col(value).asc_nulls_first() if ascending else F.col(value).desc_nulls_last()]
    ranked = cumulative_before(counts, order, "_n", name).drop("_n")
    # NULL is a value too: a null-safe join keeps its rows.
    ranked = ranked.withColumnRenamed(value, "_value")
    return df.join(ranked, df[value].eqNullSafe(ranked["_value"]), "inner").drop("_value")


def with_position(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position in a total ``order``."""
    return (cumulative_before(df, order, None, "_before")
            .withColumn(name, F.col("_before") + 1).drop("_before"))
