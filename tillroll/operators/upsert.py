"""Keyed upsert of a batch into a current-state table.

New keys are inserted, matched keys are replaced whole, other rows are kept,
and nothing is deleted.  Expressed as an anti join plus a union, which Spark
plans as one shuffle on the key (or a broadcast of the batch keys when they
are measured small).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions.dates import moment


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``target`` whose key is not in ``batch``, plus all of ``batch``.

    The result keeps the target's column order (a join by names would move
    the keys to the front).
    """
    columns = target.columns
    kept = target.join(batch.select(*keys), list(keys), "left_anti")
    return kept.select(*columns).unionByName(batch.select(*columns))


def last_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """The row with the greatest ``order`` for each key, without that column.

    Rows are dealt out by key first: nearly all keys differ, so sorting them beforehand in each reading task saves nothing.
    Texts are kept apart from other values. A reader that needs no texts then moves none, and groups rows without sorting.
    """
    values = [f for f in rows.schema if f.name not in (*keys, order)]
    texts = [f.name for f in values if isinstance(f.dataType, StringType)]
    last = [F.max_by(f.name, order).alias(f.name) for f in values if f.name not in texts]
    if texts:
        last.append(F.max_by(F.struct(*texts), order).alias("_texts"))
    return (rows.repartition(*keys).groupBy(*keys).agg(*last)
            .select(*(F.col(f"_texts.{c}").alias(c) if c in texts else c for c in rows.columns if c != order)))


def upsert_stamped(target: DataFrame, batch: DataFrame, keys: Sequence[str], run_ts) -> DataFrame:
    """Upsert with ``_ingested_at`` set to the load time on every batch row."""
    stamped = batch.withColumn("_ingested_at", moment(run_ts).cast("timestamp"))
    return upsert(target, stamped, keys)
