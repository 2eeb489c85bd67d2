"""Type-2 history maintenance, one run at a time.

A run compares the open version of each key with the current cleaned row:
an unchanged or absent key keeps its open version, a changed key gets its
open version closed at the run time and a new one opened, and a new key opens
its first version.  Closed versions are never touched.  The open versions and
the current rows meet in one full outer join on the key, and each joined row
emits its one or two output versions through ``inline``, so the step is a
single shuffle of the open versions and the current rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import moment


def _scd_id(key: Column, valid_from: Column) -> Column:
    """Lower-case hex MD5 of the key text, '|', and valid_from as yyyy-MM-dd HH:mm:ss."""
    return F.md5(F.concat(key.cast("string"), F.lit("|"), F.date_format(valid_from, "yyyy-MM-dd HH:mm:ss")))


def open_versions(current: DataFrame, key: str, tracked: Sequence[str], run_ts: dt.datetime) -> DataFrame:
    """The first run: one open version per key of ``current`` at ``run_ts``."""
    at = moment(run_ts)
    return current.select(key, *tracked, _scd_id(F.col(key), at).alias("scd_id"),
                          at.alias("updated_at"), at.alias("valid_from"),
                          F.lit(None).cast("timestamp_ntz").alias("valid_to"))


def scd2_step(history: DataFrame, current: DataFrame, key: str, tracked: Sequence[str],
              run_ts: dt.datetime) -> DataFrame:
    """The history after one run at ``run_ts`` over the current cleaned rows."""
    at = moment(run_ts)
    columns = [key, *tracked, "scd_id", "updated_at", "valid_from", "valid_to"]
    closed = history.where(F.col("valid_to").isNotNull()).select(*columns)
    opened = history.where(F.col("valid_to").isNull()).select(
        key, *(F.col(c).alias(f"o_{c}") for c in columns[1:]), F.lit(True).alias("_o"))
    cur = current.select(key, *(F.col(c).alias(f"c_{c}") for c in tracked), F.lit(True).alias("_c"))
    j = opened.join(cur, key, "full_outer")
    has_o = F.coalesce(F.col("_o"), F.lit(False))
    has_c = F.coalesce(F.col("_c"), F.lit(False))
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(f"o_{c}").eqNullSafe(F.col(f"c_{c}"))

    def version(prefix: str, valid_to: Column) -> Column:
        fields = [F.col(key).alias(key)] + [F.col(f"{prefix}{c}").alias(c) for c in tracked]
        if prefix == "o_":
            fields += [F.col("o_scd_id").alias("scd_id"), F.col("o_updated_at").alias("updated_at"),
                       F.col("o_valid_from").alias("valid_from")]
        else:
            fields += [_scd_id(F.col(key), at).alias("scd_id"), at.alias("updated_at"), at.alias("valid_from")]
        return F.struct(*fields, valid_to.cast("timestamp_ntz").alias("valid_to"))

    kept = version("o_", F.col("o_valid_to"))
    closing = version("o_", at)
    new = version("c_", F.lit(None))
    rows = (F.when(has_o & (~has_c | same), F.array(kept))
            .when(has_o & has_c, F.array(closing, new))
            .otherwise(F.array(new)))
    return closed.unionByName(j.select(F.inline(rows)))
