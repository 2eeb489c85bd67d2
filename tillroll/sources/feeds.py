"""Selecting the batch of a landing day from the landed feeds.

A day may be landed more than once; the latest landing replaces the earlier
ones completely.  The batch of a day is therefore its rows with the greatest
``landed_at``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def day_batch(feed: DataFrame, day: dt.date | str) -> DataFrame:
    """Rows of the latest landing of ``day``; the date filter reaches the scan."""
    of_day = feed.where(F.col("land_date") == F.lit(day).cast("date"))
    latest = of_day.agg(F.max("landed_at").alias("_latest"))
    # One value per day: the broadcast side has one row by construction.
    return (of_day.join(F.broadcast(latest), F.col("landed_at") == F.col("_latest"))
            .drop("_latest"))


def all_batches(feed: DataFrame) -> DataFrame:
    """Batches of every landing day at once, each day's latest landing only.

    A per-day maximum (one row per landing day) is joined back, so no day's
    rows are ever gathered into one task.
    """
    latest = feed.groupBy("land_date").agg(F.max("landed_at").alias("_latest"))
    return (feed.join(F.broadcast(latest), "land_date")
            .where(F.col("landed_at") == F.col("_latest"))
            .drop("_latest")
            .select("land_date", "landed_at", "body"))


def select_day_batch(feeds: dict[str, DataFrame], day: dt.date | str) -> DataFrame:
    """The batch of ``day`` of every feed, tagged with its entity."""
    parts = [day_batch(df, day).select(F.lit(entity).alias("entity"), "land_date", "landed_at", "body")
             for entity, df in feeds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landing_days(feeds: dict[str, DataFrame]) -> list[dt.date]:
    """Distinct landing days over all feeds, ascending (one row per day)."""
    days = None
    for df in feeds.values():
        d = df.select("land_date").distinct()
        days = d if days is None else days.union(d)
    return sorted({r[0] for r in days.distinct().collect()})


def first_landing_day(feeds: dict[str, DataFrame]) -> dt.date:
    return landing_days(feeds)[0]
