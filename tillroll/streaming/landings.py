"""The latest landing of each day of one feed, kept under a shared folder.

A stream of landings may deliver a day again; the later landing replaces the
earlier one completely.  :class:`LandingLog` keeps, per landing day, the rows
of its latest landing in a folder written once and never changed, plus a
small record naming that folder.  Consumers rebuild their state from the
earliest day whose landing changed, which the log holds as a pending mark
until the consumer clears it, so a stop at any point is resumed by the
re-delivered micro-batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.statestore import StateStore

PENDING = "pending"


class LandingLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = StateStore(spark, root)

    def _records(self) -> dict[str, dict]:
        return self.store.records()

    def days(self) -> list[dt.date]:
        return sorted(dt.date.fromisoformat(k[len("day="):]) for k in self._records() if k.startswith("day="))

    def batch(self, day: dt.date) -> DataFrame:
        """Rows of the day's latest landing: land_date, landed_at, body."""
        rec = self._records()[f"day={day}"]
        return (self.spark.read.parquet(*rec["folders"])
                .select(F.lit(day).cast("date").alias("land_date"), "landed_at", "body"))

    def batches(self, days: list[dt.date] | None = None) -> DataFrame:
        """Latest-landing rows of several days (all known days by default) in one scan."""
        recs = self._records()
        days = self.days() if days is None else days
        folders = [f for d in days for f in recs[f"day={d}"]["folders"]]
        return (self.spark.read.option("basePath", self.store.path("landings")).parquet(*folders)
                .select(F.to_date(F.col("land_date").cast("string")).alias("land_date"), "landed_at", "body"))

    def pending(self) -> dt.date | None:
        rec = self._records().get(PENDING)
        return dt.date.fromisoformat(rec["from"]) if rec and rec.get("from") else None

    def clear_pending(self) -> None:
        self.store.record(PENDING, {"from": None})

    def absorb(self, rows: DataFrame, batch_id: int) -> dt.date | None:
        """Keep the newer landings of ``rows``; return the earliest day to rebuild from.

        ``rows`` holds feed rows (land_date, landed_at, body) of any number of
        landings.  Per day only its latest landing counts: a later landing
        replaces the kept one, further files of the kept landing (same
        landed_at, delivered in another micro-batch) are added to it, and an
        older landing arriving late changes nothing.  A re-delivered
        micro-batch (same ``batch_id``) is recognised and not added twice.
        """
        latest = {r["land_date"]: r["latest"] for r in
                  rows.groupBy("land_date").agg(F.max("landed_at").alias("latest")).collect()}
        recs = self._records()
        changed = {}
        for day, at in latest.items():
            kept = recs.get(f"day={day}")
            kept_at = dt.datetime.fromisoformat(kept["landed_at"]) if kept else None
            if kept is None or kept_at < at:
                changed[day] = (at, [])
            elif kept_at == at and batch_id not in kept["batches"]:
                changed[day] = (at, kept["batches"])
        start = self.pending()
        if changed:
            first = min(changed)
            start = first if start is None else min(start, first)
            self.store.record(PENDING, {"from": start.isoformat()})
            # One write for all changed days of the micro-batch, into a folder of its own.
            folder = self.store.path("landings", f"batch={batch_id}")
            picked = self.spark.createDataFrame([(d, a) for d, (a, _) in changed.items()],
                                                "land_date date, _latest timestamp")
            # One row per landing day: a bounded broadcast.
            (rows.join(F.broadcast(picked), "land_date")
             .where(F.col("landed_at") == F.col("_latest"))
             .select("land_date", "landed_at", "body")
             .write.mode("overwrite").partitionBy("land_date").parquet(folder))
            for day, (at, earlier) in changed.items():
                batches = [*earlier, batch_id]
                self.store.record(f"day={day}", {
                    "landed_at": at.isoformat(), "batches": batches,
                    "folders": [self.store.path("landings", f"batch={b}", f"land_date={day}") for b in batches]})
        return start
