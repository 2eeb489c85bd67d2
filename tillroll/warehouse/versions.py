"""Change history whose closed versions are written once.

Open versions, one per key, lie apart from closed ones. A run reads the open
versions, compares them with the current rows and writes the open versions after it
and those it closed. Versions closed by earlier runs are neither read nor written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.scd import open_versions, scd2_step
from tillroll.sources.statestore import StateStore


@dataclass(frozen=True)
class StoredHistory:
    """Folder of the open versions, and one folder per run that closed any."""

    spark: SparkSession
    open: str = ""
    closed: tuple[str, ...] = ()

    @classmethod
    def from_record(cls, spark: SparkSession, record: dict) -> StoredHistory:
        return cls(spark, record["open"], tuple(record["closed"]))

    def record(self) -> dict:
        return {"open": self.open, "closed": list(self.closed)}

    def read(self) -> DataFrame:
        """All versions, open and closed."""
        return self.spark.read.parquet(self.open, *self.closed)

    def after(self, current: DataFrame, key: str, tracked: Sequence[str], run_ts: dt.datetime, folder: str) -> StoredHistory:
        """The history after a run at ``run_ts`` over the cleaned rows ``current``, written below ``folder``."""
        if self.open:
            rows = scd2_step(self.spark.read.parquet(self.open), current, key, tracked, run_ts)
        else:
            rows = open_versions(current, key, tracked, run_ts)
        state = F.when(F.col("valid_to").isNull(), "open").otherwise("closed")
        rows.withColumn("versions", state).write.partitionBy("versions").parquet(folder)
        names = StateStore(self.spark, folder).list_names(folder)
        if "versions=open" not in names:  # no key at all
            rows.limit(0).write.parquet(f"{folder}/versions=open")
        return StoredHistory(self.spark, f"{folder}/versions=open",
                             (*self.closed, f"{folder}/versions=closed") if "versions=closed" in names else self.closed)
