"""Streaming product change feed: pass on only product records that are new.

A record is new when no earlier landing day held a record of the same id
with the same title, price, category and description (null equal to null).
Versions are compared through their canonical JSON text, so the comparison is
exact, and a product's versions meet in one shuffle on the product id.

The stream keeps the latest landing per day in a :class:`LandingLog`; after
each micro-batch that changed a landing, the result is derived from the kept
landings and committed as a new folder, so a superseded landing leaves no
trace and a restart resumes from the stream checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.json import is_object, parsed_body
from tillroll.operators.flatten import product_columns
from tillroll.sources.statestore import StateStore
from tillroll.streaming.landings import LandingLog

FEED_SCHEMA = "land_date date, landed_at timestamp, body string"
RESULT_SCHEMA = "product_id bigint, land_date date, first boolean"


def new_records(batches: DataFrame) -> DataFrame:
    """product_id, land_date, first over day batches (land_date, landed_at, body).

    One row per (id, day) holding a version not seen on any earlier day;
    ``first`` is true on the id's first day.
    """
    v = F.col("v")
    parsed = batches.select("land_date", parsed_body(F.col("body")).alias("v")).where(is_object(v))
    versions = (parsed.select("land_date", *product_columns(v))
                .where(F.col("product_id").isNotNull())
                .select("product_id", "land_date",
                        F.to_json(F.struct("title", "price", "category", "description")).alias("version"))
                .distinct())
    # Both windows share the partitioning on product_id: one shuffle.
    by_version = Window.partitionBy("product_id", "version")
    by_id = Window.partitionBy("product_id")
    marked = versions.select("product_id", "land_date",
                             F.min("land_date").over(by_version).alias("_seen"),
                             F.min("land_date").over(by_id).alias("_first"))
    return (marked.where(F.col("land_date") == F.col("_seen"))
            .groupBy("product_id", "land_date")
            .agg(F.max(F.col("land_date") == F.col("_first")).alias("first")))


class NewProductRecords:
    """The foreachBatch sink of the product change feed."""

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.store = StateStore(spark, work)
        self.log = LandingLog(spark, self.store.path("log"))

    def process(self, rows: DataFrame, batch_id: int) -> None:
        rows = rows.persist()
        try:
            start = self.log.absorb(rows, batch_id)
        finally:
            rows.unpersist()
        if start is None:
            return
        folder = self.store.path("results", f"batch={batch_id}")
        new_records(self.log.batches()).write.mode("overwrite").parquet(folder)
        self.store.commit(folder)
        self.store.record("head", {"folder": folder})
        self.log.clear_pending()

    def result(self) -> DataFrame:
        head = self.store.records().get("head")
        if not head:
            return self.spark.createDataFrame([], RESULT_SCHEMA)
        return self.spark.read.parquet(head["folder"])

    def start(self, inbox: str, checkpoint: str, available_now: bool = True,
              files_per_batch: int | None = None) -> StreamingQuery:
        reader = self.spark.readStream.schema(FEED_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = (reader.parquet(inbox).writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", checkpoint))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()


def stream_new_records(spark: SparkSession, inbox: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """New product records after every landing in ``inbox`` is processed."""
    sink = NewProductRecords(spark, work)
    sink.start(inbox, f"{work.rstrip('/')}/stream-checkpoint", files_per_batch=files_per_batch).awaitTermination()
    return sink.result()
