"""Streaming cart ingest: keep cart headers and lines current as landings arrive.

The cart feed is read as a file stream; each micro-batch holds one or more
landings.  ``foreachBatch`` hands them to a :class:`LandingLog`, which keeps
the latest landing per day, and then the raw cart state is rebuilt from the
earliest changed day onwards in landing-day order: a day whose cart records
are all valid is upserted into headers and lines, stamped with its landing
time; a day with invalid records is reported and not applied.  The days of
one rebuild are validated in one pass and applied in one pass.

Each rebuilt state is written to a folder of its own and read back, so lineage
never grows; the day records and the pending mark make the sink idempotent,
and the stream's checkpoint makes the whole job resume after a stop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.flatten import explode_cart_items, flatten_carts
from tillroll.operators.validate import classify
from tillroll.plans.load import latest_per_key, read_initial_state
from tillroll.sources.statestore import StateStore
from tillroll.streaming.landings import LandingLog

FEED_SCHEMA = "land_date date, landed_at timestamp, body string"
STATE_TABLES = ["raw_carts", "raw_cart_items"]
REPORT_SCHEMA = "record_id bigint, reason string, land_date date"


class CartIngest:
    """The foreachBatch sink keeping raw_carts and raw_cart_items current.

    ``raw_root`` holds the raw tables the stream starts from; ``work`` is a
    shared folder for the landing log, the per-day states and the reports.
    """

    def __init__(self, spark: SparkSession, raw_root: str, work: str):
        self.spark = spark
        self.raw_root = raw_root
        self.store = StateStore(spark, work)
        self.log = LandingLog(spark, self.store.path("log"))

    # -- state ------------------------------------------------------------
    def _initial(self) -> dict[str, DataFrame]:
        t = read_initial_state(self.spark, self.raw_root).tables()
        return {"raw_carts": t["raw_carts"], "raw_cart_items": t["raw_cart_items"].distinct()}

    def _state_of(self, rec: dict | None) -> dict[str, DataFrame]:
        if rec is None or rec.get("folder") is None:
            return self._initial()
        return self.store.read_tables(rec["folder"], STATE_TABLES)

    def current(self) -> dict[str, DataFrame]:
        """raw_carts and raw_cart_items after the last processed landing."""
        return self._state_of(self.store.records().get("head"))

    def rejections(self) -> DataFrame | None:
        """Invalid records of every rejected landing day: land_date, record_id, reason."""
        recs = self.store.records()
        parts = [self.spark.read.schema(REPORT_SCHEMA).parquet(r["report"])
                 .where(F.col("land_date") == F.lit(k[len("state-"):]).cast("date"))
                 for k, r in sorted(recs.items()) if k.startswith("state-") and r.get("status") == "rejected"]
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select("land_date", "record_id", "reason")

    # -- processing -------------------------------------------------------
    def process(self, rows: DataFrame, batch_id: int) -> None:
        rows = rows.persist()
        try:
            start = self.log.absorb(rows, batch_id)
        finally:
            rows.unpersist()
        if start is not None:
            self._rebuild(start, batch_id)
            self.log.clear_pending()

    def _rebuild(self, start: dt.date, batch_id: int) -> None:
        """Rebuild the state from the earliest changed day ``start`` onwards.

        The rebuild starts from the latest day before ``start`` whose state
        is stored.  All later days are validated in one pass, and the valid
        ones are applied in one pass: upserting days in order leaves, per
        key, the row of the last day that carries it (a day never carries a
        key twice, or it is invalid).  The state after the last day is
        stored; earlier days of the rebuild are recorded without a state.
        """
        recs = self.store.records()
        days = self.log.days()
        stored = [d for d in days if d < start and recs.get(f"state-{d}", {}).get("stored")]
        base = recs[f"state-{stored[-1]}"] if stored else None
        state = self._state_of(base)
        todo = [d for d in days if not stored or d > stored[-1]]
        report = self.store.path("reports", f"batch={batch_id}")
        (classify(self.log.batches(todo), "carts").where(F.col("reason").isNotNull())
         .select("record_id", "reason", "land_date")
         .write.mode("overwrite").partitionBy("land_date").parquet(report))
        # One row per rejected landing day.
        rejected = {r[0] for r in self.spark.read.schema(REPORT_SCHEMA).parquet(report)
                    .select("land_date").distinct().collect()}
        valid = [d for d in todo if d not in rejected]
        folder = base["folder"] if base else None
        if valid:
            batches = self.log.batches(valid)
            carts = (flatten_carts(batches, keep=["land_date", "landed_at"])
                     .withColumnRenamed("landed_at", "_ingested_at").withColumnRenamed("land_date", "_order"))
            lines = explode_cart_items(batches, keep=["land_date"]).withColumnRenamed("land_date", "_order")
            folder = self.store.new_folder("state", f"batch={batch_id}")
            self.store.write_tables(folder, {
                "raw_carts": latest_per_key(state["raw_carts"], carts, ["cart_id"]),
                "raw_cart_items": latest_per_key(state["raw_cart_items"], lines, ["cart_id", "product_id"])})
        for day in todo:
            rec = {"status": "rejected" if day in rejected else "loaded", "report": report}
            if day == todo[-1]:
                rec.update(folder=folder, stored=True)
            self.store.record(f"state-{day}", rec)
        self.store.record("head", {"folder": folder})

    # -- running ----------------------------------------------------------
    def start(self, inbox: str, checkpoint: str, available_now: bool = True,
              files_per_batch: int | None = None) -> StreamingQuery:
        """Start the stream over the landed files in ``inbox``."""
        reader = self.spark.readStream.schema(FEED_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = (reader.parquet(inbox).writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", checkpoint))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()


def carts_by_order_date(carts: DataFrame, cart_items: DataFrame) -> DataFrame:
    """Carts and units per non-null cart date; lines are summed per cart before the join."""
    units = (cart_items.distinct().groupBy("cart_id")
             .agg(F.sum("quantity").alias("_units")))
    return (carts.where(F.col("date").isNotNull())
            .join(units, "cart_id", "left")
            .groupBy(F.col("date").alias("order_date"))
            .agg(F.count(F.lit(1)).cast("long").alias("carts"),
                 F.coalesce(F.sum("_units"), F.lit(0)).cast("long").alias("units")))


def ingest_cart_stream(spark: SparkSession, raw_root: str, inbox: str, work: str,
                       files_per_batch: int | None = None) -> CartIngest:
    """Run the cart stream over everything in ``inbox`` and return the sink."""
    sink = CartIngest(spark, raw_root, work)
    query = sink.start(inbox, f"{work.rstrip('/')}/stream-checkpoint", files_per_batch=files_per_batch)
    query.awaitTermination()
    return sink


def stream_cart_ingest(spark: SparkSession, raw_root: str, inbox: str, work: str) -> DataFrame:
    """raw_carts after every landing in ``inbox`` is processed."""
    carts = ingest_cart_stream(spark, raw_root, inbox, work).current()["raw_carts"]
    return carts.select("cart_id", "user_id", "date", "_src", "_ingested_at")


def stream_carts_by_order_date(spark: SparkSession, raw_root: str, inbox: str, work: str) -> DataFrame:
    """Carts and units per order date over the streamed cart state."""
    state = ingest_cart_stream(spark, raw_root, inbox, work).current()
    return carts_by_order_date(state["raw_carts"], state["raw_cart_items"])
