"""Loading landing days into the four raw tables.

``daily_load`` validates the whole day first, then writes its rows for all four
tables into a fresh folder that counts only once it is complete.
``replay_all_days`` applies it to every landing day in order, recording each
completed day so that a restart resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tillroll.operators.flatten import (explode_cart_items, flatten_carts,
                                        flatten_products, flatten_users)
from tillroll.operators.upsert import last_per_key, upsert, upsert_stamped
from tillroll.operators.validate import classify, validate_feeds
from tillroll.schemas import RAW_TABLES, conform, empty_table
from tillroll.sources.feeds import all_batches, day_batch, landing_days
from tillroll.sources.statestore import StateStore, work_root
from tillroll.sources.tables import RawState, read_feeds, read_table
from tillroll.warehouse.raw import RawTables

TABLES = ["raw_products", "raw_users", "raw_carts", "raw_cart_items"]


#: Days that a replay loads in one pass; a stop loses at most the work on these.
DAYS_AT_ONCE = 31


def run_time_of(day: dt.date) -> dt.datetime:
    """The load time used for a landing day: 06:00 UTC of that day."""
    return dt.datetime(day.year, day.month, day.day, 6, 0, 0)


def run_time_column(day: str) -> Column:
    """:func:`run_time_of` for a column of landing days."""
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.lit(6), F.lit(0), F.lit(0))


def read_initial_state(spark: SparkSession, root: str) -> RawState:
    """Stored raw tables, or typed empty tables where none exist yet."""
    tables = {}
    for name in TABLES:
        path = f"{root.rstrip('/')}/{name}.parquet"
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
            tables[name] = conform(read_table(spark, root, name), RAW_TABLES[name][0])
        else:
            tables[name] = empty_table(spark, name)
    return RawState.of(tables)


@dataclass
class DayBatch:
    """Flattened rows of one landing day, per raw table."""

    products: DataFrame
    users: DataFrame
    carts: DataFrame
    cart_items: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"raw_products": self.products, "raw_users": self.users,
                "raw_carts": self.carts, "raw_cart_items": self.cart_items}


def flatten_day(feeds: dict[str, DataFrame], day) -> DayBatch:
    return DayBatch(
        flatten_products(day_batch(feeds["products"], day)),
        flatten_users(day_batch(feeds["users"], day)),
        flatten_carts(day_batch(feeds["carts"], day)),
        explode_cart_items(day_batch(feeds["carts"], day)),
    )


def flatten_days(feeds: dict[str, DataFrame], days: Sequence[dt.date]) -> dict[str, DataFrame]:
    """Flattened rows of several landing days, per raw table, with their ``land_date``."""
    # The latest landing of each day, found among these days alone.
    batches = {entity: all_batches(feed.where(F.col("land_date").isin(list(days)))) for entity, feed in feeds.items()}
    keep = ["land_date"]
    return {"raw_products": flatten_products(batches["products"], keep), "raw_users": flatten_users(batches["users"], keep),
            "raw_carts": flatten_carts(batches["carts"], keep), "raw_cart_items": explode_cart_items(batches["carts"], keep)}


def day_problems(feeds: dict[str, DataFrame], day) -> DataFrame:
    """Invalid records of one day's batches, all entities."""
    out = None
    for entity, feed in feeds.items():
        bad = (classify(day_batch(feed, day), entity).where(F.col("reason").isNotNull())
               .select("land_date", F.lit(entity).alias("entity"), "record_id", "reason"))
        out = bad if out is None else out.unionByName(bad)
    return out


def day_is_loadable(feeds: dict[str, DataFrame], day) -> bool:
    """A day loads only if every feed has rows for it and none is invalid."""
    present = None
    for entity, feed in feeds.items():
        p = (feed.where(F.col("land_date") == F.lit(day).cast("date"))
             .select(F.lit(entity).alias("entity")).limit(1))
        present = p if present is None else present.unionByName(p)
    # At most one row per feed.
    if present.count() < len(feeds):
        return False
    return day_problems(feeds, day).limit(1).count() == 0


def loadable_days(feeds: dict[str, DataFrame]) -> list[tuple[dt.date, bool]]:
    """Every landing day in order, with whether it loads.

    A day loads when every feed has rows for it and no record of its batches
    is invalid.  One validation pass and one distinct per feed; the results
    have one row per landing day.
    """
    bad = {r[0] for r in validate_feeds(feeds).select("land_date").distinct().collect()}
    present = [{r[0] for r in f.select("land_date").distinct().collect()} for f in feeds.values()]
    days = sorted(set().union(*present))
    return [(d, d not in bad and all(d in p for p in present)) for d in days]


def apply_day(state: RawState, batch: DayBatch, run_ts) -> RawState:
    """The four upserts of one valid day (lazy)."""
    items_old = state.cart_items if state.lines_unique else state.cart_items.distinct()
    return RawState(
        upsert_stamped(state.products, batch.products, ["product_id"], run_ts),
        upsert_stamped(state.users, batch.users, ["user_id"], run_ts),
        upsert_stamped(state.carts, batch.carts, ["cart_id"], run_ts),
        upsert(items_old, batch.cart_items, ["cart_id", "product_id"]),
        lines_unique=True,
    )


def daily_load(tables: RawTables, feeds: dict[str, DataFrame], day, run_ts, folder: str) -> tuple[RawTables, list[dict]]:
    """Validate ``day``, then write its rows of all four tables to ``folder``, or nothing.

    Returns the tables to go on from (the old ones when the day is rejected)
    and per table the rows before, inserted, updated and after.
    """
    if not day_is_loadable(feeds, day):
        return tables, [dict(table=name, rows_before=n, inserted=0, updated=0, rows_after=n, status="rejected")
                        for name, n in tables.rows().items()]
    return tables.load(flatten_day(feeds, day).tables(), run_ts, folder)


REPORT_SCHEMA = "table string, rows_before bigint, inserted bigint, updated bigint, rows_after bigint, status string"


def daily_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the first landing day of the feeds at ``root`` at 06:00 UTC of that day."""
    feeds = read_feeds(spark, root)
    day = landing_days(feeds)[0]
    folder = work_root(spark, "daily-load") + f"/state/day={day}-{uuid.uuid4().hex[:12]}"
    _, report = daily_load(RawTables.initial(spark, root), feeds, day, run_time_of(day), folder)
    return spark.createDataFrame(report, REPORT_SCHEMA)


def _single_day_upsert(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table after loading the first landing day (old state if rejected)."""
    feeds = read_feeds(spark, root)
    day = landing_days(feeds)[0]
    state = read_initial_state(spark, root)
    if not day_is_loadable(feeds, day):
        t = state.tables()[name]
        return t.distinct() if name == "raw_cart_items" else t
    return apply_day(state, flatten_day(feeds, day), run_time_of(day)).tables()[name]


def upsert_products_job(spark: SparkSession, root: str) -> DataFrame:
    return _single_day_upsert(spark, root, "raw_products")


def upsert_users_job(spark: SparkSession, root: str) -> DataFrame:
    return _single_day_upsert(spark, root, "raw_users")


def upsert_carts_job(spark: SparkSession, root: str) -> DataFrame:
    return _single_day_upsert(spark, root, "raw_carts")


def upsert_cart_items_job(spark: SparkSession, root: str) -> DataFrame:
    return _single_day_upsert(spark, root, "raw_cart_items")


def _first_day_batch(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """The batch of the first day on which every record is valid (the first day if there is none)."""
    feeds = read_feeds(spark, root)
    days = loadable_days(feeds)
    return day_batch(feeds[entity], next((d for d, valid in days if valid), days[0][0]))


def flatten_products_job(spark: SparkSession, root: str) -> DataFrame:
    return flatten_products(_first_day_batch(spark, root, "products"))


def flatten_users_job(spark: SparkSession, root: str) -> DataFrame:
    return flatten_users(_first_day_batch(spark, root, "users"))


def flatten_carts_job(spark: SparkSession, root: str) -> DataFrame:
    return flatten_carts(_first_day_batch(spark, root, "carts"))


def explode_cart_items_job(spark: SparkSession, root: str) -> DataFrame:
    return explode_cart_items(_first_day_batch(spark, root, "carts"))


def select_day_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """The batch of the latest landing day of every feed."""
    from tillroll.sources.feeds import select_day_batch
    feeds = read_feeds(spark, root)
    return select_day_batch(feeds, landing_days(feeds)[-1])


# ---- replay ---------------------------------------------------------------

REPLAY_SCHEMA = "land_date date, status string, products bigint, users bigint, carts bigint, cart_items bigint"


class Replay:
    """Catch-up loader over every landing day, resumable after a stop.

    Days are loaded in order, up to ``DAYS_AT_ONCE`` in one pass. Their rows are written to a new folder
    under ``<work>/days``, apart for each day, and committed; each completed day (loaded or rejected) is
    recorded under ``<work>/progress``, with the folders that make up the tables after it.  A restart
    skips recorded days and continues from the tables that the last one left.
    """

    def __init__(self, spark: SparkSession, raw_root: str, feeds: dict[str, DataFrame], work: str):
        self.spark = spark
        self.raw_root = raw_root
        self.feeds = feeds
        self.store = StateStore(spark, work)

    @cached_property
    def plan(self) -> list[tuple[dt.date, bool]]:
        """Every landing day and whether it loads, found in one pass over the feeds."""
        return loadable_days(self.feeds)

    def run(self, stop_after: int | None = None) -> list[dict]:
        done = self.store.records()
        tables = self.final_tables()
        todo = [(day, loads) for day, loads in self.plan if f"day={day}" not in done][:stop_after]
        for part in (todo[k:k + DAYS_AT_ONCE] for k in range(0, len(todo), DAYS_AT_ONCE)):
            days, after, folder = [day for day, loads in part if loads], {}, None
            if days:
                folder = self.store.new_folder("days", f"day={days[0]}")
                after = dict(zip(days, tables.load_days(flatten_days(self.feeds, days), days, run_time_column("land_date"), folder)))
                after[days[-1]] = after[days[-1]].compacted(f"{folder}/whole")
            for day, loads in part:
                tables = after.get(day, tables)
                rows = {name.removeprefix("raw_"): n for name, n in tables.rows().items()}
                self.store.record(f"day={day}", dict(rows, land_date=str(day), status="loaded" if loads else "rejected",
                                                     tables=tables.record(), folder=folder if loads else None))
        done = self.store.records()
        return [done[f"day={day}"] for day, _ in self.plan if f"day={day}" in done]

    def loaded_rows(self) -> tuple[list[dt.date], dict[str, DataFrame]]:
        """The recorded days that were loaded, and the rows that they brought for each table, with their ``land_date``."""
        folders = {}
        for _, r in sorted(self.store.records().items()):
            if r["folder"]:
                folders.setdefault(r["folder"], []).append(dt.date.fromisoformat(r["land_date"]))
        rows = {}
        for name, (schema, _) in RAW_TABLES.items():
            read = self.spark.read.schema(StructType([*schema.fields, StructField("land_date", DateType())]))
            # A stop may leave days in a folder that were not recorded and so were loaded again.
            parts = [read.parquet(f"{folder}/{name}").where(F.col("land_date").isin(days)) for folder, days in folders.items()]
            rows[name] = reduce(DataFrame.union, parts or [empty_table(self.spark, name).withColumn("land_date", F.lit(None).cast("date"))])
        return sorted(sum(folders.values(), [])), rows

    def final_tables(self) -> RawTables:
        """The tables after the last recorded day, or the initial ones."""
        done = self.store.records()
        return RawTables.from_record(self.spark, done[max(done)]["tables"]) if done else RawTables.initial(self.spark, self.raw_root)

    def final_state(self) -> RawState:
        return self.final_tables().state()


def latest_per_key(initial: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``initial`` and ``changes`` (ordered by ``_order``), the last one per key.

    Equals upserting the changes in ``_order`` one batch at a time, provided
    no batch repeats a key: an upsert replaces a key's whole row, so only the
    last row of each key survives.  Rows with a NULL key never match in an
    upsert and are all kept.
    """
    columns = initial.columns
    rows = (initial.select(*columns, F.lit(None).cast("date").alias("_order"))
            .unionByName(changes.select(*columns, "_order")))
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    # NULL orders (the initial rows) sort below every day.
    order = F.coalesce(F.col("_order"), F.lit("0001-01-01").cast("date"))
    last = last_per_key(rows.where(has_key).withColumn("_order", order), keys, "_order")
    return last.select(*columns).unionByName(rows.where(~has_key).select(*columns))


def latest_lines(initial: DataFrame, changes: DataFrame) -> DataFrame:
    """:func:`latest_per_key` of cart lines, with repeated rows of ``initial`` counted once.

    The lines are dealt out by cart alone, once for removing repeats, finding the last
    row and joining the carts. Lines without a cart or product are kept, also once.
    """
    rows = (initial.select("cart_id", "product_id", "quantity", F.lit("0001-01-01").cast("date").alias("_order"))
            .unionByName(changes.select("cart_id", "product_id", "quantity", "_order")))
    no_key = F.col("cart_id").isNull() | F.col("product_id").isNull()
    return (rows.withColumn("_alone", F.when(no_key, F.col("quantity"))).repartition("cart_id")
            .groupBy("cart_id", "product_id", "_alone").agg(F.max_by("quantity", "_order").alias("quantity"))
            .select(*initial.columns))


def state_after(initial: RawState, batches: dict[str, DataFrame]) -> RawState:
    """The raw tables after loading ``batches`` (entity to land_date and body) day by day, in one pass.

    Each day carries a key at most once, so the day-by-day result is, per key,
    its row in the last day that carries it, stamped with that day's load time,
    or its initial row.
    """
    def stamped(df: DataFrame) -> DataFrame:
        return df.withColumn("_ingested_at", run_time_column("land_date").cast("timestamp")).withColumnRenamed("land_date", "_order")

    keep = ["land_date"]
    return RawState(
        latest_per_key(initial.products, stamped(flatten_products(batches["products"], keep)), ["product_id"]),
        latest_per_key(initial.users, stamped(flatten_users(batches["users"], keep)), ["user_id"]),
        latest_per_key(initial.carts, stamped(flatten_carts(batches["carts"], keep)), ["cart_id"]),
        latest_lines(initial.cart_items, explode_cart_items(batches["carts"], keep).withColumnRenamed("land_date", "_order")),
        lines_unique=True,
    )


def caught_up_state(spark: SparkSession, root: str, plan: list[tuple[dt.date, bool]] | None = None) -> RawState:
    """The raw tables after loading every loadable landing day in order, in one pass.

    One scan per feed and one aggregation per table, instead of one full
    rewrite of every table per day. ``plan`` is what :func:`loadable_days` found, if it
    was asked before.
    """
    feeds = read_feeds(spark, root)
    loaded = [(d,) for d, ok in plan or loadable_days(feeds) if ok]
    initial = read_initial_state(spark, root)
    if not loaded:
        return RawState(initial.products, initial.users, initial.carts, initial.cart_items.distinct())
    # One row per loaded landing day.
    days = F.broadcast(spark.createDataFrame(loaded, "land_date date"))
    return state_after(initial, {entity: all_batches(feed).join(days, "land_date") for entity, feed in feeds.items()})


def replay(spark: SparkSession, root: str) -> Replay:
    """The replay of the feeds at ``root`` over the raw tables at ``root``, run to the end."""
    feeds = read_feeds(spark, root)
    r = Replay(spark, root, feeds, work_root(spark, "catch-up", *(f"{root}/{n}.parquet" for n in
                                                                  TABLES + ["feed_products", "feed_users", "feed_carts"])))
    r.run()
    return r


def replay_all_days_job(spark: SparkSession, root: str) -> DataFrame:
    recs = replay(spark, root).run()
    rows = [(dt.date.fromisoformat(r["land_date"]), r["status"], r["products"], r["users"], r["carts"],
             r["cart_items"]) for r in recs]
    return spark.createDataFrame(rows, REPLAY_SCHEMA)
