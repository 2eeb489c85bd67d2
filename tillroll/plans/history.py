"""Incremental sales fact and type-2 change history.

The sales fact is maintained the way the daily job does it: after a day is
loaded, the fact rows of carts dated on or after the previous high-water mark
are replaced by key, and older rows are left alone.  A full refresh rebuilds
from scratch.  The fact is stored by order month, and a step writes only the
months that it changes.  A replay finds what all days' steps write in one pass.

The product and user histories (type-2 snapshots) are derived in one pass.
Between two runs the cleaned state of a key changes only if the key is in
that day's batch, so the sequence of values a key takes is: its initial row,
then its row in each loaded day's batch that carries it.  Versions are the
points where that sequence changes, found with a window over each key; the
job is one shuffle on the key, whatever the number of days.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import moment
from tillroll.operators.flatten import flatten_products, flatten_users
from tillroll.operators.upsert import upsert
from tillroll.plans.load import (TABLES, Replay, caught_up_state, daily_load, loadable_days,
                                 read_initial_state, replay, run_time_of)
from tillroll.plans.models import build_models, fct_sales, stg_carts, stg_products, stg_users
from tillroll.sources.feeds import all_batches, landing_days
from tillroll.sources.statestore import StateStore, work_root
from tillroll.sources.tables import RawState, read_feeds
from tillroll.warehouse.fact import CHANGES_SCHEMA, FACT_COLUMNS, FACT_KEY, MonthlyFact, step_changes
from tillroll.warehouse.raw import RawTables
from tillroll.warehouse.steps import all_step_changes, net_changes, versions

NO_MARK = dt.date(1900, 1, 1)


def fact_of(state: RawState) -> DataFrame:
    return build_models(state).fct_sales


def high_water_mark_value(fact: DataFrame) -> dt.date:
    """Greatest order date of the fact, or 1900-01-01 (one aggregate value)."""
    mark = fact.agg(F.max("order_date")).first()[0]
    return mark or NO_MARK


def recent_fact(state: RawState, mark: dt.date) -> DataFrame:
    """The fact rows of carts dated on or after ``mark``.

    Lines of older carts are left out before repeated lines are removed and
    prices are looked up, so this work grows with the recent carts alone.
    """
    carts = stg_carts(state.carts).where(F.col("order_date") >= F.lit(mark))
    lines = (state.cart_items.join(carts.select("cart_id"), "cart_id", "left_semi")
             .select("cart_id", "product_id", "quantity").distinct())
    return fct_sales(carts, lines, stg_products(state.products))


def fct_sales_incremental_job(spark: SparkSession, root: str) -> DataFrame:
    """The fact after loading the first landing day at 06:00 UTC of that day."""
    feeds = read_feeds(spark, root)
    day = landing_days(feeds)[0]
    folder = work_root(spark, "incremental-load") + f"/day={day}-{uuid.uuid4().hex[:12]}"
    tables = RawTables.initial(spark, root)
    fact = MonthlyFact.write(fact_of(tables.state()), f"{folder}/first")
    loaded, report = daily_load(tables, feeds, day, run_time_of(day), f"{folder}/raw")
    if report[0]["status"] == "loaded":
        fact, _ = fact_step(fact, loaded.state(), f"{folder}/fact")
    return fact.read()


def fact_step(fact: MonthlyFact, state: RawState, folder: str) -> tuple[MonthlyFact, DataFrame]:
    """The stored fact after the incremental step over ``state``, and the rows that the step wrote.

    Rows and the months that hold them go below ``folder``; all other months stay where they are.
    """
    before = fact.read()
    step_changes(before, recent_fact(state, high_water_mark_value(before))).write.parquet(f"{folder}/changes")
    changes = state.carts.sparkSession.read.schema(CHANGES_SCHEMA).parquet(f"{folder}/changes")
    return fact.replaced(changes, f"{folder}/months"), changes


class FactReplay:
    """The incremental fact over every day of a :class:`Replay`.

    The rows that the days' steps write are found and stored in one pass, then
    the months that hold them are written. A restart goes on after the last
    recorded stage.
    """

    def __init__(self, spark: SparkSession, loads: Replay, work: str):
        self.spark = spark
        self.loads = loads
        self.store = StateStore(spark, work)

    def run(self) -> DataFrame:
        done = self.store.records()
        if "first" not in done:
            folder = self.store.new_folder("steps", "first")
            first = fact_of(read_initial_state(self.spark, self.loads.raw_root))
            done["first"] = {"months": MonthlyFact.write(first, folder).months}
            self.store.record("first", done["first"])
        if "changes" not in done:
            folder = self.store.new_folder("steps", "changes")
            self._changes().write.parquet(folder)
            done["changes"] = {"folder": folder}
            self.store.record("changes", done["changes"])
        if "last" not in done:
            folder = self.store.new_folder("steps", "last")
            net_changes(self.changes_with_old()).write.parquet(f"{folder}/net")
            net = self.spark.read.parquet(f"{folder}/net")
            done["last"] = {"months": self.first().replaced(net, f"{folder}/months").months}
            self.store.record("last", done["last"])
        return MonthlyFact(self.spark, done["last"]["months"]).read()

    def _changes(self) -> DataFrame:
        days, loaded = self.loads.loaded_rows()
        start = read_initial_state(self.spark, self.loads.raw_root).tables()
        columns = {"raw_carts": ["cart_id", "user_id", "date"], "raw_cart_items": ["cart_id", "product_id", "quantity"], "raw_products": ["product_id", "price"]}
        return all_step_changes(*(versions(start[name], loaded[name], columns[name]) for name in columns),
                                high_water_mark_value(self.first().read()), days)

    def first(self) -> MonthlyFact:
        """The fact before any landing day, after :meth:`run`."""
        return MonthlyFact(self.spark, self.store.records()["first"]["months"])

    def changes_with_old(self) -> DataFrame:
        """:meth:`changes` with the values that each row replaced."""
        return self.spark.read.schema(f"land_date date, {CHANGES_SCHEMA}").parquet(self.store.records()["changes"]["folder"])

    def changes(self) -> DataFrame:
        """The rows that each loaded day's step inserted or replaced, after :meth:`run`."""
        return self.changes_with_old().drop("old")


def fact_inputs(root: str) -> list[str]:
    return [f"{root}/{n}.parquet" for n in TABLES + ["feed_products", "feed_users", "feed_carts"]]


def fact_replay(spark: SparkSession, root: str) -> FactReplay:
    return FactReplay(spark, replay(spark, root), work_root(spark, "fact-replay", *fact_inputs(root)))


def fct_sales_replay(spark: SparkSession, root: str) -> DataFrame:
    return fact_replay(spark, root).run()


def fct_sales_by_landing_day_job(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact rows that each landing day's step inserted or replaced."""
    steps = fact_replay(spark, root)
    steps.run()
    return steps.changes()


def fct_sales_full_refresh(spark: SparkSession, root: str, plan: list[tuple[dt.date, bool]] | None = None) -> DataFrame:
    """The fact rebuilt from the raw tables after every loadable day, caught up in one pass."""
    return fact_of(caught_up_state(spark, root, plan)).select(*FACT_COLUMNS)


def late_carts_skipped(refreshed: DataFrame, replayed: DataFrame) -> DataFrame:
    """Lines of the rebuilt fact that the incremental fact lacks or holds with other values."""
    r = replayed.select(*FACT_KEY, *[F.col(c).alias(f"r_{c}") for c in
                                     ["customer_id", "order_date", "quantity", "line_amount"]],
                        F.lit(True).alias("_present"))
    joined = refreshed.join(r, FACT_KEY, "left")
    differs = F.lit(False)
    for c in ["customer_id", "order_date", "quantity", "line_amount"]:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"r_{c}"))
    missing = F.col("_present").isNull()
    return (joined.where(missing | differs)
            .select("cart_id", "product_id", "order_date", missing.alias("missing")))


def fct_sales_replay_job(spark: SparkSession, root: str) -> DataFrame:
    return fct_sales_replay(spark, root)


def fct_sales_full_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    return fct_sales_full_refresh(spark, root)


def late_carts_skipped_job(spark: SparkSession, root: str) -> DataFrame:
    steps = fact_replay(spark, root)
    return late_carts_skipped(fct_sales_full_refresh(spark, root, steps.loads.plan), steps.run())


# ---- type-2 history ---------------------------------------------------------

def scd_id(key: str) -> Column:
    """Lower-case hex MD5 of the key text, '|', and valid_from as yyyy-MM-dd HH:mm:ss."""
    return F.md5(F.concat(F.col(key).cast("string"), F.lit("|"),
                          F.date_format(F.col("valid_from"), "yyyy-MM-dd HH:mm:ss")))


def type2_history(observations: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Versions from timed observations (key, tracked columns, ``run_ts``).

    An observation opens a version when it is the key's first or when any
    tracked column differs null-safely from the key's previous observation;
    a version closes when the next version of the key opens.
    """
    order = Window.partitionBy(key).orderBy("run_ts")
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(order))
    first = F.lag("run_ts").over(order).isNull()
    opens = observations.withColumn("_opens", first | ~same).where(F.col("_opens"))
    versions = (opens.withColumn("valid_from", F.col("run_ts").cast("timestamp_ntz"))
                .withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))))
    return versions.select(key, *tracked, scd_id(key).alias("scd_id"),
                           F.col("valid_from").alias("updated_at"), "valid_from", "valid_to")


def initial_run_time(days: list[dt.date]) -> dt.datetime:
    """The first run of the history: midnight of the first landing day."""
    return dt.datetime(days[0].year, days[0].month, days[0].day)


def _observations(spark: SparkSession, root: str, entity: str, clean, flatten, key: str,
                  tracked: Sequence[str], plan: list[tuple[dt.date, bool]] | None = None) -> DataFrame:
    """Initial cleaned rows at the first run, then each loaded day's cleaned batch at its run time.

    All loaded days are read in one pass over the feed: the latest landing of
    every day, kept where the day loads (one row per landing day, broadcast),
    stamped with the day's run time.
    """
    feeds = read_feeds(spark, root)
    plan = plan or loadable_days(feeds)
    initial = read_initial_state(spark, root).tables()[f"raw_{entity}"]
    start = initial_run_time([d for d, _ in plan])
    obs = clean(initial).select(key, *tracked, moment(start).cast("timestamp").alias("run_ts"))
    loaded = [(d,) for d, ok in plan if ok]
    if not loaded:
        return obs
    days = spark.createDataFrame(loaded, "land_date date")
    d = F.col("land_date")
    run_ts = F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.lit(6), F.lit(0), F.lit(0))
    batches = all_batches(feeds[entity]).join(F.broadcast(days), "land_date")
    flat = flatten(batches, keep=["land_date"]).withColumn("_ingested_at", run_ts.cast("timestamp"))
    return obs.unionByName(clean(flat).select(key, *tracked, F.col("_ingested_at").alias("run_ts")))


PRODUCT_TRACKED = ["title", "category", "price"]
USER_TRACKED = ["username", "full_name", "email", "city"]


def products_snapshot(spark: SparkSession, root: str, plan: list[tuple[dt.date, bool]] | None = None) -> DataFrame:
    obs = _observations(spark, root, "products", stg_products, flatten_products, "product_id", PRODUCT_TRACKED, plan)
    return type2_history(obs, "product_id", PRODUCT_TRACKED)


def users_snapshot(spark: SparkSession, root: str) -> DataFrame:
    obs = _observations(spark, root, "users", stg_users, flatten_users, "user_id", USER_TRACKED)
    return type2_history(obs, "user_id", USER_TRACKED)


def price_as_of(history: DataFrame, at: dt.datetime) -> DataFrame:
    """The product version valid at ``at`` (no zone): valid_from <= at < valid_to."""
    a = moment(at)
    return (history.where((F.col("valid_from") <= a) & (F.col("valid_to").isNull() | (F.col("valid_to") > a)))
            .select("product_id", "title", "category", "price", "valid_from"))


def users_as_of(history: DataFrame, at: dt.datetime) -> DataFrame:
    """The user version valid at ``at`` (no zone): valid_from <= at < valid_to."""
    a = moment(at)
    return (history.where((F.col("valid_from") <= a) & (F.col("valid_to").isNull() | (F.col("valid_to") > a)))
            .select("user_id", *USER_TRACKED, "valid_from"))


def price_changes(history: DataFrame) -> DataFrame:
    """Consecutive product versions whose prices differ, with the relative change in percent."""
    w = Window.partitionBy("product_id").orderBy("valid_from")
    pairs = history.select("product_id", F.col("valid_from").alias("changed_at"),
                           F.lag("price").over(w).alias("old_price"), F.col("price").alias("new_price"),
                           F.row_number().over(w).alias("_n"))
    pct = F.when(F.col("old_price").isNotNull() & F.col("new_price").isNotNull() & (F.col("old_price") != 0),
                 (F.col("new_price") - F.col("old_price")).cast("double") / F.col("old_price").cast("double")
                 * F.lit(100.0))
    return (pairs.where((F.col("_n") > 1) & ~F.col("old_price").eqNullSafe(F.col("new_price")))
            .select("product_id", "changed_at", "old_price", "new_price", pct.alias("pct_change")))


def customer_changes(history: DataFrame, fields: Sequence[str] = ("city", "email")) -> DataFrame:
    """Every recorded change of a customer's ``fields`` between consecutive user versions.

    One row per changed field, with the old and the new value; a version
    that changes only other attributes gives no row.  The window holds one
    customer's versions, which grow with the number of loaded days, not
    with the size of a day.
    """
    w = Window.partitionBy("user_id").orderBy("valid_from")
    prev = history.select("user_id", "valid_from", *fields,
                          *[F.lag(f).over(w).alias("_old_" + f) for f in fields],
                          F.row_number().over(w).alias("_n"))
    per_field = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col("_old_" + f).cast("string").alias("old_value"),
                 F.col(f).cast("string").alias("new_value")) for f in fields])).alias("_c")
    return (prev.where(F.col("_n") > 1)
            .select(F.col("user_id").alias("customer_id"), F.col("valid_from").alias("changed_at"), per_field)
            .where(~F.col("_c.old_value").eqNullSafe(F.col("_c.new_value")))
            .select("customer_id", "changed_at", "_c.field", "_c.old_value", "_c.new_value"))


# The moment the registered lookups report: the middle of the landing month.
PRICE_AS_OF_MOMENT = dt.datetime(2024, 3, 15, 12, 0, 0)


def products_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    return products_snapshot(spark, root)


def users_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    return users_snapshot(spark, root)


def price_as_of_job(spark: SparkSession, root: str) -> DataFrame:
    return price_as_of(products_snapshot(spark, root), PRICE_AS_OF_MOMENT)


def users_as_of_job(spark: SparkSession, root: str) -> DataFrame:
    return users_as_of(users_snapshot(spark, root), PRICE_AS_OF_MOMENT)


def price_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return price_changes(products_snapshot(spark, root))


def customer_history_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_changes(users_snapshot(spark, root))
