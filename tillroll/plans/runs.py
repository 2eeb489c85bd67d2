"""End-to-end runs: landing raw files, the transform run, exports and the daily run.

Every stage writes its result to a folder under a root given by the caller,
replacing only what it owns (one day's landing folders, one run date's
export folders), so any stage can be re-run after a failure.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.scd import open_versions
from tillroll.plans.checks import changed_models, check_suite, run_checks
from tillroll.plans.history import PRODUCT_TRACKED, USER_TRACKED, fact_of, fact_step
from tillroll.plans.load import TABLES, daily_load, loadable_days, run_time_of
from tillroll.plans.models import Models, build_models
from tillroll.sources.feeds import all_batches, landing_days
from tillroll.sources.statestore import StateStore, work_root
from tillroll.sources.tables import RawState, read_feeds, read_raw_state
from tillroll.warehouse.fact import FACT_COLUMNS, MonthlyFact
from tillroll.warehouse.raw import RawTables
from tillroll.warehouse.versions import StoredHistory

# ---- landing raw JSON -------------------------------------------------------


def land_batches(feeds: dict[str, DataFrame], landing_root: str,
                 days: list[dt.date] | None = None) -> None:
    """Write each day's batch as JSON Lines to ``<landing_root>/<entity>/date=YYYY-MM-DD``.

    One write per entity covers all requested days; dynamic partition
    overwrite replaces exactly the day folders being written.  A line break
    in a record becomes a carriage return, so each record stays on one line.
    JSON allows and forbids the two in the same places: a valid record stays
    valid, and one with a raw line break inside a string stays invalid.
    """
    for entity, feed in feeds.items():
        batches = all_batches(feed)
        if days is not None:
            batches = batches.where(F.col("land_date").isin([F.lit(d).cast("date") for d in days]))
        (batches.select(F.replace("body", F.lit("\n"), F.lit("\r")).alias("body"), F.date_format("land_date", "yyyy-MM-dd").alias("date"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("lineSep", "\n")
         .partitionBy("date").text(f"{landing_root.rstrip('/')}/{entity}"))


def read_landed(spark: SparkSession, landing_root: str, entities) -> DataFrame:
    """Every landed record: entity, land_date (from the folder name), body."""
    out = None
    for entity in entities:
        path = f"{landing_root.rstrip('/')}/{entity}"
        part = (spark.read.option("basePath", path).option("lineSep", "\n").text(path)
                .select(F.lit(entity).alias("entity"),
                        F.to_date(F.col("date").cast("string"), "yyyy-MM-dd").alias("land_date"),
                        F.col("value").alias("body")))
        out = part if out is None else out.unionByName(part)
    return out


def read_landed_day(spark: SparkSession, landing_root: str, entities, day: dt.date) -> dict[str, DataFrame]:
    """The records landed for ``day``, shaped like the feeds; only that day's own folders are read."""
    store = StateStore(spark, landing_root)
    feeds = {}
    for entity in entities:
        folder = store.path(entity, f"date={day.isoformat()}")
        lines = (spark.read.option("lineSep", "\n").text(folder) if store.exists(folder)
                 else spark.createDataFrame([], "value string"))
        feeds[entity] = lines.select(F.lit(day).alias("land_date"), F.lit(day).cast("timestamp").alias("landed_at"),
                                     F.col("value").alias("body"))
    return feeds


def land_raw_json(spark: SparkSession, feeds: dict[str, DataFrame], landing_root: str) -> DataFrame:
    land_batches(feeds, landing_root)
    return read_landed(spark, landing_root, feeds.keys())


def land_raw_json_job(spark: SparkSession, root: str) -> DataFrame:
    feeds = read_feeds(spark, root)
    landing = work_root(spark, "landing", *(f"{root}/{n}.parquet" for n in
                                            ("feed_products", "feed_users", "feed_carts")))
    return land_raw_json(spark, feeds, landing)


# ---- export of the curated marts -------------------------------------------

EXPORT_SCHEMA = "table string, path string, rows bigint"


def export_marts(m: Models, fact: DataFrame, export_root: str, run_date: dt.date) -> list[tuple]:
    """Write dim_product, dim_customer and the fact as headed CSV under ``run_date=D``.

    Text keeps its surrounding spaces and doubles embedded quotes; rows are
    counted while writing, so each mart is computed once.
    """
    folder = f"{export_root.rstrip('/')}/run_date={run_date.isoformat()}"
    out = []
    for name, df in (("dim_product", m.dim_product), ("dim_customer", m.dim_customer), ("fct_sales", fact)):
        path = f"{folder}/analytics_{name}"
        obs = Observation(f"export_{name}")
        (df.observe(obs, F.count(F.lit(1)).alias("rows"))
         .write.mode("overwrite")
         .option("header", "true").option("quote", '"').option("escape", '"')
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .csv(path))
        out.append((name, path, int(obs.get["rows"])))
    return out


def export_curated(spark: SparkSession, raw: RawState, export_root: str, run_date: dt.date) -> DataFrame:
    m = build_models(raw)
    return spark.createDataFrame(export_marts(m, m.fct_sales, export_root, run_date), EXPORT_SCHEMA)


def export_curated_job(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw_state(spark, root)
    folder = work_root(spark, "export", *(f"{root}/{n}.parquet" for n in TABLES))
    run_date = raw.carts.agg(F.max("date")).first()[0] or dt.date(1900, 1, 1)
    return export_curated(spark, raw, folder, run_date)


# ---- transform run ----------------------------------------------------------

TRANSFORM_SCHEMA = "model string, rows bigint"
PRODUCT_HISTORY = ("products_snapshot", "product_id", PRODUCT_TRACKED)
USER_HISTORY = ("users_snapshot", "user_id", USER_TRACKED)


MARTS = ["dim_product", "dim_customer", "fct_sales"]


def with_stored(m: Models, marts: dict[str, DataFrame]) -> Models:
    """The models with their stored tables in place of the ones computed anew."""
    return replace(m, **{name: marts[name] for name in MARTS})


def _write_counted(df: DataFrame, path: str, name: str) -> int:
    obs = Observation(f"write_{name}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


def register_views(spark: SparkSession, m: Models) -> None:
    """Staging and intermediate models as session views (never stored)."""
    for name in ("stg_products", "stg_users", "stg_carts", "stg_cart_items", "int_customers",
                 "int_order_items"):
        getattr(m, name).createOrReplaceTempView(name)


def transform_run(spark: SparkSession, raw: RawState, warehouse: str, run_ts: dt.datetime) -> DataFrame:
    """First build: views, dimensions, fact and histories stored, then the check suite.

    The checks read the stored models.  Raises :class:`CheckFailed` when any fails.
    """
    m = build_models(raw)
    register_views(spark, m)
    store = StateStore(spark, warehouse)
    counts = {}
    for name in ("stg_products", "stg_users", "stg_carts", "stg_cart_items", "int_customers",
                 "int_order_items"):
        counts[name] = spark.table(name).count()
    folder = store.new_folder("models", "build")
    counts["dim_product"] = _write_counted(m.dim_product, f"{folder}/dim_product", "dim_product")
    counts["dim_customer"] = _write_counted(m.dim_customer, f"{folder}/dim_customer", "dim_customer")
    counts["fct_sales"] = _write_counted(m.fct_sales.select(*FACT_COLUMNS), f"{folder}/fct_sales", "fct_sales")
    for (name, key, tracked), current in ((PRODUCT_HISTORY, m.stg_products), (USER_HISTORY, m.stg_users)):
        history = open_versions(current, key, tracked, run_ts)
        counts[name] = _write_counted(history, f"{folder}/{name}", name)
    store.commit(folder, {"run_ts": run_ts})
    run_checks(with_stored(m, store.read_tables(folder, MARTS)), fail_on_error=True)
    return spark.createDataFrame(sorted(counts.items()), TRANSFORM_SCHEMA)


def transform_run_job(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw_state(spark, root)
    warehouse = work_root(spark, "transform", *(f"{root}/{n}.parquet" for n in TABLES))
    run_ts = dt.datetime.combine(raw.carts.agg(F.max("date")).first()[0] or dt.date(1900, 1, 1),
                                 dt.time(6, 0))
    return transform_run(spark, raw, warehouse, run_ts)


# ---- daily run --------------------------------------------------------------

STAGES = ["land", "load", "snapshot", "build", "test", "export"]
DAILY_SCHEMA = "stage string, position int, status string"


class StageFailed(RuntimeError):
    pass


@dataclass
class DailyRun:
    """One landing day end to end; stages stop at the first failure.

    Roots: ``raw_root`` holds the raw tables before the run (read when the
    warehouse has no loaded state yet), ``feeds`` are the landed feeds,
    ``warehouse`` keeps the raw state, models, fact and histories between
    runs, ``landing_root`` the landed JSON and ``export_root`` the CSV exports.
    The day is loaded from its landed files, and the checks and exports read
    the stored models.  Once the checks have passed on whole models, later runs
    check the rows that they change; after a failure the next run checks all again.
    ``full_refresh`` rebuilds the sales fact from scratch and checks all.
    """

    spark: SparkSession
    raw_root: str
    feeds: dict[str, DataFrame]
    warehouse: str
    landing_root: str
    export_root: str
    full_refresh: bool = False

    def __post_init__(self):
        self.store = StateStore(self.spark, self.warehouse)

    def _current(self) -> dict:
        """What the last complete run left: the raw tables, histories and models, by their folders."""
        path = self.store.path("CURRENT")
        return json.loads(self.store.read_text(path)) if self.store.exists(path) else {}

    def _tables(self) -> RawTables:
        record = self._current().get("raw")
        return RawTables.from_record(self.spark, record) if record else RawTables.initial(self.spark, self.raw_root)

    def _history(self, name: str) -> StoredHistory:
        record = self._current().get("history")
        return StoredHistory.from_record(self.spark, record[name]) if record else StoredHistory(self.spark)

    def _fact(self) -> MonthlyFact | None:
        months = self._current().get("months")
        return None if months is None else MonthlyFact(self.spark, months)

    def stored(self, name: str) -> DataFrame:
        """A mart or history as the last complete run left it."""
        if name == "fct_sales":
            return self._fact().read()
        if name in (PRODUCT_HISTORY[0], USER_HISTORY[0]):
            return self._history(name).read()
        return self.spark.read.parquet(f"{self._current()['dimensions']}/{name}")

    def raw(self) -> RawState:
        """The raw tables as the last complete run left them."""
        return self._tables().state()

    def run(self, day: dt.date, run_ts: dt.datetime) -> list[tuple]:
        ctx: dict = {}
        steps: list[tuple[str, Callable[[], None]]] = [
            ("land", lambda: land_batches(self.feeds, self.landing_root, [day])),
            ("load", lambda: self._load(day, run_ts, ctx)),
            ("snapshot", lambda: self._snapshot(run_ts, ctx)),
            ("build", lambda: self._build(ctx)),
            ("test", lambda: self._test(ctx)),
            ("export", lambda: export_marts(ctx["models"], ctx["models"].fct_sales, self.export_root, day)),
        ]
        out = []
        failed = False
        for pos, (stage, fn) in enumerate(steps, start=1):
            if failed:
                out.append((stage, pos, "skipped"))
                continue
            try:
                fn()
                out.append((stage, pos, "ok"))
            except Exception:
                logging.getLogger(__name__).exception("stage %s failed", stage)
                failed = True
                out.append((stage, pos, "failed"))
        return out

    def _load(self, day, run_ts, ctx) -> None:
        ctx["before"] = self._tables()
        folder = self.store.new_folder("raw", f"day={day}")
        landed = read_landed_day(self.spark, self.landing_root, self.feeds, day)
        tables, report = daily_load(ctx["before"], landed, day, run_ts, folder)
        if report[0]["status"] != "loaded":
            raise StageFailed(f"landing day {day} rejected")
        ctx["loaded"] = tables.last_load()
        ctx["tables"] = tables.compacted(f"{folder}/whole")
        ctx["state"] = ctx["tables"].state()
        ctx["models"] = build_models(ctx["state"])

    def _snapshot(self, run_ts, ctx) -> None:
        m: Models = ctx["models"]
        folder = self.store.new_folder("history", f"run={run_ts:%Y%m%dT%H%M%S}")
        ctx["history"] = {
            name: self._history(name).after(current, key, tracked, run_ts, f"{folder}/{name}").record()
            for (name, key, tracked), current in ((PRODUCT_HISTORY, m.stg_products), (USER_HISTORY, m.stg_users))}

    def _build(self, ctx) -> None:
        m: Models = ctx["models"]
        folder = self.store.new_folder("models", "build")
        fact = self._fact()
        # Without any earlier sale there is nothing to keep: the first fact is built whole.
        if self.full_refresh or (fact is None and not ctx["before"].rows()["raw_carts"]):
            fact, changes = MonthlyFact.write(m.fct_sales, f"{folder}/fct_sales"), None
        else:
            fact = fact or MonthlyFact.write(fact_of(ctx["before"].state()), f"{folder}/first")
            fact, changes = fact_step(fact, ctx["state"], f"{folder}/fct_sales")
        dimensions = {"dim_product": m.dim_product, "dim_customer": m.dim_customer}
        self.store.write_tables(f"{folder}/dimensions", dimensions)
        ctx["changes"] = changes if self._current().get("checked") else None
        # Raw tables, histories and models become current in one write.
        ctx["current"] = {"raw": ctx["tables"].record(), "history": ctx["history"], "months": fact.months, "dimensions": f"{folder}/dimensions"}
        self.store.write_text(self.store.path("CURRENT"), json.dumps(ctx["current"]))
        ctx["models"] = with_stored(m, {"fct_sales": fact.read(), **self.store.read_tables(f"{folder}/dimensions", dimensions)})

    def _test(self, ctx) -> None:
        m: Models = ctx["models"]
        if ctx["changes"] is None:
            run_checks(m)
        else:
            run_checks(changed_models(m, ctx["loaded"], ctx["changes"]), parents=m)
        self.store.write_text(self.store.path("CURRENT"), json.dumps({**ctx["current"], "checked": True}))


def check_changed_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """The check suite over the rows that loading the first loadable day changes, on top of the stored tables."""
    feeds = read_feeds(spark, root)
    day = next((d for d, loads in loadable_days(feeds) if loads), landing_days(feeds)[0])
    folder = f"{work_root(spark, 'changed-rows')}/run-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    before = RawTables.initial(spark, root)
    tables, _ = daily_load(before, feeds, day, run_time_of(day), f"{folder}/raw")
    state = tables.state()
    _, sales = fact_step(MonthlyFact.write(fact_of(before.state()), f"{folder}/first"), state, f"{folder}/fct_sales")
    whole = build_models(state)
    return check_suite(changed_models(whole, tables.last_load(), sales), parents=whole)


def daily_run(spark: SparkSession, raw_root: str, feeds: dict[str, DataFrame], day: dt.date,
              run_ts: dt.datetime, warehouse: str, landing_root: str, export_root: str) -> DataFrame:
    stages = DailyRun(spark, raw_root, feeds, warehouse, landing_root, export_root).run(day, run_ts)
    return spark.createDataFrame(stages, DAILY_SCHEMA)


def daily_run_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the first landing day of the feeds at ``root`` at 06:00 UTC of that day."""
    feeds = read_feeds(spark, root)
    day = landing_days(feeds)[0]
    work = work_root(spark, "daily-run")
    run = f"{work}/run-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    return daily_run(spark, root, feeds, day, run_time_of(day), f"{run}/warehouse", f"{run}/landing",
                     f"{run}/export")
