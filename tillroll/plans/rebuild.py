"""Rebuilding the whole warehouse from the landed files alone, as after the loss of all tables.

Every landing day that loads is applied to empty tables. Raw tables, both
histories, both dimensions and the sales fact are stored and checked; only then does
the record that names their folder appear, so an unfinished warehouse is never read.

``python -m tillroll.plans.rebuild --landing L --warehouse W`` prints each day's status and
exits with 1 when the rebuild fails.
"""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.flatten import flatten_products, flatten_users
from tillroll.plans.checks import run_checks
from tillroll.plans.history import FACT_COLUMNS, PRODUCT_TRACKED, USER_TRACKED, type2_history
from tillroll.plans.load import loadable_days, state_after
from tillroll.plans.models import build_models, stg_products, stg_users
from tillroll.plans.runs import land_batches, read_landed, with_stored
from tillroll.schemas import FEEDS, RAW_TABLES, empty_table
from tillroll.session import build_session
from tillroll.sources.statestore import StateStore, work_root
from tillroll.sources.tables import RawState, read_feeds


def rebuild(spark: SparkSession, landing_root: str, warehouse: str) -> tuple[DataFrame, list[tuple[dt.date, bool]]]:
    """The rebuilt sales fact, and every landing day with whether it was loaded.

    Landing folders of all three entities must exist; a missing one raises.
    Raises :class:`~tillroll.plans.checks.CheckFailed` when a check of the stored tables fails.
    """
    landed = read_landed(spark, landing_root, FEEDS)
    feeds = {entity: landed.where(F.col("entity") == entity).select("land_date", F.col("land_date").cast("timestamp").alias("landed_at"), "body")
             for entity in FEEDS}
    plan = loadable_days(feeds)
    days = F.broadcast(spark.createDataFrame([(day,) for day, loads in plan if loads], "land_date date"))  # one row per landing day
    batches = {entity: feed.join(days, "land_date") for entity, feed in feeds.items()}
    store = StateStore(spark, warehouse)
    folder = store.new_folder("rebuilt", "warehouse")
    store.write_tables(f"{folder}/raw", state_after(RawState.of({name: empty_table(spark, name) for name in RAW_TABLES}), batches).tables())
    m = build_models(RawState.of(store.read_tables(f"{folder}/raw", RAW_TABLES), lines_unique=True))

    def history(entity: str, flatten, clean, key: str, tracked: Sequence[str]) -> DataFrame:
        at = F.col("land_date").cast("timestamp") + F.expr("INTERVAL 6 HOURS")
        rows = clean(flatten(batches[entity], keep=["land_date"]).withColumn("_ingested_at", at))
        return type2_history(rows.select(key, *tracked, F.col("_ingested_at").alias("run_ts")), key, tracked)
    marts = {"dim_product": m.dim_product, "dim_customer": m.dim_customer, "fct_sales": m.fct_sales.select(*FACT_COLUMNS)}
    store.write_tables(f"{folder}/models", {
        **marts, "products_snapshot": history("products", flatten_products, stg_products, "product_id", PRODUCT_TRACKED),
        "users_snapshot": history("users", flatten_users, stg_users, "user_id", USER_TRACKED)})
    stored = store.read_tables(f"{folder}/models", marts)
    run_checks(with_stored(m, stored))
    store.record("rebuilt", {"folder": folder, "days": {str(day): "loaded" if loads else "rejected" for day, loads in plan}})
    return stored["fct_sales"], plan


def rebuild_from_landing_job(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact rebuilt from files that all days of the feeds at ``root`` are landed in first."""
    work = f"{work_root(spark, 'rebuild')}/run-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    land_batches(read_feeds(spark, root), f"{work}/landing")
    return rebuild(spark, f"{work}/landing", f"{work}/warehouse")[0]


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll.plans.rebuild", description="Rebuild the warehouse from landed files.")
    parser.add_argument("--landing", required=True, help="folder of the landed JSON")
    parser.add_argument("--warehouse", required=True, help="folder to build the warehouse in")
    a = parser.parse_args(argv)
    try:
        _, plan = rebuild(build_session("tillroll-rebuild"), a.landing, a.warehouse)
    except Exception as error:
        print("failed:", error)
        return 1
    for day, loads in plan:
        print(day, "loaded" if loads else "rejected")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
