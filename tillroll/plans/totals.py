"""Reports from totals that every landing day brings up to date, without reading the sales fact again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.history import FactReplay, fact_inputs, fact_replay
from tillroll.plans.models import build_models
from tillroll.plans.reports import named_orders, ranked_repeats, title_revenue
from tillroll.sources.statestore import StateStore, work_root
from tillroll.warehouse.fact import all_new
from tillroll.warehouse.totals import Totals


class TotalsReplay:
    """The totals of the first fact, brought up to date with what the steps of a :class:`FactReplay` changed; resumable."""

    def __init__(self, spark: SparkSession, steps: FactReplay, work: str):
        self.spark = spark
        self.steps = steps
        self.store = StateStore(spark, work)

    def run(self) -> Totals:
        self.steps.run()
        return self._updated("last", self.steps.changes_with_old())

    def after(self, day) -> Totals:
        """The totals as they were after a loaded day, after :meth:`run`."""
        return self._updated(f"day={day}", self.steps.changes_with_old().where(F.col("land_date") <= F.lit(day).cast("date")))

    def _updated(self, key: str, changes: DataFrame) -> Totals:
        """The first totals with ``changes`` on top. Old and new values of a sale cancel out, so many steps count like one."""
        first = self._stored("first", Totals(), all_new(self.steps.first().read()))
        return self._stored(key, first, changes)

    def _stored(self, key: str, before: Totals, changes: DataFrame) -> Totals:
        done = self.store.records()
        if key not in done:
            folder = self.store.new_folder("totals", key)
            done[key] = before.after(changes, folder).compacted(self.spark, f"{folder}/whole").record()
            self.store.record(key, done[key])
        return Totals.from_record(done[key])


def totals_replay(spark: SparkSession, root: str) -> TotalsReplay:
    return TotalsReplay(spark, fact_replay(spark, root), work_root(spark, "kept-totals", *fact_inputs(root)))


def current_revenue_by_title_job(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per title after every landing day, from the totals kept per product."""
    replay = totals_replay(spark, root)
    totals = replay.run()
    products = build_models(replay.steps.loads.final_state()).dim_product
    return title_revenue(totals.revenue_by_product(spark), products)


def current_repeat_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Customers with two or more orders after every landing day, from the orders kept per customer."""
    replay = totals_replay(spark, root)
    totals = replay.run()
    customers = build_models(replay.steps.loads.final_state()).dim_customer
    return ranked_repeats(named_orders(totals.orders_by_customer(spark), customers))
