"""Many landing days in one pass give what one day after the other gives. All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tests.compare import rows_of
from tests.test_warehouse import day_rows, raw_root
from tillroll.plans.history import fact_of, fact_step, high_water_mark_value
from tillroll.plans.load import run_time_column, run_time_of
from tillroll.sources.tables import RawState
from tillroll.warehouse.fact import CHANGES_SCHEMA, MonthlyFact
from tillroll.warehouse.raw import RawTables
from tillroll.warehouse.steps import all_step_changes, net_changes, versions

CARTS, LINES, PRODUCTS = "cart_id bigint, user_id bigint, date date", "cart_id bigint, product_id bigint, quantity int", "product_id bigint, price decimal(10,2)"
DAYS = [dt.date(2024, 3, d) for d in (1, 2, 4, 5, 6)]


def test_all_steps_at_once_equal_one_after_the_other(spark):
    draw, folder = random.Random(5), tempfile.mkdtemp(prefix="steps-")

    def some(n, near):
        """Carts near a day, some undated; lines of any cart, also of carts and products that come later or never."""
        date = lambda: draw.choice([None, *(near + dt.timedelta(days=k) for k in (-9, -1, 0, 0, 1, 2))])
        return ({(c,): (draw.choice([1, 2, None]), date()) for c in draw.sample(range(14), n)},
                {(draw.randrange(14), draw.randrange(6)): (draw.choice([1, 2, None]),) for _ in range(2 * n)},
                {(p,): (draw.choice([None, Decimal("1.50"), Decimal("2.00")]),) for p in draw.sample(range(6), 2)})

    def frames(tables, day=None):
        rows = [spark.createDataFrame([k + v for k, v in t.items()], s) for t, s in zip(tables, (CARTS, LINES, PRODUCTS))]
        return [r.withColumn("land_date", F.lit(day)) for r in rows] if day else rows

    first, batches = some(5, dt.date(2024, 2, 28)), [some(5, day) for day in DAYS]
    loaded = [frames(b, day) for b, day in zip(batches, DAYS)]
    stamp = F.lit(None).cast("timestamp").alias("_ingested_at")

    def state(tables):
        carts, lines, products = frames(tables)
        return RawState(products.select("*", F.lit("t").alias("title"), F.lit("c").alias("category"), stamp), None, carts.select("*", stamp), lines, True)

    # build_models needs users as well; none of the sales depend on them.
    users = spark.createDataFrame([], "user_id bigint, email string, username string, full_name string, city string, _ingested_at timestamp")
    begin = state(first)
    fact = start = MonthlyFact.write(fact_of(RawState(begin.products, users, begin.carts, begin.cart_items)), f"{folder}/first")
    now, expected = first, []
    for k, (batch, day) in enumerate(zip(batches, DAYS)):
        now = tuple({**old, **new} for old, new in zip(now, batch))
        fact, changes = fact_step(fact, state(now), f"{folder}/{k}")
        expected += changes.select(F.lit(day).alias("land_date"), "*").collect()

    parts = [versions(f, all_days, f.columns) for f, all_days in zip(frames(first), (a.union(b).union(c).union(d).union(e) for a, b, c, d, e in zip(*loaded)))]
    all_step_changes(*parts, high_water_mark_value(start.read()), DAYS).write.parquet(f"{folder}/changes")
    got = spark.read.schema(f"land_date date, {CHANGES_SCHEMA}").parquet(f"{folder}/changes")
    assert len(expected) > 20 and {r.action for r in expected} == {"inserted", "replaced"}
    assert rows_of(got.collect()) == rows_of(expected)
    assert rows_of(start.replaced(net_changes(got), f"{folder}/last").read().collect()) == rows_of(fact.read().collect())


def test_days_loaded_in_one_pass_equal_single_loads(spark, raw_root):
    work, days = tempfile.mkdtemp(prefix="days-"), DAYS[:3]
    batches = [day_rows(spark, ids, f"day {k}") for k, ids in enumerate([range(48, 52), range(50, 53), range(0, 30)])]
    single, each = RawTables.initial(spark, raw_root), []
    for k, day in enumerate(days):
        single, _ = single.load(batches[k], run_time_of(day), f"{work}/{k}")
        each.append(single)
    together = {name: None for name in batches[0]}
    for name in together:
        a, b, c = (batch[name].withColumn("land_date", F.lit(day)) for batch, day in zip(batches, days))
        together[name] = a.union(b).union(c)
    got = RawTables.initial(spark, raw_root).load_days(together, days, run_time_column("land_date"), f"{work}/all")
    for one, other in zip(got, each):
        assert one.rows() == other.rows()
        for name, table in one.state().tables().items():
            assert rows_of(table.collect()) == rows_of(other.state().tables()[name].collect()), name
