"""Tables kept between runs: what a step writes, what it leaves alone, and that nothing gets lost.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators.scd import open_versions, scd2_step
from tillroll.operators.upsert import upsert, upsert_stamped
from tillroll.plans.reports import order_counts, revenue_per_product
from tillroll.warehouse.fact import FACT_KEY, FACT_SCHEMA, MonthlyFact, all_new, step_changes
from tillroll.warehouse.raw import RawTables
from tillroll.warehouse.totals import Totals
from tillroll.warehouse.versions import StoredHistory

from tests.compare import rows_of


def files(folder: str) -> dict[str, float]:
    """Every data file below ``folder`` with its time."""
    return {os.path.join(d, n): os.stat(os.path.join(d, n)).st_mtime_ns for d, _, names in os.walk(folder) for n in names if n.endswith(".parquet")}


def sale(cart, product, date, customer=1, amount="5.00"):
    return (cart, customer, date and dt.date.fromisoformat(date), product, 1, amount and Decimal(amount))


def test_a_step_leaves_other_months_alone(spark):
    folder = tempfile.mkdtemp(prefix="months-")
    first = spark.createDataFrame([sale(1, 1, "2024-01-05"), sale(2, 1, "2024-02-05"), sale(2, 2, "2024-02-05"), sale(3, 1, "2024-03-05"),
                                   sale(4, 1, None)], FACT_SCHEMA)
    fact = MonthlyFact.write(first, f"{folder}/first")
    assert sorted(fact.months) == ["2024-01", "2024-02", "2024-03", "undated"]
    before = files(folder)
    # Cart 3 moves from March to April, and cart 5 is new.
    written = spark.createDataFrame([sale(3, 1, "2024-04-01", amount="7.00"), sale(5, 9, "2024-04-02")], FACT_SCHEMA)
    step_changes(fact.read(), written).write.parquet(f"{folder}/changes")
    after = fact.replaced(spark.read.parquet(f"{folder}/changes"), f"{folder}/second")
    assert rows_of(after.read().collect()) == rows_of(upsert(first, written, FACT_KEY).collect())
    assert sorted(after.months) == ["2024-01", "2024-02", "2024-04", "undated"]
    assert {after.months[m] == fact.months[m] for m in ("2024-01", "2024-02", "undated")} == {True}
    assert before.items() <= files(folder).items()
    assert after.replaced(spark.read.parquet(f"{folder}/changes").limit(0), f"{folder}/third") == after


def test_totals_equal_a_recount_after_every_step(spark):
    folder = tempfile.mkdtemp(prefix="totals-")
    draw = random.Random(3)
    # Orders change their owner, lose their amount or move to another month.
    def some_rows(n):
        owner = {c: draw.choice([1, 2, 3, None]) for c in range(12)}
        keys = {(draw.randrange(12), draw.randrange(6)) for _ in range(n)}
        return spark.createDataFrame([sale(c, p, f"2024-0{draw.randrange(1, 6)}-01", owner[c], draw.choice([None, "2.50", "-1.00", "0.00"])) for c, p in keys], FACT_SCHEMA)
    fact = some_rows(40).cache()
    totals = Totals().after(all_new(fact), f"{folder}/0")
    for step in range(1, 16):
        written = some_rows(9).cache()
        step_changes(fact, written).write.parquet(f"{folder}/changes-{step}")
        fact = spark.createDataFrame(upsert(fact, written, FACT_KEY).collect(), FACT_SCHEMA)
        totals = totals.after(spark.read.parquet(f"{folder}/changes-{step}"), f"{folder}/{step}").compacted(spark, f"{folder}/{step}/whole")
        assert rows_of(totals.revenue_by_product(spark).collect()) == rows_of(revenue_per_product(fact).collect())
        assert rows_of(totals.orders_by_customer(spark).collect()) == rows_of(order_counts(fact).collect())
    assert len(totals.products) < 12


@pytest.fixture(scope="module")
def raw_root(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    stamp = dt.datetime(2024, 2, 29)
    spark.createDataFrame([(i, f"p{i}", Decimal("1.00"), "c", "", "{}", stamp) for i in range(50)],
                          "product_id bigint, title string, price decimal(10,2), category string, description string, _src string, _ingested_at timestamp"
                          ).write.parquet(f"{root}/raw_products.parquet")
    spark.createDataFrame([(i % 40, 1, 2) for i in range(60)], "cart_id bigint, product_id bigint, quantity int").write.parquet(f"{root}/raw_cart_items.parquet")
    return root


def day_rows(spark, ids, title):
    none = {"raw_users": "user_id bigint, email string, username string, full_name string, city string, phone string, _src string",
            "raw_carts": "cart_id bigint, user_id bigint, date date, _src string"}
    return {"raw_products": spark.createDataFrame([(i, title, Decimal("2.00"), "c", "", "{}") for i in ids],
                                                  "product_id bigint, title string, price decimal(10,2), category string, description string, _src string"),
            **{name: spark.createDataFrame([], schema) for name, schema in none.items()},
            "raw_cart_items": spark.createDataFrame([(i, 1, 9) for i in ids], "cart_id bigint, product_id bigint, quantity int")}


def test_a_load_writes_only_its_own_rows(spark, raw_root):
    work = tempfile.mkdtemp(prefix="loads-")
    tables = RawTables.initial(spark, raw_root)
    assert tables.rows() == {"raw_products": 50, "raw_users": 0, "raw_carts": 0, "raw_cart_items": 40}
    expected, times = tables.state(), [dt.datetime(2024, 3, d, 6) for d in (1, 2, 3)]
    for k, ids in enumerate([range(48, 52), range(50, 53), range(0, 30)]):
        batch = day_rows(spark, ids, f"day {k}")
        tables, report = tables.load(batch, times[k], f"{work}/{k}")
        assert {r["table"]: (r["inserted"], r["updated"]) for r in report}["raw_products"] == [(2, 2), (1, 2), (0, 30)][k]
        assert spark.read.parquet(f"{work}/{k}/raw_products").count() == len(ids)
        products = upsert_stamped(expected.products, batch["raw_products"], ["product_id"], times[k])
        lines = upsert(expected.cart_items, batch["raw_cart_items"], ["cart_id", "product_id"])
        expected = expected.of({**expected.tables(), "raw_products": products, "raw_cart_items": lines})
        tables = RawTables.from_record(spark, tables.compacted(f"{work}/{k}/whole").record())
        for name, table in tables.state().tables().items():
            assert rows_of(table.collect()) == rows_of(expected.tables()[name].collect()), name
            assert table.count() == tables.rows()[name]
    # Only the last day changed enough rows for the tables to be written in full.
    assert [os.path.exists(f"{work}/{k}/whole") for k in range(3)] == [False, False, True]


def test_closed_versions_are_written_once(spark):
    folder = tempfile.mkdtemp(prefix="versions-")
    titles = [{1: "a", 2: "b"}, {1: "a", 2: "B", 3: None}, {1: "a", 2: "B", 3: "c"}, {1: "a", 2: "B", 3: "c"}]
    stored, plain = StoredHistory(spark), None
    for k, now in enumerate(titles):
        at, current = dt.datetime(2024, 3, k + 1, 6), spark.createDataFrame(list(now.items()), "id bigint, title string")
        before = files(folder)
        stored = StoredHistory.from_record(spark, stored.after(current, "id", ["title"], at, f"{folder}/{k}").record())
        plain = scd2_step(plain, current, "id", ["title"], at) if plain else open_versions(current, "id", ["title"], at)
        plain = spark.createDataFrame(plain.collect(), plain.schema)
        assert before.items() <= files(folder).items()
        assert rows_of(stored.read().select(plain.columns).collect()) == rows_of(plain.collect())
        written = spark.read.parquet(f"{folder}/{k}")
        assert written.count() == [2, 4, 4, 3][k]
    assert len(stored.closed) == 2


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_times_do_not_depend_on_the_zone_of_the_process(spark, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        at = dt.datetime(2024, 3, 1, 6)
        row = spark.createDataFrame([(1, "x")], "id bigint, title string")
        loaded = upsert_stamped(row.withColumn("_ingested_at", F.lit(None).cast("timestamp")).limit(0), row, ["id"], at)
        opened = open_versions(row, "id", ["title"], at)
        closed = scd2_step(opened, row.withColumn("title", F.lit("y")), "id", ["title"], at.replace(tzinfo=dt.timezone.utc) + dt.timedelta(days=1))
        texts = [r[0] for df, c in ((loaded, "_ingested_at"), (opened, "valid_from"), (closed, "valid_to"))
                 for r in df.where(F.col(c).isNotNull()).select(F.col(c).cast("string")).collect()]
        assert texts == ["2024-03-01 06:00:00", "2024-03-01 06:00:00", "2024-03-02 06:00:00"]
    finally:
        monkeypatch.undo()
        time.tzset()


def test_lines_are_dealt_out_by_key_before_repeats_are_removed(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    spark.createDataFrame([(1, 1, 2), (1, 1, 2), (1, 2, 2)], "cart_id bigint, product_id bigint, quantity int").write.parquet(f"{folder}/raw_cart_items.parquet")
    lines = RawTables.initial(spark, folder).layers["raw_cart_items"].read(spark)
    assert lines.count() == 2
    plan = lines._jdf.queryExecution().optimizedPlan().toString().splitlines()
    below = [plan[k + 1] for k, line in enumerate(plan) if "Aggregate [" in line]
    assert len(below) == 1 and "RepartitionByExpression [cart_id" in below[0]
