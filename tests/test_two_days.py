"""Two made-up landing days run from an empty start: fact, histories, reports, checks and exit code.

The second day brings a changed price, a late cart, an undated cart and a cart
whose date moves; the expected rows are worked out by hand.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from decimal import Decimal

import pytest

from tillroll import daily
from tillroll.plans import history, reports
from tillroll.plans.checks import CheckFailed, check_suite, run_checks
from tillroll.plans.runs import DailyRun
from tillroll.schemas import FEED, FEEDS

D1, D2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
T1, T2 = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2)


def _cart(id_, user, date, *lines):
    return {"id": id_, "userId": user, "date": date, "products": [{"productId": p, "quantity": q} for p, q in lines]}


# Made-up records of a camping shop.
DAYS = {
    D1: {"products": [{"id": 1, "title": " Tent ", "price": 100.5, "category": "camp"},
                      {"id": 2, "title": "Mug", "price": 1.005, "category": " kitchen "},
                      {"id": 3, "title": "Lamp", "price": None, "category": ""}],
         "users": [{"id": 1, "email": "Ann@Example.COM", "username": " ann ", "name": {"firstname": "ann", "lastname": "lee"},
                    "address": {"city": "oslo"}},
                   {"id": 2}],
         "carts": [_cart(10, 1, "2024-02-01T00:00:00.000Z", (1, 2), (2, 3)), _cart(11, 1, "2024-02-03T23:30:00-08:00", (2, 1), (99, 1)),
                   _cart(12, 2, "2024-02-02", (3, 1)), _cart(13, 2, None, (2, 1)), _cart(15, 77, "2024-01-20", (1, 1))]},
    D2: {"products": [{"id": 1, "title": "Tent", "price": 120, "category": "camp"},
                      {"id": 2, "title": "Mug ", "price": 1.01, "category": "kitchen", "description": "new text"}],
         "users": [{"id": 1, "email": "ann@example.com", "username": "ann", "name": {"firstname": "ann", "lastname": "lee"},
                    "address": {"city": "rome"}}],
         "carts": [_cart(10, 1, "2024-02-01", (1, 5)), _cart(11, 1, "2024-02-03", (2, 4)), _cart(15, 77, "2024-02-04", (1, 1)),
                   _cart(16, 2, "2024-01-15", (1, 2)), _cart(17, 2, "2024-02-06", (1, 1)), _cart(18, 1, "", (2, 1))]},
}
FACT_1 = [(10, 1, "2024-02-01", 1, 2, "201.00"), (10, 1, "2024-02-01", 2, 3, "3.03"), (11, 1, "2024-02-03", 2, 1, "1.01"),
          (12, 2, "2024-02-02", 3, 1, None), (13, 2, None, 2, 1, "1.01"), (15, 77, "2024-01-20", 1, 1, "100.50")]
# Cart 10 is older than the mark and keeps its old lines; 16 came too late and 18 has no date.
FACT_2 = [(10, 1, "2024-02-01", 1, 2, "201.00"), (10, 1, "2024-02-01", 2, 3, "3.03"), (11, 1, "2024-02-03", 2, 4, "4.04"),
          (12, 2, "2024-02-02", 3, 1, None), (13, 2, None, 2, 1, "1.01"), (15, 77, "2024-02-04", 1, 1, "120.00"),
          (17, 2, "2024-02-06", 1, 1, "120.00")]


def _fact(df):
    return sorted((r.cart_id, r.customer_id, r.order_date and str(r.order_date), r.product_id, r.quantity,
                   r.line_amount and str(r.line_amount)) for r in df.collect())


@pytest.fixture(scope="module")
def tables(spark):
    """A folder that holds the feeds alone: no raw table exists before the first day."""
    root = tempfile.mkdtemp(prefix="two-days-")
    for entity, name in FEEDS.items():
        # Line breaks between JSON tokens must not split a record.
        rows = [(day, dt.datetime(day.year, day.month, day.day), json.dumps(r, indent=1))
                for day, feeds in DAYS.items() for r in feeds[entity]]
        spark.createDataFrame(rows, FEED).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="module")
def run(spark, tables):
    from tillroll.sources.tables import read_feeds
    return DailyRun(spark, tables, read_feeds(spark, tables), *(tempfile.mkdtemp(prefix="two-days-") for _ in range(3)))


def test_two_days(spark, run):
    assert {s for _, _, s in run.run(D1, T1)} == {"ok"}
    fact = run.stored("fct_sales")
    assert _fact(fact) == sorted(FACT_1, key=lambda r: r[:1] + r[3:4])
    assert history.high_water_mark_value(fact) == dt.date(2024, 2, 3)
    assert {s for _, _, s in run.run(D2, T2)} == {"ok"}
    fact = run.stored("fct_sales")
    assert _fact(fact) == FACT_2
    assert [t.count() for t in run.raw().tables().values()] == [3, 2, 8, 10]

    products = sorted((r.product_id, r.title, r.category, r.price, r.valid_from, r.valid_to)
                      for r in run.stored("products_snapshot").collect())
    assert products == [(1, "Tent", "camp", Decimal("100.50"), T1, T2), (1, "Tent", "camp", Decimal("120.00"), T2, None),
                        (2, "Mug", "kitchen", Decimal("1.01"), T1, None), (3, "Lamp", None, None, T1, None)]
    users = sorted((r.user_id, r.city, r.email, r.valid_from, r.valid_to)
                   for r in run.stored("users_snapshot").collect())
    assert users == [(1, "oslo", "ann@example.com", T1, T2), (1, "rome", "ann@example.com", T2, None), (2, None, None, T1, None)]

    top = reports.top_products_by_revenue(fact, run.stored("dim_product"))
    assert [tuple(r)[1:] for r in top.orderBy("rank").collect()] == [("Lamp", None), ("Tent", Decimal("441.00")), ("Mug", Decimal("8.08"))]
    repeat = reports.repeat_customers(fact, run.stored("dim_customer"))
    assert [tuple(r) for r in repeat.collect()] == [(1, 2, None, 3), (2, 1, "ann lee", 2)]


def test_full_refresh_takes_late_and_undated_carts(run):
    run.full_refresh = True
    assert {s for _, _, s in run.run(D2, T2 + dt.timedelta(hours=1))} == {"ok"}
    rows = {r[0]: r for r in _fact(run.stored("fct_sales"))}
    assert rows[16] == (16, 2, "2024-01-15", 1, 2, "240.00") and rows[18] == (18, 1, None, 2, 1, "1.01")
    run.full_refresh = False


def test_damaged_stored_fact_stops_the_run(run, monkeypatch):
    recent = history.recent_fact

    def damaged(*args):
        from pyspark.sql import functions as F
        return recent(*args).withColumn("cart_id", F.when(F.col("cart_id") != 17, F.col("cart_id")))
    monkeypatch.setattr(history, "recent_fact", damaged)
    assert [s for _, _, s in run.run(D2, T2 + dt.timedelta(hours=2))] == ["ok"] * 4 + ["failed", "skipped"]


def test_each_kind_of_check_can_fail(spark, run):
    from dataclasses import replace

    from pyspark.sql import functions as F

    from tillroll.plans.models import build_models
    m = build_models(run.raw())
    assert {r["status"] for r in run_checks(m)} == {"pass"}
    damaged = replace(m, stg_carts=m.stg_carts.withColumn("cart_id", F.when(F.col("cart_id") != 10, F.col("cart_id"))),
                      dim_product=m.dim_product.where("product_id <> 1").unionByName(m.dim_product.where("product_id = 2")))
    failed = {(r["check"], r["model"], r["column"]): r["failures"] for r in check_suite(damaged).collect() if r["status"] == "fail"}
    sold = m.fct_sales.where("product_id = 1").count()
    assert failed == {("not_null", "stg_carts", "cart_id"): 1, ("unique", "dim_product", "product_id"): 1,
                      ("relationships", "fct_sales", "product_id"): sold}
    with pytest.raises(CheckFailed):
        run_checks(damaged)


def test_process_exit_code(tables):
    def args(day):
        folders = [tempfile.mkdtemp(prefix="two-days-") for _ in range(3)]
        return ["--day", day, "--tables", tables, "--warehouse", folders[0], "--landing", folders[1], "--export", folders[2]]
    assert daily.main(args("2024-03-01")) == 0
    assert daily.main(args("2024-03-05")) == 1


def test_a_month_of_days_is_loaded_in_one_pass(spark):
    from tillroll.plans.load import Replay
    days = [D1 + dt.timedelta(days=k) for k in range(12)]
    # Made-up records: each day brings one cart and the same product and user.
    records = {"products": lambda k: {"id": 1, "title": "Tent", "price": k, "category": "camp"}, "users": lambda k: {"id": 1},
               "carts": lambda k: _cart(k, 1, "2024-02-01", (1, 1))}
    feeds = {entity: spark.createDataFrame([(day, dt.datetime(day.year, day.month, day.day), json.dumps(record(k))) for k, day in enumerate(days)], FEED)
             for entity, record in records.items()}
    replay = Replay(spark, tempfile.mkdtemp(prefix="month-"), feeds, tempfile.mkdtemp(prefix="month-"))
    assert [r["carts"] for r in replay.run()] == list(range(1, 13))
    assert len({r["folder"] for r in replay.store.records().values()}) == 1


def test_replay_resumes_from_an_empty_start(spark, tables):
    from tillroll.plans.load import Replay
    from tillroll.sources.tables import read_feeds
    work = tempfile.mkdtemp(prefix="two-days-")
    assert len(Replay(spark, tables, read_feeds(spark, tables), work).run(stop_after=1)) == 1
    resumed = Replay(spark, tables, read_feeds(spark, tables), work)
    last = resumed.run()[-1]
    assert [last[n] for n in ("products", "users", "carts", "cart_items")] == [3, 2, 8, 10]
    assert [t.count() for t in resumed.final_state().tables().values()] == [3, 2, 8, 10]
    with pytest.raises(FileExistsError):
        resumed.store.write_tables(last["tables"]["raw_carts"]["base"].removesuffix("/whole/raw_carts"), resumed.final_state().tables())


def test_later_runs_check_the_rows_that_they_change(spark, tables, monkeypatch):
    from tillroll.plans import runs
    from tillroll.sources.tables import read_feeds
    run = DailyRun(spark, tables, read_feeds(spark, tables), *(tempfile.mkdtemp(prefix="two-days-") for _ in range(3)))
    checked = []
    monkeypatch.setattr(runs, "run_checks", lambda m, **k: checked.append(m.fct_sales.count()) or run_checks(m, **k))
    assert {s for _, _, s in run.run(D1, T1)} == {"ok"}
    assert {s for _, _, s in run.run(D2, T2)} == {"ok"}
    assert checked == [len(FACT_1), 3]  # carts 11, 15 and 17
    recent = history.recent_fact

    def damaged(*args):
        from pyspark.sql import functions as F
        return recent(*args).withColumn("product_id", F.when(F.col("cart_id") == 17, 99).otherwise(F.col("product_id")))
    with monkeypatch.context() as patch:
        patch.setattr(history, "recent_fact", damaged)
        assert [s for _, _, s in run.run(D2, T2 + dt.timedelta(hours=1))] == ["ok"] * 4 + ["failed", "skipped"]
    # After a failure all rows are checked again, so the damage stays known.
    assert [s for _, _, s in run.run(D2, T2 + dt.timedelta(hours=2))] == ["ok"] * 4 + ["failed", "skipped"]
    assert checked[-1] == len(FACT_2) + 1


def test_a_raw_line_break_in_a_string_stays_invalid(spark, tables):
    from tillroll.plans.load import loadable_days, run_time_of
    from tillroll.sources.tables import read_feeds
    feeds = read_feeds(spark, tables)
    # Made-up damage: a line break stands unescaped inside a title.
    broken = spark.createDataFrame([(D1, T1, '{"id": 5, "title": "two\nlines", "price": 1}')], FEED)
    feeds = {**feeds, "products": feeds["products"].unionByName(broken)}
    assert dict(loadable_days(feeds)) == {D1: False, D2: True}
    run = DailyRun(spark, tables, feeds, *(tempfile.mkdtemp(prefix="two-days-") for _ in range(3)))
    assert [s for _, _, s in run.run(D1, run_time_of(D1))] == ["ok", "failed"] + ["skipped"] * 4


def test_carts_and_lines_in_buckets_join_without_a_shuffle(spark, sf001, monkeypatch):
    from contextlib import redirect_stdout
    from io import StringIO

    from tests.compare import assert_same
    from tillroll.plans import models, orders
    monkeypatch.setattr(orders, "BUCKET_ROWS", 500)
    assert assert_same(orders.fct_sales_from_buckets_job(spark, sf001), sf001, models.FCT_SALES_FULL_SQL) > 1000
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        with redirect_stdout(StringIO()) as plan:
            orders.fct_sales_from_buckets_job(spark, sf001).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "hashpartitioning(product_id" in plan.getvalue() and "hashpartitioning(cart_id" not in plan.getvalue()
