"""Audits and recommendations against reference SQL, plain laws and small tables made up for these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, rows_of
from tillroll.operators.upsert import upsert
from tillroll.operators.validate import validate_feeds
from tillroll.plans import audits, history, load, recommend
from tillroll.plans.load import loadable_days, read_initial_state
from tillroll.sources.tables import read_feeds


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_removed_lines_equal_sql(spark, request, tables):
    root = request.getfixturevalue(tables)
    assert_same(audits.removed_cart_lines_job(spark, root), root, audits.REMOVED_CART_LINES_SQL)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_recommendations_equal_sql(spark, request, tables):
    root = request.getfixturevalue(tables)
    assert_same(recommend.product_recommendations_job(spark, root), root, recommend.PRODUCT_RECOMMENDATIONS_SQL)


def test_recommendations_do_not_depend_on_how_partners_are_found(spark, sf001):
    fact = history.fact_of(read_initial_state(spark, sf001)).cache()
    by_list, mixed, by_join = (rows_of(recommend.product_recommendations(fact, many=many).collect()) for many in (1000, 8, 0))
    assert by_list and by_list == mixed == by_join


def test_sales_take_the_price_of_their_day(spark):
    at = lambda day, hour=6: dt.datetime(2024, 3, day, hour)
    versions = spark.createDataFrame([(1, at(1, 0), Decimal("1.00")), (1, at(3), Decimal("2.00")), (1, at(5), None)],
                                     "product_id bigint, valid_from timestamp_ntz, price decimal(10,2)")
    days = [dt.date(2023, 1, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3), dt.date(2024, 3, 5), None]
    fact = spark.createDataFrame([(i, 1, d, 3, Decimal("6.00")) for i, d in enumerate(days)],
                                 "cart_id bigint, product_id bigint, order_date date, quantity int, line_amount decimal(21,2)")
    got = {r.cart_id: (r.order_price, r.order_amount) for r in audits.sales_at_order_price(fact, versions).collect()}
    one, two, none = (Decimal("1.00"), Decimal("3.00")), (Decimal("2.00"), Decimal("6.00")), (None, None)
    assert got == {0: one, 1: one, 2: two, 3: none, 4: none}


def test_daily_changes_lead_from_the_first_fact_to_the_last(spark, sf001):
    changes = history.fct_sales_by_landing_day_job(spark, sf001).cache()
    last = changes.groupBy(*history.FACT_KEY).agg(F.max_by(F.struct(*history.FACT_COLUMNS), "land_date").alias("r")).select("r.*")
    first = history.fact_of(read_initial_state(spark, sf001)).select(*history.FACT_COLUMNS)
    assert rows_of(upsert(first, last, history.FACT_KEY).collect()) == rows_of(history.fct_sales_replay(spark, sf001).collect())
    actions = {(r.action, r.changed) for r in changes.select("action", "changed").distinct().collect()}
    assert ("inserted", False) not in actions and ("inserted", True) in actions


def test_rejected_days_are_recovered_but_for_their_invalid_records(spark, sf001):
    report = audits.recover_rejected_days(spark, sf001)
    feeds = read_feeds(spark, sf001)
    rejected = {day for day, loads in loadable_days(feeds) if not loads}
    assert {r.land_date for r in report.select("land_date").distinct().collect()} == rejected
    quarantined = report.where("outcome = 'quarantined'").select("land_date", "entity", "record_id")
    bad = validate_feeds(feeds).select("land_date", "entity", "record_id")
    assert rows_of(quarantined.collect()) == rows_of(bad.collect())
    assert rows_of(audits.recover_rejected_days(spark, sf001).collect()) == rows_of(report.collect())


@pytest.mark.parametrize("job", [audits.sales_at_order_price_job, history.late_carts_skipped_job])
def test_feeds_are_validated_once_for_all_parts_of_a_job(spark, sf001, monkeypatch, job):
    asked, found = [], load.loadable_days

    def counted(feeds):
        asked.append(1)
        return found(feeds)

    for module in (load, history, audits):
        monkeypatch.setattr(module, "loadable_days", counted)
    job(spark, sf001)
    assert len(asked) == 1
