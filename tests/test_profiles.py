"""Profiles of small made-up tables and feeds, with the expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

from tillroll.plans import profile
from tillroll.schemas import FEED

D1, D2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
EARLY, LATE = dt.datetime(2024, 3, 2, 1), dt.datetime(2024, 3, 2, 9)


def _feed(spark, *rows):
    return spark.createDataFrame([(d, at, r if isinstance(r, str) else json.dumps(r)) for d, at, r in rows], FEED)


def test_column_profile_counts_nulls_blanks_and_distinct_values(spark):
    long_a, long_b = "a" * 5000, "a" * 4999 + "b"
    df = spark.createDataFrame([(1, long_a), (1, long_b), (None, long_a), (2, "　\t"), (2, ""), (3, " " * 100), (3, None)],
                               "n bigint, t string")
    got = {r.column: tuple(r)[2:] for r in profile.profile_table("x", df).collect()}
    assert got == {"n": (7, 1, None, 3), "t": (7, 1, 3, 5)}
    empty = {r.column: tuple(r)[2:] for r in profile.profile_table("x", df.limit(0)).collect()}
    assert empty == {"n": (0, 0, None, 0), "t": (0, 0, 0, 0)}


def test_source_mismatch_names_the_drifted_columns(spark):
    src = json.dumps({"id": 1, "title": "Mug", "price": 1.005, "category": None})
    df = spark.createDataFrame([(1, "Mug", "1.01", None, "", src), (2, "Cup", "1.00", None, "", src)],
                               "product_id bigint, title string, price string, category string, description string, _src string")
    got = profile.src_mismatch(df.withColumn("price", df.price.cast("decimal(10,2)"))).collect()
    assert [tuple(r) for r in got] == [(2, True, True, False, False)]


def test_feed_profiles(spark):
    def cart(id_, date, **more):
        return {"id": id_, "userId": 1, "date": date, "products": [], **more}
    carts = _feed(spark, (D1, EARLY, cart(1, "2024-02-20", coupon="X")), (D1, EARLY, cart(2, "2024-03-01")), (D1, EARLY, cart(3, "")),
                  (D2, EARLY, cart(9, "2024-01-01", old=1)), (D2, LATE, cart(4, "2024-03-05", coupon="Y", gift=True)),
                  (D2, LATE, '{"id": 5, "user'), (D2, LATE, '{"id": 6, "user'))
    lag = {r.land_date: tuple(r)[1:] for r in profile.cart_arrival_lag(carts).collect()}
    assert lag == {D1: (2, 1, 0, 10), D2: (1, 0, 1, -3)}
    fields = {tuple(r) for r in profile.unexpected_fields({"carts": carts}).collect()}
    assert fields == {("carts", "coupon", 2, D1, D2), ("carts", "gift", 1, D2, D2)}
    days = {tuple(r) for r in profile.feed_day_summary({"carts": carts}).collect()}
    assert days == {("carts", D1, 1, 3, 0, 0), ("carts", D2, 2, 3, 1, 2)}
