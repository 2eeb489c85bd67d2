"""Keyed upsert, type-2 history, validation and flattening on small built rows.

Every expected value is written out by hand or computed by a plain Python
fold, so these tests do not rely on Spark agreeing with itself.
"""

from __future__ import annotations

import datetime as dt
import decimal
import random

from pyspark.sql import functions as F

from tillroll.operators.flatten import explode_cart_items, flatten_carts, flatten_products, flatten_users
from tillroll.operators.pairs import co_occurring_pairs
from tillroll.operators.scd import open_versions, scd2_step
from tillroll.operators.upsert import upsert
from tillroll.operators.validate import classify
from tillroll.plans.history import customer_changes, price_as_of, price_changes, type2_history, users_as_of
from tillroll.plans.load import latest_lines, latest_per_key

FEED = "land_date date, landed_at timestamp, body string"
DAY = dt.date(2024, 3, 1)
AT = dt.datetime(2024, 3, 1, 6, 0)


def _feed(spark, bodies):
    return spark.createDataFrame([(DAY, AT, b) for b in bodies], FEED)


def test_upsert_matches_dict_fold_on_random_batches(spark):
    rng = random.Random(7)
    schema = "a bigint, b bigint, v string"
    state = {}
    target = spark.createDataFrame([], schema)
    for step in range(4):
        rows = {}
        for _ in range(12):
            k = (rng.choice([1, 2, 3, None]), rng.choice([10, 20]))
            rows[k] = f"s{step}-{rng.randint(0, 9)}"
        batch = spark.createDataFrame([(a, b, v) for (a, b), v in rows.items()], schema)
        target = upsert(target, batch, ["a", "b"])
        for (a, b), v in rows.items():
            if a is None:
                # A NULL key never matches a stored row, so it is always inserted.
                state[("null", step, b)] = (a, b, v)
            else:
                state[(a, b)] = (a, b, v)
    got = sorted(target.collect(), key=lambda r: (r.a is None, r.a or 0, r.b, r.v))
    want = sorted(state.values(), key=lambda r: (r[0] is None, r[0] or 0, r[1], r[2]))
    assert [tuple(r) for r in got] == want
    assert target.columns == ["a", "b", "v"]


def test_upsert_keeps_target_column_order(spark):
    target = spark.createDataFrame([("x", 1)], "v string, k bigint")
    batch = spark.createDataFrame([(1, "y"), (2, "z")], "k bigint, v string")
    out = upsert(target, batch, ["k"])
    assert out.columns == ["v", "k"]
    assert sorted(tuple(r) for r in out.collect()) == [("y", 1), ("z", 2)]


def test_scd2_step_closes_changed_and_opens_new(spark):
    t0, t1 = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2, 6)
    schema = "id bigint, a string, b string"
    first = spark.createDataFrame([(1, "x", None), (2, "y", "q"), (3, "z", None)], schema)
    hist = open_versions(first, "id", ["a", "b"], t0)
    current = spark.createDataFrame([(1, "x", None), (2, "y", "r"), (4, "w", None)], schema)
    out = {(r.id, r.valid_from): r for r in scd2_step(hist, current, "id", ["a", "b"], t1).collect()}
    # 1 unchanged (null equals null), 2 changed, 3 absent and kept open, 4 new.
    assert set(out) == {(1, t0), (2, t0), (2, t1), (3, t0), (4, t1)}
    assert out[(1, t0)].valid_to is None
    assert out[(2, t0)].valid_to == t1 and out[(2, t0)].b == "q"
    assert out[(2, t1)].valid_to is None and out[(2, t1)].b == "r"
    assert out[(3, t0)].valid_to is None
    assert out[(4, t1)].updated_at == t1
    assert len({r.scd_id for r in out.values()}) == 5


def test_one_pass_history_equals_run_by_run_steps(spark):
    rng = random.Random(11)
    runs = [dt.datetime(2024, 3, d, 6) for d in range(1, 7)]
    obs = []
    for i, ts in enumerate(runs):
        for key in range(1, 6):
            if i == 0 or rng.random() < 0.5:
                obs.append((key, rng.choice(["a", "b", None]), ts))
    schema = "id bigint, t string, run_ts timestamp"
    observations = spark.createDataFrame(obs, schema)
    one_pass = type2_history(observations, "id", ["t"])

    hist = None
    for ts in runs:
        cur = spark.createDataFrame([(k, t) for k, t, r in obs if r == ts], "id bigint, t string")
        hist = open_versions(cur, "id", ["t"], ts) if hist is None else scd2_step(hist, cur, "id", ["t"], ts)
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    cols = ["id", "t", "scd_id", "updated_at", "valid_from", "valid_to"]
    assert sorted((tuple(r) for r in one_pass.select(*cols).collect()), key=repr) == \
        sorted((tuple(r) for r in hist.select(*cols).collect()), key=repr)


def test_price_lookup_and_changes(spark):
    t1, t2, t3 = (dt.datetime(2024, 3, d) for d in (1, 5, 9))
    d = decimal.Decimal
    hist = spark.createDataFrame([
        (1, "A", "c", d("10.00"), t1, t2), (1, "A", "c", d("12.00"), t2, t3), (1, "A2", "c", d("12.00"), t3, None),
        (2, "B", "c", None, t1, t2), (2, "B", "c", d("5.00"), t2, None),
    ], "product_id bigint, title string, category string, price decimal(10,2), "
       "valid_from timestamp_ntz, valid_to timestamp_ntz")
    at = {r.product_id: r.price for r in price_as_of(hist, t2).collect()}
    assert at == {1: d("12.00"), 2: d("5.00")}
    changes = sorted((r.product_id, r.changed_at, r.old_price, r.new_price, r.pct_change)
                     for r in price_changes(hist).collect())
    # The title-only change of product 1 is not a price change; NULL to 5.00 is one without a percentage.
    assert changes == [(1, t2, d("10.00"), d("12.00"), 20.0), (2, t2, None, d("5.00"), None)]


def test_classify_reports_first_reason(spark):
    # Made-up cart records, each broken in one way.
    bodies = [
        '{"id": 1, "userId": 5, "date": "2024-03-01T10:00:00Z", "products": [{"productId": 3, "quantity": 2}]}',
        'not json',
        '[1, 2]',
        '{"id": 2, "products": []}',
        '{"id": null, "userId": 5, "products": []}',
        '{"id": 3.5, "userId": 5, "products": []}',
        '{"id": 4, "userId": 5, "date": "2024-13-45", "products": []}',
        '{"id": 5, "userId": 5, "products": [{"productId": 3, "quantity": 1}, {"productId": 3, "quantity": 2}]}',
        '{"id": 6, "userId": 5, "products": []}',
        '{"id": 6, "userId": 5, "products": []}',
        '{"id": 7, "userId": 5, "products": [{"productId": 3}]}',
        '{"id": 8, "userId": "9", "products": [{"productId": "4", "quantity": 1.0}]}',
    ]
    got = {r.body: r.reason for r in classify(_feed(spark, bodies), "carts").select("body", "reason").collect()}
    assert got[bodies[0]] is None
    assert got[bodies[1]] == "malformed"
    assert got[bodies[2]] == "malformed"
    assert got[bodies[3]] == "missing_key"
    assert got[bodies[4]] == "null_key"
    assert got[bodies[5]] == "bad_type"
    assert got[bodies[6]] == "bad_date"
    assert got[bodies[7]] == "repeated_line"
    assert got[bodies[8]] == "repeated_key"
    assert got[bodies[10]] == "missing_key"
    assert got[bodies[11]] is None


def test_carts_in_plain_writing_skip_the_detailed_tests(spark):
    from tillroll.functions.json import parsed_body
    from tillroll.operators.validate import _line_texts, _sound_cart
    # Made-up carts: the first three are sound in plain writing, the others need the detailed tests.
    bodies = ['{"id": 1, "userId": 5, "date": "2024-03-01", "products": [{"productId": 3, "quantity": 2}]}',
              '{"id": 2, "userId": "5", "products": []}', '{"id": 3, "userId": 5}',
              '{"id": 4, "userId": 5, "products": [{"productId": 3, "quantity": 1.5}]}',
              '{"id": 5, "userId": true}', '{"id": 6, "userId": null}', '{"id": 7, "userId": 5, "date": "2024-02-30"}',
              '{"id": 8, "userId": 5, "products": [{"productId": 3, "quantity": 1}, {"productId": "3", "quantity": 1}]}',
              '{"id": 9, "userId": 5, "products": [{"productId": 3}]}', '{"id": 10, "userId": 5, "products": [4]}']
    v = parsed_body(F.col("body"))
    got = {r.body: r.sound for r in _feed(spark, bodies).select("body", _sound_cart(v, _line_texts(v)).alias("sound")).collect()}
    assert [got[b] for b in bodies] == [True] * 3 + [False] * 7


def test_classify_products_price(spark):
    bodies = [
        '{"id": 1, "title": "t", "price": 1.005, "category": "c"}',
        '{"id": 2, "title": "t", "price": "abc", "category": "c"}',
        '{"id": 3, "title": "t", "price": 1e12, "category": "c"}',
        '{"id": 4, "title": "t", "price": null, "category": "c"}',
    ]
    got = {r.record_id: r.reason for r in classify(_feed(spark, bodies), "products").collect()}
    assert got == {1: None, 2: "bad_type", 3: "bad_type", 4: None}


def test_flatten_products_and_users(spark):
    products = _feed(spark, [
        '{"id": 1, "title": " Bag ", "price": 2.345, "category": "x", "description": "d"}',
        '{"id": 2, "title": "Hat", "price": "-0.125", "category": "y"}',
    ])
    got = {r.product_id: (r.title, r.price, r.category, r.description)
           for r in flatten_products(products).collect()}
    # Prices are rounded half away from zero; a missing description becomes ''.
    assert got == {1: (" Bag ", decimal.Decimal("2.35"), "x", "d"),
                   2: ("Hat", decimal.Decimal("-0.13"), "y", "")}
    users = _feed(spark, [
        '{"id": 7, "email": "A@B.com", "username": "u", "name": {"firstname": "Ann", "lastname": "Lee"},'
        ' "address": {"city": "Oslo"}, "phone": "1"}',
        '{"id": 8, "name": {"firstname": "Bo"}}',
    ])
    got = {r.user_id: (r.email, r.full_name, r.city, r.phone) for r in flatten_users(users).collect()}
    assert got == {7: ("A@B.com", "Ann Lee", "Oslo", "1"), 8: (None, "Bo", None, None)}


def test_flatten_carts_and_lines(spark):
    carts = _feed(spark, [
        '{"id": 1, "userId": 5, "date": "2024-03-01T23:30:00-05:00", '
        '"products": [{"productId": 3, "quantity": 2}, {"productId": 4, "quantity": 1}]}',
        '{"id": 2, "userId": 6, "products": []}',
        '{"id": 3, "userId": 6, "date": "2024-03-02"}',
    ])
    heads = {r.cart_id: (r.user_id, r.date) for r in flatten_carts(carts).collect()}
    # The date text is cut, not converted between zones.
    assert heads == {1: (5, dt.date(2024, 3, 1)), 2: (6, None), 3: (6, dt.date(2024, 3, 2))}
    lines = sorted(tuple(r) for r in explode_cart_items(carts).collect())
    assert lines == [(1, 3, 2), (1, 4, 1)]
    assert explode_cart_items(carts).where(F.col("cart_id") == 2).count() == 0


def test_users_as_of_picks_the_version_open_at_the_moment(spark):
    t1, t2 = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 5)
    hist = spark.createDataFrame([
        (1, "ann", "Ann Lee", "a@x.com", "Oslo", t1, t2), (1, "ann", "Ann Lee", "a@x.com", "Bergen", t2, None),
        (2, "bo", None, None, None, t2, None),
    ], "user_id bigint, username string, full_name string, email string, city string, "
       "valid_from timestamp_ntz, valid_to timestamp_ntz")
    before = {r.user_id: r.city for r in users_as_of(hist, dt.datetime(2024, 3, 4, 23, 59)).collect()}
    at = {r.user_id: r.city for r in users_as_of(hist, t2).collect()}
    # A version closes at the moment the next one opens.
    assert before == {1: "Oslo"}
    assert at == {1: "Bergen", 2: None}


def test_customer_changes_lists_each_changed_field(spark):
    t1, t2, t3, t4 = (dt.datetime(2024, 3, d) for d in (1, 5, 9, 12))
    # Made-up customers for the test.
    hist = spark.createDataFrame([
        (1, "ann", "Ann Lee", "a@x.com", "Oslo", t1, t2), (1, "ann", "Ann Lee", "a@y.com", "Bergen", t2, t3),
        (1, "ann2", "Ann Lee", "a@y.com", "Bergen", t3, t4), (1, "ann2", "Ann Lee", None, "Bergen", t4, None),
        (2, "bo", None, None, None, t2, None),
    ], "user_id bigint, username string, full_name string, email string, city string, "
       "valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = sorted(tuple(r) for r in customer_changes(hist).collect())
    # The username-only version gives no row; a cleared email is a change to NULL.
    assert got == [(1, t2, "city", "Oslo", "Bergen"), (1, t2, "email", "a@x.com", "a@y.com"),
                   (1, t4, "email", "a@y.com", None)]


def _brute_pairs(rows, min_groups):
    groups: dict = {}
    for g, i in rows:
        if g is not None and i is not None:
            groups.setdefault(g, set()).add(i)
    counts: dict = {}
    for items in groups.values():
        for a in items:
            for b in items:
                if a < b:
                    counts[(a, b)] = counts.get((a, b), 0) + 1
    return {k: v for k, v in counts.items() if v >= min_groups}


def test_co_occurring_pairs_matches_brute_force_with_big_groups(spark):
    rnd = random.Random(7)
    rows = []
    # Two huge groups sharing most items, several mid-size and many small ones.
    for g in (1, 2):
        rows += [(g, i) for i in range(60) if rnd.random() < 0.9]
    for g in range(3, 8):
        rows += [(g, rnd.randrange(80)) for _ in range(15)]
    for g in range(8, 200):
        rows += [(g, rnd.randrange(40)) for _ in range(rnd.randrange(1, 6))]
    rows += [(3, 5), (3, 5), (None, 1), (4, None), (9, 9)]
    members = spark.createDataFrame(rows, "g long, i long")
    for min_groups in (1, 2, 3):
        want = _brute_pairs(rows, min_groups)
        for big_group in (2, 7, 1000):
            got = {(r.item_a, r.item_b): r.groups
                   for r in co_occurring_pairs(members, "g", "i", min_groups, big_group).collect()}
            assert got == want, (min_groups, big_group)


def test_last_rows_are_found_without_moving_texts_that_nobody_reads(spark):
    schema = "cart_id bigint, user_id bigint, _src string"
    old = spark.createDataFrame([(1, 5, "a"), (2, 6, "b"), (None, 7, "c"), (None, 7, "c")], schema)
    new = spark.createDataFrame([(1, None, "d", dt.date(2024, 3, 2)), (1, 8, None, dt.date(2024, 3, 1))], schema + ", _order date")
    last = latest_per_key(old, new, ["cart_id"])
    assert sorted(map(tuple, last.collect()), key=str) == sorted([(1, None, "d"), (2, 6, "b"), (None, 7, "c"), (None, 7, "c")], key=str)
    plan = last.where("cart_id is not null").select("cart_id", "user_id")._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan


def test_latest_lines_are_dealt_out_once_for_the_join_with_carts(spark):
    schema = "cart_id bigint, product_id bigint, quantity int"
    old = spark.createDataFrame([(1, 1, 2), (1, 1, 2), (1, 2, None), (2, 1, 4), (2, None, 5), (2, None, 5), (2, None, 6)], schema)
    new = spark.createDataFrame([(1, 1, 9, dt.date(2024, 3, 2)), (1, 1, 8, dt.date(2024, 3, 1)), (3, 1, 1, dt.date(2024, 3, 1))], schema + ", _order date")
    lines = latest_lines(old, new)
    want = [(1, 1, 9), (1, 2, None), (2, 1, 4), (2, None, 5), (2, None, 6), (3, 1, 1)]
    assert sorted(map(tuple, lines.collect()), key=str) == sorted(want, key=str)
    carts = spark.createDataFrame([(1,), (2,)], "cart_id bigint")
    plan = lines.join(carts.hint("merge"), "cart_id")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # the lines and the carts
