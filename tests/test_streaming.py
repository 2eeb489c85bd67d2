"""Streams over landed feed files, checked against a plain Python fold.

The inputs are the first landing days of the odd tables (nulls, repeated
rows, superseded landings), written as parquet files into a fresh inbox.
The expected results fold the days in order in Python, using the library's
record flattening and validation; the stream machinery (superseding,
ordering, upserts, restart) is what is under test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tillroll.operators.flatten import explode_cart_items, flatten_carts, flatten_products
from tillroll.operators.validate import classify
from tillroll.sources.tables import read_table
from tillroll.streaming.carts import carts_by_order_date, ingest_cart_stream
from tillroll.streaming.products import stream_new_records

DAYS = 6


def _first_days(spark, root, feed):
    df = read_table(spark, root, feed)
    days = sorted({r[0] for r in df.select("land_date").distinct().collect()})[:DAYS]
    return df.where(F.col("land_date").isin(days)).select("land_date", "landed_at", "body")


def _latest_batches(rows):
    """{day: [rows of its latest landing]} from collected feed rows."""
    latest = {}
    for r in rows:
        latest[r["land_date"]] = max(latest.get(r["land_date"], r["landed_at"]), r["landed_at"])
    out = {}
    for r in rows:
        if r["landed_at"] == latest[r["land_date"]]:
            out.setdefault(r["land_date"], []).append(r)
    return dict(sorted(out.items()))


def _expected_carts(spark, root, feed_rows):
    carts = {r["cart_id"]: tuple(r) for r in read_table(spark, root, "raw_carts").collect()}
    items = {(r["cart_id"], r["product_id"]): tuple(r)
             for r in read_table(spark, root, "raw_cart_items").distinct().collect()}
    schema = "land_date date, landed_at timestamp, body string"
    rejected = set()
    for day, rows in _latest_batches(feed_rows).items():
        batch = spark.createDataFrame([(r["land_date"], r["landed_at"], r["body"]) for r in rows], schema)
        if classify(batch, "carts").where(F.col("reason").isNotNull()).count():
            rejected.add(day)
            continue
        at = rows[0]["landed_at"]
        for c in flatten_carts(batch).collect():
            carts[c["cart_id"]] = (c["cart_id"], c["user_id"], c["date"], c["_src"], at)
        for i in explode_cart_items(batch).collect():
            items[(i["cart_id"], i["product_id"])] = tuple(i)
    return carts, items, rejected


def _write_inbox(df, inbox, part):
    df.write.mode("overwrite").parquet(os.path.join(inbox, part))


def _as_utc_naive(t):
    if t is not None and t.tzinfo is not None:
        return t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


@pytest.fixture(scope="module")
def cart_feed(spark, odd):
    return _first_days(spark, odd, "feed_carts").cache()


def test_cart_stream_equals_day_by_day_fold_and_survives_restart(spark, odd, cart_feed):
    run = tempfile.mkdtemp(prefix="stream-carts-")
    inbox, work = os.path.join(run, "inbox"), os.path.join(run, "work")
    times = sorted({r[0] for r in cart_feed.select("landed_at").distinct().collect()})
    cut = times[len(times) // 2]
    # The first half of the landings, then a stop, then the rest under the same work folder.
    _write_inbox(cart_feed.where(F.col("landed_at") < cut), inbox, "part=1")
    ingest_cart_stream(spark, odd, inbox, work, files_per_batch=1)
    _write_inbox(cart_feed.where(F.col("landed_at") >= cut), inbox, "part=2")
    sink = ingest_cart_stream(spark, odd, inbox, work, files_per_batch=1)
    state = sink.current()

    want_carts, want_items, want_rejected = _expected_carts(spark, odd, cart_feed.collect())
    reported = sink.rejections()
    assert ({r[0] for r in reported.select("land_date").distinct().collect()} if reported else set()) == want_rejected
    got_carts = {r["cart_id"]: (r["cart_id"], r["user_id"], r["date"], r["_src"], _as_utc_naive(r["_ingested_at"]))
                 for r in state["raw_carts"].collect()}
    want_carts = {k: v[:4] + (_as_utc_naive(v[4]),) for k, v in want_carts.items()}
    assert state["raw_carts"].count() == len(want_carts)
    assert got_carts == want_carts
    got_items = {(r["cart_id"], r["product_id"]): tuple(r) for r in state["raw_cart_items"].collect()}
    assert state["raw_cart_items"].count() == len(want_items)
    assert got_items == want_items


def test_carts_by_order_date_counts_latest_version(spark):
    carts = spark.createDataFrame(
        [(1, 10, dt.date(2024, 1, 1)), (2, 10, dt.date(2024, 1, 1)), (3, 11, None), (4, 12, dt.date(2024, 1, 2))],
        "cart_id bigint, user_id bigint, date date")
    items = spark.createDataFrame(
        [(1, 100, 2), (1, 100, 2), (1, 101, None), (2, 100, 5), (3, 100, 7)],
        "cart_id bigint, product_id bigint, quantity int")
    got = {r["order_date"]: (r["carts"], r["units"]) for r in carts_by_order_date(carts, items).collect()}
    # Cart 4 has no lines; cart 3 is undated; the exact copy of a line counts once.
    assert got == {dt.date(2024, 1, 1): (2, 7), dt.date(2024, 1, 2): (1, 0)}


def test_new_product_records_match_python_fold(spark, odd):
    feed = _first_days(spark, odd, "feed_products")
    run = tempfile.mkdtemp(prefix="stream-products-")
    _write_inbox(feed, os.path.join(run, "inbox"), "part=1")
    got = {(r["product_id"], r["land_date"]): r["first"]
           for r in stream_new_records(spark, os.path.join(run, "inbox"), os.path.join(run, "work")).collect()}

    schema = "land_date date, landed_at timestamp, body string"
    seen_versions, seen_ids, want = {}, set(), {}
    for day, rows in _latest_batches(feed.collect()).items():
        batch = spark.createDataFrame([(r["land_date"], r["landed_at"], r["body"]) for r in rows], schema)
        day_versions = {}
        for p in flatten_products(batch).collect():
            if p["product_id"] is None:
                continue
            version = (p["title"], p["price"], p["category"], p["description"])
            day_versions.setdefault(p["product_id"], set()).add(version)
        for pid, versions in day_versions.items():
            if any(v not in seen_versions.get(pid, set()) for v in versions):
                want[(pid, day)] = pid not in seen_ids
        for pid, versions in day_versions.items():
            seen_versions.setdefault(pid, set()).update(versions)
            seen_ids.add(pid)
    assert got == want


def test_cart_stream_relanding_of_an_earlier_day_rebuilds_later_days(spark, sf001):
    # The first landing days of these tables are valid, so every day changes the state.
    cart_feed = _first_days(spark, sf001, "feed_carts")
    run = tempfile.mkdtemp(prefix="stream-relanded-")
    inbox, work = os.path.join(run, "inbox"), os.path.join(run, "work")
    days = sorted({r[0] for r in cart_feed.select("land_date").distinct().collect()})
    # All landings in one micro-batch, then a later landing of the second day.
    _write_inbox(cart_feed, inbox, "part=1")
    ingest_cart_stream(spark, sf001, inbox, work)
    again = (cart_feed.where(F.col("land_date") == F.lit(days[1]))
             .withColumn("landed_at", F.col("landed_at") + F.expr("INTERVAL 1 DAY")))
    _write_inbox(again, inbox, "part=2")
    state = ingest_cart_stream(spark, sf001, inbox, work).current()
    want_carts, want_items, rejected = _expected_carts(spark, sf001, cart_feed.collect() + again.collect())
    assert days[1] not in rejected
    got_carts = {r["cart_id"]: (r["cart_id"], r["user_id"], r["date"], r["_src"], _as_utc_naive(r["_ingested_at"]))
                 for r in state["raw_carts"].collect()}
    assert got_carts == {k: v[:4] + (_as_utc_naive(v[4]),) for k, v in want_carts.items()}
    assert {(r["cart_id"], r["product_id"]): tuple(r) for r in state["raw_cart_items"].collect()} == want_items
