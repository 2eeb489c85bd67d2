"""Landing, export, daily load and catch-up replay: round trips and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from tillroll.plans.load import (Replay, caught_up_state, daily_load, loadable_days, read_initial_state,
                                 run_time_of)
from tillroll.plans.models import build_models
from tillroll.plans.runs import export_marts, land_batches, read_landed
from tillroll.sources.feeds import all_batches
from tillroll.sources.tables import read_feeds, read_raw_state
from tillroll.warehouse.raw import RawTables


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_landed_json_round_trips_and_rerun_replaces_one_day(spark, odd):
    feeds = read_feeds(spark, odd)
    root = tempfile.mkdtemp(prefix="landing-")
    land_batches(feeds, root)
    landed = read_landed(spark, root, feeds.keys())
    first = _rows(landed)
    for entity, feed in feeds.items():
        want = _rows(all_batches(feed).select("land_date", "body"))
        got = _rows(landed.where(F.col("entity") == entity).select("land_date", "body"))
        assert got == want, entity
    # A rerun of one day rewrites only that day's folder.
    day = sorted({r[0] for r in feeds["carts"].select("land_date").distinct().collect()})[0]
    land_batches(feeds, root, [day])
    again = read_landed(spark, root, feeds.keys())
    assert _rows(again) == first


def test_csv_export_round_trips(spark, odd):
    raw = read_raw_state(spark, odd)
    m = build_models(raw)
    root = tempfile.mkdtemp(prefix="export-")
    report = export_marts(m, m.fct_sales, root, dt.date(2024, 3, 31))
    marts = {"dim_product": m.dim_product, "dim_customer": m.dim_customer, "fct_sales": m.fct_sales}
    for name, path, rows in report:
        assert path == os.path.join(root, "run_date=2024-03-31", f"analytics_{name}")
        df = marts[name]
        back = (spark.read.option("header", "true").option("multiLine", "true").option("quote", '"').option("escape", '"')
                .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
                .schema(df.schema).csv(path))
        assert rows == df.count()
        assert back.columns == df.columns
        assert _rows(back) == _rows(df), name


def test_rejected_day_leaves_state(spark, odd):
    feeds = read_feeds(spark, odd)
    rejected = [d for d, ok in loadable_days(feeds) if not ok]
    assert rejected
    state = read_initial_state(spark, odd)
    before = {n: _rows(t.distinct()) for n, t in state.tables().items()}
    work = tempfile.mkdtemp(prefix="load-")
    same, report = daily_load(RawTables.initial(spark, odd), feeds, rejected[0], run_time_of(rejected[0]),
                              os.path.join(work, "rejected"))
    assert all(r["status"] == "rejected" for r in report)
    assert {n: _rows(t) for n, t in same.state().tables().items()} == before
    assert not os.path.exists(os.path.join(work, "rejected"))


def test_loaded_day_upserts_all_tables(spark, sf001):
    feeds = read_feeds(spark, sf001)
    plan = loadable_days(feeds)
    work = tempfile.mkdtemp(prefix="load-")
    day = next(d for d, ok in plan if ok)
    loaded, report = daily_load(RawTables.initial(spark, sf001), feeds, day, run_time_of(day), os.path.join(work, "loaded"))
    new = loaded.state()
    assert {r["status"] for r in report} == {"loaded"}
    by_table = {r["table"]: r for r in report}
    for name, table in new.tables().items():
        r = by_table[name]
        assert r["rows_after"] == table.count()
        assert r["rows_after"] >= r["rows_before"]
    assert new.carts.select("cart_id").distinct().count() == new.carts.count()


def test_replay_resumes_after_stop(spark, sf001):
    feeds = read_feeds(spark, sf001)
    base = tempfile.mkdtemp(prefix="replay-")
    whole = Replay(spark, sf001, feeds, os.path.join(base, "whole"))
    whole.run()
    stopped = Replay(spark, sf001, feeds, os.path.join(base, "stopped"))
    stopped.run(stop_after=4)
    assert len(stopped.store.records()) == 4
    # A new process picks up the same work folder and finishes the remaining days.
    resumed = Replay(spark, sf001, feeds, os.path.join(base, "stopped")).run()
    assert len(resumed) == len(loadable_days(feeds))
    for a, b in zip(whole.final_state().tables().values(), stopped.final_state().tables().values()):
        assert _rows(a) == _rows(b)
    # The one-pass catch-up equals the day-by-day replay.
    for a, b in zip(whole.final_state().tables().values(), caught_up_state(spark, sf001).tables().values()):
        assert a.schema == b.schema
        assert _rows(a) == _rows(b)
