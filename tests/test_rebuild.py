"""The warehouse rebuilt from landed files against a day-by-day replay over empty tables."""

from __future__ import annotations

import tempfile

from tests.compare import rows_of
from tillroll.plans import rebuild
from tillroll.plans.history import FACT_COLUMNS
from tillroll.plans.load import flatten_day, loadable_days, run_time_of
from tillroll.plans.models import build_models
from tillroll.plans.runs import land_batches
from tillroll.sources.tables import read_feeds
from tillroll.warehouse.raw import RawTables



def test_rebuilt_tables_equal_loads_one_by_one(spark, sf001):
    feeds = read_feeds(spark, sf001)
    days = loadable_days(feeds)[:8]  # one of them is rejected
    work = tempfile.mkdtemp(prefix="rebuild-")
    land_batches(feeds, f"{work}/landing", [d for d, _ in days])
    fact, plan = rebuild.rebuild(spark, f"{work}/landing", f"{work}/warehouse")
    assert plan == days and {ok for _, ok in days} == {True, False}
    tables = RawTables.initial(spark, f"{work}/nothing")
    for day, loads in days:
        if loads:
            tables, _ = tables.load(flatten_day(feeds, day).tables(), run_time_of(day), f"{work}/{day}")
    assert rows_of(fact.collect()) == rows_of(build_models(tables.state()).fct_sales.select(*FACT_COLUMNS).collect())


def test_missing_landing_folders_fail(spark):
    assert rebuild.main(["--landing", tempfile.mkdtemp(prefix="rebuild-"), "--warehouse", tempfile.mkdtemp(prefix="rebuild-")]) == 1
