"""Odd field values of delivered records, and running a day more than once."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions.json import integral_field, parsed_body, price_field
from tillroll.plans.load import loadable_days, run_time_of
from tillroll.plans.runs import DailyRun
from tillroll.sources.tables import read_feeds


@pytest.mark.parametrize("text, price, whole", [
    ("1.00499999999", Decimal("1.00"), None), ("1.005", Decimal("1.01"), None), ("true", None, None),
    ('"12d"', None, None), ('"12.5"', Decimal("12.50"), None), ("100000000", None, 100000000), ("7", Decimal("7.00"), 7),
])
def test_numbers_are_read_once_and_exactly(spark, text, price, whole):
    row = (spark.createDataFrame([(f'{{"x": {text}}}',)], "body string").select(parsed_body(F.col("body")).alias("v"))
           .select(price_field(F.col("v"), "$.x"), integral_field(F.col("v"), "$.x")).first())
    assert tuple(row) == (price, whole)


def test_a_day_can_run_again_and_after_a_failure(spark, sf001, monkeypatch):
    feeds = read_feeds(spark, sf001)
    day = next(d for d, valid in loadable_days(feeds) if valid)
    roots = [tempfile.mkdtemp(prefix="daily-") for _ in range(3)]
    run = DailyRun(spark, sf001, feeds, *roots)
    assert {s for _, _, s in run.run(day, run_time_of(day))} == {"ok"}
    counts = lambda: [t.count() for t in run.raw().tables().values()] + [run.stored("fct_sales").count()]
    before = counts()
    with monkeypatch.context() as patch:
        patch.setattr(DailyRun, "_build", lambda self, ctx: 1 / 0)
        assert [s for _, _, s in run.run(day, run_time_of(day))] == ["ok", "ok", "ok", "failed", "skipped", "skipped"]
    assert counts() == before
    assert {s for _, _, s in run.run(day, run_time_of(day) + dt.timedelta(hours=1))} == {"ok"}
    assert counts() == before
