"""Run one landing day as a process.

``python -m tillroll.daily --day 2024-03-01 --tables T --warehouse W --landing L --export E``
prints one line per stage and exits with 1 when a stage fails, so that a
scheduler sees the failure.
"""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Sequence

from tillroll.plans.load import run_time_of
from tillroll.plans.runs import DailyRun
from tillroll.session import build_session
from tillroll.sources.tables import read_feeds


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll.daily", description="Run one landing day end to end.")
    parser.add_argument("--day", type=dt.date.fromisoformat, required=True, help="landing day, YYYY-MM-DD")
    parser.add_argument("--run-time", type=dt.datetime.fromisoformat, help="load time in UTC (default: 06:00 of the day)")
    parser.add_argument("--tables", required=True, help="folder of the feeds and of the raw tables before the first run")
    parser.add_argument("--warehouse", required=True, help="folder of the state kept between runs")
    parser.add_argument("--landing", required=True, help="folder of the landed JSON")
    parser.add_argument("--export", required=True, help="folder of the CSV exports")
    parser.add_argument("--full-refresh", action="store_true", help="rebuild the sales fact from scratch")
    a = parser.parse_args(argv)
    spark = build_session("tillroll-daily")
    run = DailyRun(spark, a.tables, read_feeds(spark, a.tables), a.warehouse, a.landing, a.export, a.full_refresh)
    stages = run.run(a.day, a.run_time or run_time_of(a.day))
    for stage, position, status in stages:
        print(position, stage, status)
    return int(any(status != "ok" for _, _, status in stages))


if __name__ == "__main__":
    raise SystemExit(main())
