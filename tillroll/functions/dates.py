"""Date expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def cut_date(text: Column) -> Column:
    """First ten characters read as yyyy-MM-dd, without time-zone shift.

    Empty or missing text gives NULL; so does text that is not a real date
    (validation rejects such records before a load).
    """
    head = F.nullif(F.substring(text, 1, 10), F.lit(""))
    return F.when(F.length(head) == 10, F.try_to_date(head, "yyyy-MM-dd"))


def month_start(d: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(d, "month")


def moment(value: dt.datetime) -> Column:
    """A fixed moment as TIMESTAMP_NTZ; a value without a zone is UTC, whatever zone the process runs in."""
    if value.tzinfo:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")
