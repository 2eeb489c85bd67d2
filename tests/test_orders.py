"""Carts and lines in buckets."""

from __future__ import annotations

from tillroll.plans.orders import bucket_count


def test_buckets_stay_small_as_tables_grow():
    assert bucket_count(0) == bucket_count(1) == 1
    assert max(rows / bucket_count(rows) for rows in (3_000_000, 28_000_000, 170_000_000)) <= 4_000_000
