"""Global ranks compared with sorted order in Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tillroll.operators import ranking


def _rows(seed, n=300):
    rng = random.Random(seed)
    # A hot value holds a third of the rows.
    return [(i, 7 if i % 3 == 0 else rng.randint(0, 40)) for i in range(n)]


def test_with_position_matches_sorted_order(spark):
    rows = _rows(1)
    df = spark.createDataFrame(rows, "id bigint, v int").repartition(5)
    got = {r.id: r.rank for r in ranking.with_position(df, [F.col("v").desc(), F.col("id").asc()]).collect()}
    want = {id_: pos for pos, (id_, _) in enumerate(sorted(rows, key=lambda t: (-t[1], t[0])), start=1)}
    assert got == want


@pytest.mark.parametrize("ascending", [True, False])
def test_strictly_before_count_matches_python(spark, ascending):
    rows = _rows(2) + [(1000, None), (1001, None)]
    df = spark.createDataFrame(rows, "id bigint, v int").repartition(4)
    got = {r.id: r.before for r in ranking.strictly_before_count(df, "v", ascending, "before").collect()}

    def earlier(a, b):
        # NULL first when ascending, last when descending.
        if ascending:
            return (a is None and b is not None) or (a is not None and b is not None and a < b)
        return (a is not None and b is None) or (a is not None and b is not None and a > b)

    want = {i: sum(1 for _, w in rows if earlier(w, v)) for i, v in rows}
    assert got == want
