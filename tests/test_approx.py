"""Approximate reports checked against exact answers computed by DuckDB."""

from __future__ import annotations

import math

import pytest

from tests.compare import duckdb_rows
from tillroll.plans import approx
from tillroll.plans.models import model_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_customers_by_month_within_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r["month"]: (r["customers"], r["orders"])
           for r in approx.approx_customers_by_month_job(spark, root).collect()}
    _, exact = duckdb_rows(root, model_sql("""
        SELECT date_trunc('month', order_date)::DATE, count(DISTINCT customer_id), count(DISTINCT cart_id)
        FROM fct_sales WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1"""))
    assert set(got) == {m for m, _, _ in exact}
    for month, customers, orders in exact:
        est, got_orders = got[month]
        assert got_orders == orders
        bound = 1 if customers < 20 else 0.05 * customers
        assert abs(est - customers) <= bound, (month, est, customers)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_cart_value_quantiles_within_rank_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r["month"]: r for r in approx.approx_cart_value_quantiles_job(spark, root).collect()}
    _, rows = duckdb_rows(root, model_sql("""
        SELECT date_trunc('month', order_date)::DATE AS m,
               coalesce(sum(line_amount), 0)::DOUBLE AS v
        FROM fct_sales WHERE order_date IS NOT NULL GROUP BY cart_id, order_date"""))
    by_month: dict = {}
    for m, v in rows:
        by_month.setdefault(m, []).append(v)
    assert set(got) == set(by_month)
    for m, values in by_month.items():
        values.sort()
        n = len(values)
        r = got[m]
        assert r["carts"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            want_rank = math.ceil(q * n)
            slack = 0.01 * n
            # Ranks (1-based) at which the estimate occurs among sorted values.
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks, (m, col, r[col])
            assert min(abs(k - want_rank) for k in ranks) <= max(slack, 0.5) + 1e-9, (m, col)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_top_products_by_units_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    got = [tuple(r) for r in approx.approx_top_products_by_units_job(spark, root).collect()]
    _, exact = duckdb_rows(root, model_sql("""
        SELECT product_id, coalesce(sum(quantity), 0) FROM fct_sales GROUP BY product_id
        ORDER BY 2 DESC, 1"""))
    units = dict(exact)
    assert len(got) == min(20, len(exact))
    assert [r[0] for r in got] == list(range(1, len(got) + 1))
    twentieth = exact[min(20, len(exact)) - 1][1]
    listed = {p for _, p, _ in got}
    for _, p, u in got:
        assert abs(u - units[p]) <= 0.01 * units[p]
        assert units[p] >= 0.99 * twentieth
    for p, u in exact:
        if u > 1.01 * twentieth:
            assert p in listed
    est = [(-u, p) for _, p, u in got]
    assert est == sorted(est)
