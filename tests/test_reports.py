"""Models and reports compared with reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tillroll.plans import analytics, models, reports

CASES = [
    (models.stg_products_job, models.STG_PRODUCTS_SQL),
    (models.stg_users_job, models.STG_USERS_SQL),
    (models.stg_carts_job, models.STG_CARTS_SQL),
    (models.stg_cart_items_job, models.STG_CART_ITEMS_SQL),
    (models.int_customers_job, models.INT_CUSTOMERS_SQL),
    (models.int_order_items_job, models.INT_ORDER_ITEMS_SQL),
    (models.dim_product_job, models.DIM_PRODUCT_SQL),
    (models.dim_customer_job, models.DIM_CUSTOMER_SQL),
    (models.fct_sales_full_job, models.FCT_SALES_FULL_SQL),
    (models.sales_with_product_job, models.SALES_WITH_PRODUCT_SQL),
    (models.sales_with_customer_job, models.SALES_WITH_CUSTOMER_SQL),
    (reports.revenue_by_title_job, reports.REVENUE_BY_TITLE_SQL),
    (reports.top_products_by_revenue_job, reports.TOP_PRODUCTS_BY_REVENUE_SQL),
    (reports.orders_per_customer_job, reports.ORDERS_PER_CUSTOMER_SQL),
    (reports.repeat_customers_job, reports.REPEAT_CUSTOMERS_SQL),
    (reports.revenue_by_category_job, reports.REVENUE_BY_CATEGORY_SQL),
    (reports.revenue_by_city_job, reports.REVENUE_BY_CITY_SQL),
    (reports.daily_revenue_job, reports.DAILY_REVENUE_SQL),
    (reports.top_products_per_category_job, reports.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (reports.unsold_products_job, reports.UNSOLD_PRODUCTS_SQL),
    (reports.customers_without_orders_job, reports.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (reports.unknown_customer_sales_job, reports.UNKNOWN_CUSTOMER_SALES_SQL),
    (reports.high_water_mark_job, reports.HIGH_WATER_MARK_SQL),
    (analytics.customer_lifetime_value_job, analytics.CUSTOMER_LIFETIME_VALUE_SQL),
    (analytics.cohort_retention_job, analytics.COHORT_RETENTION_SQL),
    (analytics.basket_stats_by_month_job, analytics.BASKET_STATS_BY_MONTH_SQL),
    (analytics.product_pairs_job, analytics.PRODUCT_PAIRS_SQL),
    (analytics.rfm_scores_job, analytics.RFM_SCORES_SQL),
    (analytics.order_gaps_job, analytics.ORDER_GAPS_SQL),
    (analytics.new_vs_returning_job, analytics.NEW_VS_RETURNING_SQL),
    (analytics.dormant_customers_job, analytics.DORMANT_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
