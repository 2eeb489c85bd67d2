"""Approximate monthly and product summaries over the sales fact.

These reports trade exactness for bounded memory where the exact answer
needs a shuffle of every distinct value: distinct customers use a
HyperLogLog++ sketch and cart-value quantiles use a mergeable quantile
summary, both combined map-side so each task ships one sketch per month.
Product unit totals are small (one number per product), so the top list sums
them exactly with map-side partial aggregation, which meets any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.plans.models import models_at

# Relative standard deviation of the distinct-customer sketch (2^14 registers).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10000


def approx_customers_by_month(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers and exact distinct carts per order month.

    The exact count runs in an aggregate of its own: beside the estimate it
    would make Spark keep one sketch per cart instead of one per month.
    """
    rows = (fact.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
            .select(month_start(F.col("order_date")).alias("month"), "customer_id", "cart_id"))
    customers = rows.groupBy("month").agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("customers"))
    orders = rows.groupBy("month").agg(F.count_distinct("cart_id").cast("long").alias("orders"))
    return customers.join(orders, "month")


def cart_values(fact: DataFrame) -> DataFrame:
    """One row per dated cart: its order month and summed line amounts (0 when none)."""
    return (fact.where(F.col("order_date").isNotNull())
            .groupBy("cart_id", "order_date")
            .agg(F.coalesce(F.sum("line_amount"), F.lit(0)).cast("double").alias("value")))


def approx_cart_value_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact cart count and estimated 50th, 90th and 99th percentile cart value per month."""
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    per = (cart_values(fact)
           .groupBy(month_start(F.col("order_date")).alias("month"))
           .agg(F.count(F.lit(1)).cast("long").alias("carts"), q.alias("q")))
    return per.select("month", "carts",
                      F.col("q")[0].cast("double").alias("p50"),
                      F.col("q")[1].cast("double").alias("p90"),
                      F.col("q")[2].cast("double").alias("p99"))


def approx_top_products_by_units(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with most units sold, ranked by units then product id."""
    units = (fact.groupBy("product_id")
             .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units")))
    # The limit is the report: a top-k sort keeps k rows per task.
    top = units.orderBy(F.col("units").desc(), F.col("product_id").asc()).limit(k)
    order = Window.orderBy(F.col("units").desc(), F.col("product_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "product_id", "units")


def approx_customers_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_customers_by_month(models_at(spark, root).fct_sales)


def approx_cart_value_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_cart_value_quantiles(models_at(spark, root).fct_sales)


def approx_top_products_by_units_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_products_by_units(models_at(spark, root).fct_sales)
