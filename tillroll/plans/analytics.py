"""Customer and basket analytics over the sales fact.

Per-customer work is pre-aggregated to (customer, date) or (customer, cart)
before any window, so the shared guest account, which holds several percent
of all carts, never sends more than one row per day or cart to a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.operators.pairs import co_occurring_pairs
from tillroll.operators.ranking import strictly_before_count
from tillroll.plans.models import model_sql, models_at
from tillroll.schemas import REVENUE

def _zero() -> F.Column:
    return F.lit(0).cast(REVENUE)


def customer_lifetime_value(fact: DataFrame) -> DataFrame:
    return _customer_totals(fact.where(F.col("customer_id").isNotNull()))


def _customer_totals(fact: DataFrame) -> DataFrame:
    """Totals per customer id; sales without one form a group of their own."""
    per = fact.groupBy("customer_id").agg(
        F.count_distinct("cart_id").alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum("line_amount"), _zero()).cast(REVENUE).alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
    return per.withColumn("avg_order_value", (F.col("revenue") / F.col("orders")).cast("double"))


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers of each first-order-month cohort active N months later."""
    active = (fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_id", month_start(F.col("order_date")).alias("month")).distinct())
    cohort = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (active.join(cohort, "customer_id")
              .select("cohort_month",
                      F.months_between("month", "cohort_month").cast("int").alias("months_since"),
                      "customer_id")
              .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("customers")))
    # One row per cohort month: a bounded broadcast.
    return counts.join(F.broadcast(sizes), "cohort_month").select(
        "cohort_month", "months_since", "customers", "cohort_size")


def basket_stats_by_month(fact: DataFrame) -> DataFrame:
    per = (fact.where(F.col("order_date").isNotNull())
           .groupBy(month_start(F.col("order_date")).alias("month")).agg(
               F.count_distinct("cart_id").alias("carts"),
               F.count(F.lit(1)).alias("lines"),
               F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
               F.coalesce(F.sum("line_amount"), _zero()).cast(REVENUE).alias("revenue")))
    return per.select("month", "carts", "lines", "units", "revenue",
                      (F.col("lines") / F.col("carts")).cast("double").alias("avg_lines"),
                      (F.col("revenue") / F.col("carts")).cast("double").alias("avg_value"))


def product_pairs(fact: DataFrame, min_carts: int = 3, big_cart: int = 1000) -> DataFrame:
    """Pairs of products bought together in at least ``min_carts`` carts, with lift.

    Pair counts come from ``co_occurring_pairs``, which never pairs a whole
    large cart inside one task (carts above ``big_cart`` products take the
    split path), so one huge cart cannot blow up a single task.
    """
    lines = fact.select("cart_id", "product_id").where(F.col("product_id").isNotNull()).distinct()
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("carts_p"))
    n_carts = fact.agg(F.count_distinct("cart_id")).first()[0]
    pairs = co_occurring_pairs(lines, "cart_id", "product_id", min_carts, big_cart).select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), F.col("groups").alias("carts"))
    ca = per_product.select(F.col("product_id").alias("product_a"), F.col("carts_p").alias("carts_a"))
    cb = per_product.select(F.col("product_id").alias("product_b"), F.col("carts_p").alias("carts_b"))
    return (pairs.join(ca, "product_a").join(cb, "product_b")
            .select("product_a", "product_b", "carts",
                    (F.col("carts").cast("double") * F.lit(float(n_carts))
                     / (F.col("carts_a").cast("double") * F.col("carts_b").cast("double"))).alias("lift")))


def rfm_scores(fact: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 from exact global ranks.

    The totals per customer are stored once (in the checkpoint folder) and
    ranked from there.
    """
    totals = _customer_totals(fact).checkpoint()
    latest = totals.agg(F.max("last_order_date")).first()[0]
    clv = totals.where(F.col("customer_id").isNotNull() & F.col("last_order_date").isNotNull())
    n = clv.count()
    base = clv.select("customer_id", F.datediff(F.lit(latest), "last_order_date").cast("int").alias("recency_days"),
                      "orders", "revenue")
    base = strictly_before_count(base, "recency_days", ascending=False, name="_r")
    base = strictly_before_count(base, "orders", ascending=True, name="_f")
    base = strictly_before_count(base, "revenue", ascending=True, name="_m")

    def score(c: str) -> F.Column:
        return (F.lit(1) + F.floor(F.lit(5) * F.col(c) / F.lit(max(n, 1)))).cast("int")

    return base.select("customer_id", "recency_days", "orders", "revenue",
                       score("_r").alias("r_score"), score("_f").alias("f_score"), score("_m").alias("m_score"))


def order_gaps(fact: DataFrame) -> DataFrame:
    days = (fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
            .select("customer_id", "order_date").distinct())
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
    return (gaps.groupBy("customer_id").agg(
                F.count(F.lit(1)).alias("order_days"),
                F.avg("gap").cast("double").alias("avg_gap_days"),
                F.max("gap").cast("int").alias("max_gap_days"))
            .where(F.col("order_days") >= 2))


def new_vs_returning(fact: DataFrame) -> DataFrame:
    days = (fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
            .select("customer_id", "order_date").distinct())
    first = days.groupBy("customer_id").agg(F.min("order_date").alias("first_date"))
    flagged = days.join(first, "customer_id")
    return flagged.groupBy("order_date").agg(
        F.count_if(F.col("order_date") == F.col("first_date")).alias("new_customers"),
        F.count_if(F.col("order_date") > F.col("first_date")).alias("returning_customers"))


def dormant_customers(fact: DataFrame, dim_customer: DataFrame, days: int = 90) -> DataFrame:
    latest = fact.agg(F.max("order_date")).first()[0]
    last = (fact.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.max("order_date").alias("last_order_date")))
    since = F.datediff(F.lit(latest), F.col("last_order_date"))
    return (dim_customer.join(last, "customer_id")
            .select("customer_id", "full_name", "email", "last_order_date", since.cast("int").alias("days_since"))
            .where(F.col("days_since") > days))


def customer_lifetime_value_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_lifetime_value(models_at(spark, root).fct_sales)


def cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_retention(models_at(spark, root).fct_sales)


def basket_stats_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return basket_stats_by_month(models_at(spark, root).fct_sales)


def product_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return product_pairs(models_at(spark, root).fct_sales)


def rfm_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return rfm_scores(models_at(spark, root).fct_sales)


def order_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return order_gaps(models_at(spark, root).fct_sales)


def new_vs_returning_job(spark: SparkSession, root: str) -> DataFrame:
    return new_vs_returning(models_at(spark, root).fct_sales)


def dormant_customers_job(spark: SparkSession, root: str) -> DataFrame:
    m = models_at(spark, root)
    return dormant_customers(m.fct_sales, m.dim_customer)


# Reference SQL (DuckDB).
CUSTOMER_LIFETIME_VALUE_SQL = model_sql("""
SELECT customer_id, count(DISTINCT cart_id) AS orders, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(line_amount), 0) AS DECIMAL(31,2)) AS revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(coalesce(sum(line_amount), 0) AS DOUBLE) / count(DISTINCT cart_id) AS avg_order_value
FROM fct_sales WHERE customer_id IS NOT NULL GROUP BY customer_id""")
COHORT_RETENTION_SQL = model_sql("""
, active AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM fct_sales
             WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
cohort AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       count(*) AS customers, any_value(s.cohort_size) AS cohort_size
FROM active a JOIN cohort c USING (customer_id) JOIN sizes s USING (cohort_month)
GROUP BY 1, 2""")
BASKET_STATS_BY_MONTH_SQL = model_sql("""
SELECT month, carts, lines, units, revenue, lines / carts AS avg_lines, CAST(revenue AS DOUBLE) / carts AS avg_value
FROM (SELECT date_trunc('month', order_date)::DATE AS month, count(DISTINCT cart_id) AS carts, count(*) AS lines,
             CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
             CAST(coalesce(sum(line_amount), 0) AS DECIMAL(31,2)) AS revenue
      FROM fct_sales WHERE order_date IS NOT NULL GROUP BY 1)""")
PRODUCT_PAIRS_SQL = model_sql("""
, lines AS (SELECT DISTINCT cart_id, product_id FROM fct_sales),
per AS (SELECT product_id, count(*) AS c FROM lines GROUP BY 1),
n AS (SELECT count(DISTINCT cart_id) AS n FROM lines),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS carts
          FROM lines a JOIN lines b ON a.cart_id = b.cart_id AND a.product_id < b.product_id
          GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT product_a, product_b, carts, CAST(carts AS DOUBLE) * n.n / (CAST(pa.c AS DOUBLE) * pb.c) AS lift
FROM pairs JOIN per pa ON pa.product_id = product_a JOIN per pb ON pb.product_id = product_b, n""")
RFM_SCORES_SQL = model_sql("""
, clv AS (SELECT customer_id, count(DISTINCT cart_id) AS orders,
                 CAST(coalesce(sum(line_amount), 0) AS DECIMAL(31,2)) AS revenue, max(order_date) AS last_order_date
          FROM fct_sales WHERE customer_id IS NOT NULL GROUP BY 1),
base AS (SELECT customer_id, CAST((SELECT max(order_date) FROM fct_sales) - last_order_date AS INTEGER) AS recency_days,
                orders, revenue FROM clv WHERE last_order_date IS NOT NULL),
n AS (SELECT count(*) AS n FROM base)
SELECT customer_id, recency_days, orders, revenue,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n.n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY orders) - 1) / n.n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY revenue) - 1) / n.n) AS INTEGER) AS m_score
FROM base, n""")
ORDER_GAPS_SQL = model_sql("""
, d AS (SELECT DISTINCT customer_id, order_date FROM fct_sales WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
g AS (SELECT customer_id, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM d)
SELECT customer_id, count(*) AS order_days, avg(gap)::DOUBLE AS avg_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY 1 HAVING count(*) >= 2""")
NEW_VS_RETURNING_SQL = model_sql("""
, d AS (SELECT DISTINCT customer_id, order_date FROM fct_sales WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(order_date) AS first_date FROM d GROUP BY 1)
SELECT order_date, count(*) FILTER (WHERE order_date = first_date) AS new_customers,
       count(*) FILTER (WHERE order_date > first_date) AS returning_customers
FROM d JOIN f USING (customer_id) GROUP BY 1""")
DORMANT_CUSTOMERS_SQL = model_sql("""
, last AS (SELECT customer_id, max(order_date) AS last_order_date FROM fct_sales
           WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1)
SELECT d.customer_id, d.full_name, d.email, l.last_order_date,
       CAST((SELECT max(order_date) FROM fct_sales) - l.last_order_date AS INTEGER) AS days_since
FROM dim_customer d JOIN last l USING (customer_id)
WHERE (SELECT max(order_date) FROM fct_sales) - l.last_order_date > 90""")
