"""Revenue and customer reports over the sales fact and dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import with_position
from tillroll.plans.models import Models, model_sql, models_at
from tillroll.schemas import REVENUE


def _revenue(col: str = "line_amount") -> F.Column:
    return F.sum(col).cast(REVENUE).alias("revenue")


def revenue_per_product(fact: DataFrame) -> DataFrame:
    """product_id and revenue of every product with a sale."""
    return fact.groupBy("product_id").agg(_revenue())


def product_revenue(fact: DataFrame, dim_product_df: DataFrame) -> DataFrame:
    """Each sold product with its attributes and revenue.

    The fact is summed per product before the join, so a best-seller's lines
    never meet in one task.
    """
    return revenue_per_product(fact).join(dim_product_df, "product_id")


def title_revenue(per_product: DataFrame, dim_product_df: DataFrame) -> DataFrame:
    """Revenue per title from that of each product: products sharing a title merge, NULL titles form one group."""
    return per_product.join(dim_product_df, "product_id").groupBy("title").agg(_revenue("revenue"))


def revenue_by_title(fact: DataFrame, dim_product_df: DataFrame) -> DataFrame:
    """Revenue per title over the sales fact."""
    return title_revenue(revenue_per_product(fact), dim_product_df)


def top_products_by_revenue(fact: DataFrame, dim_product_df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` titles with most revenue; NULL revenue first, ties by title (NULL last)."""
    top = (revenue_by_title(fact, dim_product_df)
           .orderBy(F.desc_nulls_first("revenue"), F.asc_nulls_last("title"))
           .limit(k))
    # At most k rows remain, so this unpartitioned window is bounded.
    w = Window.orderBy(F.desc_nulls_first("revenue"), F.asc_nulls_last("title"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "title", "revenue")


def order_counts(fact: DataFrame) -> DataFrame:
    """customer_id and the number of distinct orders.

    Orders are counted before any join with the customers, so the lines of
    the shared guest account are spread over tasks by cart.
    """
    return (fact.select("customer_id", "cart_id").distinct()
            .groupBy("customer_id").agg(F.count("cart_id").alias("orders")))


def named_orders(orders: DataFrame, dim_customer_df: DataFrame) -> DataFrame:
    """Order counts of the known customers, with their names."""
    names = dim_customer_df.select("customer_id", "full_name")
    return orders.join(names, "customer_id").select("customer_id", "full_name", "orders").distinct()


def orders_per_customer(fact: DataFrame, dim_customer_df: DataFrame) -> DataFrame:
    """Distinct orders per known customer."""
    return named_orders(order_counts(fact), dim_customer_df)


def repeat_customers(fact: DataFrame, dim_customer_df: DataFrame) -> DataFrame:
    """Customers with two or more orders, most orders first, ranked by position."""
    return ranked_repeats(orders_per_customer(fact, dim_customer_df))


def ranked_repeats(orders: DataFrame) -> DataFrame:
    """Rows of ``orders`` (customer_id, full_name, orders) with two or more orders, ranked."""
    repeat = orders.where(F.col("orders") > 1)
    ranked = with_position(repeat, [F.col("orders").desc(), F.col("customer_id").asc()], "rank")
    return (ranked.select(F.col("rank").cast("long"), "customer_id", "full_name", "orders")
            .orderBy("rank"))


def revenue_by_category(swp: DataFrame) -> DataFrame:
    return swp.groupBy("category").agg(
        _revenue(), F.sum("quantity").cast("long").alias("units"),
        F.count_distinct("cart_id").alias("orders"))


def revenue_by_city(swc: DataFrame) -> DataFrame:
    return swc.groupBy("city").agg(
        _revenue(), F.count_distinct("cart_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"))


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Revenue, orders and customers per order date, with a running revenue total.

    The running total is a window over the per-date rows: one row per calendar
    day, a size bounded by the calendar rather than by the data.
    """
    per_day = fact.groupBy("order_date").agg(
        _revenue(), F.count_distinct("cart_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"))
    w = Window.orderBy(F.asc_nulls_last("order_date")).rowsBetween(Window.unboundedPreceding, 0)
    running = F.sum(F.coalesce("revenue", F.lit(0).cast(REVENUE))).over(w)
    return per_day.select("order_date", "revenue", "orders", "customers",
                          F.when(F.col("order_date").isNotNull(), running)
                          .cast("decimal(38,2)").alias("cumulative_revenue"))


def top_products_per_category(fact: DataFrame, dim_product_df: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` products by revenue in each category (NULL category is one group).

    The rank filter lets Spark keep only ``k`` rows per category in each map
    task before the shuffle, so a dominant category never lands whole in one task.
    """
    # A product has one title, so grouping by it too changes no group.
    per_product = product_revenue(fact, dim_product_df).groupBy("category", "product_id", "title").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE).alias("revenue"))
    w = Window.partitionBy("category").orderBy(F.desc("revenue"), F.asc("product_id"))
    return (per_product.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("category", "rank", "product_id", "title", "revenue"))


def unsold_products(m: Models) -> DataFrame:
    """Products without a sale; the sold ids are made unique first, as an anti join can't split a hot key."""
    return m.dim_product.join(m.fct_sales.select("product_id").distinct(), "product_id", "left_anti")


def customers_without_orders(m: Models) -> DataFrame:
    """Customers without a sale; their ids are made unique first, as an anti join can't split a hot key."""
    sold = m.fct_sales.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return m.dim_customer.join(sold, "customer_id", "left_anti")


def unknown_customer_sales(fact: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Sales whose customer is NULL or not a known user, per customer id."""
    known = raw_users.select(F.col("user_id").alias("customer_id"))
    unknown = fact.join(known, "customer_id", "left_anti")
    return unknown.groupBy("customer_id").agg(F.count_distinct("cart_id").alias("orders"), _revenue())


def high_water_mark(fact: DataFrame) -> DataFrame:
    """Latest order date in the fact, or 1900-01-01 when it has no dated row."""
    return fact.agg(F.coalesce(F.max("order_date"), F.lit("1900-01-01").cast("date")).alias("mark"))


# Jobs over a folder of stored tables.
def revenue_by_title_job(spark: SparkSession, root: str) -> DataFrame:
    m = models_at(spark, root)
    return revenue_by_title(m.fct_sales, m.dim_product)


def top_products_by_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    m = models_at(spark, root)
    return top_products_by_revenue(m.fct_sales, m.dim_product)


def orders_per_customer_job(spark: SparkSession, root: str) -> DataFrame:
    m = models_at(spark, root)
    return orders_per_customer(m.fct_sales, m.dim_customer)


def repeat_customers_job(spark: SparkSession, root: str) -> DataFrame:
    m = models_at(spark, root)
    return repeat_customers(m.fct_sales, m.dim_customer)


def revenue_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_category(models_at(spark, root).sales_with_product())


def revenue_by_city_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_city(models_at(spark, root).sales_with_customer())


def daily_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_revenue(models_at(spark, root).fct_sales)


def top_products_per_category_job(spark: SparkSession, root: str) -> DataFrame:
    m = models_at(spark, root)
    return top_products_per_category(m.fct_sales, m.dim_product)


def unsold_products_job(spark: SparkSession, root: str) -> DataFrame:
    return unsold_products(models_at(spark, root))


def customers_without_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return customers_without_orders(models_at(spark, root))


def unknown_customer_sales_job(spark: SparkSession, root: str) -> DataFrame:
    from tillroll.sources.tables import read_table
    return unknown_customer_sales(models_at(spark, root).fct_sales, read_table(spark, root, "raw_users"))


def high_water_mark_job(spark: SparkSession, root: str) -> DataFrame:
    return high_water_mark(models_at(spark, root).fct_sales)


# Reference SQL (DuckDB) for the reports.
REVENUE_BY_TITLE_SQL = model_sql(
    "SELECT title, CAST(sum(line_amount) AS DECIMAL(31,2)) AS revenue FROM sales_with_product GROUP BY title")
TOP_PRODUCTS_BY_REVENUE_SQL = model_sql("""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS FIRST, title ASC NULLS LAST) AS INTEGER) AS rank,
       title, revenue
FROM (SELECT title, CAST(sum(line_amount) AS DECIMAL(31,2)) AS revenue FROM sales_with_product GROUP BY title)
ORDER BY revenue DESC NULLS FIRST, title ASC NULLS LAST LIMIT 10""")
ORDERS_PER_CUSTOMER_SQL = model_sql(
    "SELECT customer_id, full_name, count(DISTINCT cart_id) AS orders FROM sales_with_customer GROUP BY 1, 2")
REPEAT_CUSTOMERS_SQL = model_sql("""
SELECT row_number() OVER (ORDER BY orders DESC, customer_id) AS rank, customer_id, full_name, orders
FROM (SELECT customer_id, full_name, count(DISTINCT cart_id) AS orders FROM sales_with_customer GROUP BY 1, 2)
WHERE orders > 1""")
REVENUE_BY_CATEGORY_SQL = model_sql("""
SELECT category, CAST(sum(line_amount) AS DECIMAL(31,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT cart_id) AS orders
FROM sales_with_product GROUP BY category""")
REVENUE_BY_CITY_SQL = model_sql("""
SELECT city, CAST(sum(line_amount) AS DECIMAL(31,2)) AS revenue, count(DISTINCT cart_id) AS orders,
       count(DISTINCT customer_id) AS customers
FROM sales_with_customer GROUP BY city""")
DAILY_REVENUE_SQL = model_sql("""
SELECT order_date, revenue, orders, customers,
       CASE WHEN order_date IS NOT NULL THEN CAST(sum(coalesce(revenue, 0)) OVER (
            ORDER BY order_date ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2))
       END AS cumulative_revenue
FROM (SELECT order_date, CAST(sum(line_amount) AS DECIMAL(31,2)) AS revenue, count(DISTINCT cart_id) AS orders,
             count(DISTINCT customer_id) AS customers FROM fct_sales GROUP BY order_date)""")
TOP_PRODUCTS_PER_CATEGORY_SQL = model_sql("""
SELECT category, rank, product_id, title, revenue FROM (
  SELECT category, product_id, title, revenue,
         CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS INTEGER) AS rank
  FROM (SELECT category, product_id, title,
               CAST(coalesce(sum(line_amount), 0) AS DECIMAL(31,2)) AS revenue
        FROM sales_with_product GROUP BY category, product_id, title))
WHERE rank <= 3""")
UNSOLD_PRODUCTS_SQL = model_sql(
    "SELECT * FROM dim_product d WHERE NOT EXISTS (SELECT 1 FROM fct_sales f WHERE f.product_id = d.product_id)")
CUSTOMERS_WITHOUT_ORDERS_SQL = model_sql(
    "SELECT * FROM dim_customer d WHERE NOT EXISTS (SELECT 1 FROM fct_sales f WHERE f.customer_id = d.customer_id)")
UNKNOWN_CUSTOMER_SALES_SQL = model_sql("""
SELECT customer_id, count(DISTINCT cart_id) AS orders, CAST(sum(line_amount) AS DECIMAL(31,2)) AS revenue
FROM fct_sales f WHERE customer_id IS NULL OR customer_id NOT IN (SELECT user_id FROM raw_users)
GROUP BY customer_id""")
HIGH_WATER_MARK_SQL = model_sql("SELECT coalesce(max(order_date), DATE '1900-01-01') AS mark FROM fct_sales")
