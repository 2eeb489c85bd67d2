"""Staging views, intermediate models, dimensions and the sales fact.

Each model is a function of DataFrames, so a chain of models is one logical
plan that Catalyst prunes and pushes down as a whole; only the dimensions,
the fact and the histories are ever stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import blank_to_null
from tillroll.schemas import AMOUNT
from tillroll.sources.tables import RawState, read_raw_state


def stg_products(raw_products: DataFrame) -> DataFrame:
    """Trim title and category (U+0020 only), blanks to NULL; drop description and record."""
    return raw_products.select(
        "product_id",
        blank_to_null(F.col("title")).alias("title"),
        F.col("price").cast("decimal(10,2)").alias("price"),
        blank_to_null(F.col("category")).alias("category"),
        "_ingested_at",
    )


def stg_users(raw_users: DataFrame) -> DataFrame:
    """Lower-case email (not trimmed); trim username, name and city, blanks to NULL."""
    return raw_users.select(
        "user_id",
        F.lower("email").alias("email"),
        blank_to_null(F.col("username")).alias("username"),
        blank_to_null(F.col("full_name")).alias("full_name"),
        blank_to_null(F.col("city")).alias("city"),
        "_ingested_at",
    )


def stg_carts(raw_carts: DataFrame) -> DataFrame:
    """Cart headers with the stored date exposed as ``order_date``."""
    return raw_carts.select("cart_id", "user_id", F.col("date").cast("date").alias("order_date"),
                            "_ingested_at")


def stg_cart_items(raw_cart_items: DataFrame) -> DataFrame:
    """Cart lines with exact repeated rows counted once.

    The lines are clustered by ``cart_id`` before de-duplication: that
    partitioning satisfies the distinct and is reused by the join with the
    cart headers, so both share one shuffle of the largest table.
    """
    return (raw_cart_items.select("cart_id", "product_id", "quantity")
            .repartition("cart_id")
            .distinct())


def int_customers(stg_users_df: DataFrame) -> DataFrame:
    return stg_users_df.select("user_id", "full_name", "email", "city")


def priced(lines: DataFrame, stg_products_df: DataFrame) -> DataFrame:
    """Add the current product price and the amount to each line; unknown products drop out.

    The product side is small after projection; adaptive execution broadcasts
    it when its measured size is under the broadcast threshold, and otherwise
    splits the hot product's partition in a sort-merge join.
    """
    prices = stg_products_df.select("product_id", "price")
    return (lines.join(prices, "product_id", "inner")
            .withColumn("line_amount", (F.col("quantity").cast("decimal(10,0)") * F.col("price")).cast(AMOUNT)))


def int_order_items(stg_cart_items_df: DataFrame, stg_products_df: DataFrame) -> DataFrame:
    return priced(stg_cart_items_df, stg_products_df).select("cart_id", "product_id", "quantity", "price", "line_amount")


def dim_product(stg_products_df: DataFrame) -> DataFrame:
    return stg_products_df.select("product_id", "title", "category", "price")


def dim_customer(int_customers_df: DataFrame) -> DataFrame:
    return int_customers_df.select(F.col("user_id").alias("customer_id"), "full_name", "email", "city")


def fct_sales(stg_carts_df: DataFrame, stg_cart_items_df: DataFrame, stg_products_df: DataFrame) -> DataFrame:
    """Lines with their cart's customer and order date, priced (inner on cart and product).

    The carts come first, while the lines are still clustered by cart, so the
    lines are shuffled once by cart and once by product.
    """
    carts = stg_carts_df.select("cart_id", F.col("user_id").alias("customer_id"), "order_date")
    return (priced(carts.join(stg_cart_items_df, "cart_id", "inner"), stg_products_df)
            .select("cart_id", "customer_id", "order_date", "product_id", "quantity", "line_amount"))


def sales_with_product(fact: DataFrame, dim_product_df: DataFrame) -> DataFrame:
    return (fact.join(dim_product_df, "product_id", "inner")
            .select("cart_id", "product_id", "customer_id", "order_date", "quantity", "line_amount",
                    "title", "category", "price"))


def sales_with_customer(fact: DataFrame, dim_customer_df: DataFrame) -> DataFrame:
    return (fact.join(dim_customer_df, "customer_id", "inner")
            .select("cart_id", "product_id", "customer_id", "order_date", "quantity", "line_amount",
                    "full_name", "email", "city"))


@dataclass(frozen=True)
class Models:
    """All models derived from one raw state, as lazy DataFrames."""

    stg_products: DataFrame
    stg_users: DataFrame
    stg_carts: DataFrame
    stg_cart_items: DataFrame
    int_customers: DataFrame
    int_order_items: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    fct_sales: DataFrame

    def sales_with_product(self) -> DataFrame:
        return sales_with_product(self.fct_sales, self.dim_product)

    def sales_with_customer(self) -> DataFrame:
        return sales_with_customer(self.fct_sales, self.dim_customer)


def build_models(raw: RawState) -> Models:
    sp = stg_products(raw.products)
    su = stg_users(raw.users)
    sc = stg_carts(raw.carts)
    si = raw.cart_items.select("cart_id", "product_id", "quantity") if raw.lines_unique else stg_cart_items(raw.cart_items)
    ic = int_customers(su)
    oi = int_order_items(si, sp)
    return Models(sp, su, sc, si, ic, oi, dim_product(sp), dim_customer(ic), fct_sales(sc, si, sp))


def models_at(spark: SparkSession, root: str) -> Models:
    return build_models(read_raw_state(spark, root))


# Jobs over a folder of stored tables: each returns one model.
def stg_products_job(spark: SparkSession, root: str) -> DataFrame:
    return models_at(spark, root).stg_products


def stg_users_job(spark: SparkSession, root: str) -> DataFrame:
    return models_at(spark, root).stg_users


def stg_carts_job(spark: SparkSession, root: str) -> DataFrame:
    return models_at(spark, root).stg_carts


def stg_cart_items_job(spark: SparkSession, root: str) -> DataFrame:
    return models_at(spark, root).stg_cart_items


def int_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return models_at(spark, root).int_customers


def int_order_items_job(spark: SparkSession, root: str) -> DataFrame:
    return models_at(spark, root).int_order_items


def dim_product_job(spark: SparkSession, root: str) -> DataFrame:
    return models_at(spark, root).dim_product


def dim_customer_job(spark: SparkSession, root: str) -> DataFrame:
    return models_at(spark, root).dim_customer


def fct_sales_full_job(spark: SparkSession, root: str) -> DataFrame:
    return models_at(spark, root).fct_sales


def sales_with_product_job(spark: SparkSession, root: str) -> DataFrame:
    return models_at(spark, root).sales_with_product()


def sales_with_customer_job(spark: SparkSession, root: str) -> DataFrame:
    return models_at(spark, root).sales_with_customer()


# Reference SQL (DuckDB dialect) for the models, over views named like the
# raw tables.  Report queries append their final SELECT to these CTEs.
MODEL_CTES_SQL = """
WITH stg_products AS (
  SELECT product_id, nullif(trim(title, ' '), '') AS title, CAST(price AS DECIMAL(10,2)) AS price,
         nullif(trim(category, ' '), '') AS category, _ingested_at
  FROM raw_products),
stg_users AS (
  SELECT user_id, lower(email) AS email, nullif(trim(username, ' '), '') AS username,
         nullif(trim(full_name, ' '), '') AS full_name, nullif(trim(city, ' '), '') AS city, _ingested_at
  FROM raw_users),
stg_carts AS (SELECT cart_id, user_id, CAST(date AS DATE) AS order_date, _ingested_at FROM raw_carts),
stg_cart_items AS (SELECT DISTINCT cart_id, product_id, quantity FROM raw_cart_items),
int_customers AS (SELECT user_id, full_name, email, city FROM stg_users),
int_order_items AS (
  SELECT i.cart_id, i.product_id, i.quantity, p.price,
         CAST(CAST(i.quantity AS DECIMAL(10,0)) * p.price AS DECIMAL(21,2)) AS line_amount
  FROM stg_cart_items i JOIN stg_products p ON i.product_id = p.product_id),
dim_product AS (SELECT product_id, title, category, price FROM stg_products),
dim_customer AS (SELECT user_id AS customer_id, full_name, email, city FROM int_customers),
fct_sales AS (
  SELECT c.cart_id, c.user_id AS customer_id, c.order_date, o.product_id, o.quantity, o.line_amount
  FROM stg_carts c JOIN int_order_items o ON c.cart_id = o.cart_id),
sales_with_product AS (
  SELECT f.cart_id, f.product_id, f.customer_id, f.order_date, f.quantity, f.line_amount,
         d.title, d.category, d.price
  FROM fct_sales f JOIN dim_product d ON f.product_id = d.product_id),
sales_with_customer AS (
  SELECT f.cart_id, f.product_id, f.customer_id, f.order_date, f.quantity, f.line_amount,
         d.full_name, d.email, d.city
  FROM fct_sales f JOIN dim_customer d ON f.customer_id = d.customer_id)
"""


def model_sql(final_select: str) -> str:
    return MODEL_CTES_SQL + final_select


STG_PRODUCTS_SQL = model_sql("SELECT * FROM stg_products")
STG_USERS_SQL = model_sql("SELECT * FROM stg_users")
STG_CARTS_SQL = model_sql("SELECT * FROM stg_carts")
STG_CART_ITEMS_SQL = model_sql("SELECT * FROM stg_cart_items")
INT_CUSTOMERS_SQL = model_sql("SELECT * FROM int_customers")
INT_ORDER_ITEMS_SQL = model_sql("SELECT * FROM int_order_items")
DIM_PRODUCT_SQL = model_sql("SELECT * FROM dim_product")
DIM_CUSTOMER_SQL = model_sql("SELECT * FROM dim_customer")
FCT_SALES_FULL_SQL = model_sql("SELECT * FROM fct_sales")
SALES_WITH_PRODUCT_SQL = model_sql("SELECT * FROM sales_with_product")
SALES_WITH_CUSTOMER_SQL = model_sql("SELECT * FROM sales_with_customer")
