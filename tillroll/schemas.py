"""Schemas of the keyed raw tables, the feeds and the derived models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DateType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampType)

PRICE = DecimalType(10, 2)
AMOUNT = DecimalType(21, 2)
REVENUE = DecimalType(31, 2)

RAW_PRODUCTS = StructType([
    StructField("product_id", LongType(), False),
    StructField("title", StringType()),
    StructField("price", PRICE),
    StructField("category", StringType()),
    StructField("description", StringType()),
    StructField("_src", StringType()),
    StructField("_ingested_at", TimestampType()),
])

RAW_USERS = StructType([
    StructField("user_id", LongType(), False),
    StructField("email", StringType()),
    StructField("username", StringType()),
    StructField("full_name", StringType()),
    StructField("city", StringType()),
    StructField("phone", StringType()),
    StructField("_src", StringType()),
    StructField("_ingested_at", TimestampType()),
])

RAW_CARTS = StructType([
    StructField("cart_id", LongType(), False),
    StructField("user_id", LongType()),
    StructField("date", DateType()),
    StructField("_src", StringType()),
    StructField("_ingested_at", TimestampType()),
])

RAW_CART_ITEMS = StructType([
    StructField("cart_id", LongType(), False),
    StructField("product_id", LongType(), False),
    StructField("quantity", IntegerType()),
])

FEED = StructType([
    StructField("land_date", DateType(), False),
    StructField("landed_at", TimestampType(), False),
    StructField("body", StringType(), False),
])

# Raw table name -> (schema, key columns).
RAW_TABLES = {
    "raw_products": (RAW_PRODUCTS, ["product_id"]),
    "raw_users": (RAW_USERS, ["user_id"]),
    "raw_carts": (RAW_CARTS, ["cart_id"]),
    "raw_cart_items": (RAW_CART_ITEMS, ["cart_id", "product_id"]),
}

FEEDS = {"products": "feed_products", "users": "feed_users", "carts": "feed_carts"}


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """A typed empty raw table, used when no earlier load exists."""
    return spark.createDataFrame([], RAW_TABLES[name][0])


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` in its order."""
    from pyspark.sql import functions as F
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
