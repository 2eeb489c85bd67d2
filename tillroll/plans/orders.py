"""Carts and their lines stored in buckets by cart.

Both tables have the same number of buckets, and a cart lies in the same one in
both, so Spark joins them bucket by bucket without a shuffle. Each bucket is
written sorted, in one file. This pays for tables that are joined in full more than once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.models import build_models, fct_sales, stg_products
from tillroll.sources.statestore import StateStore, work_root
from tillroll.sources.tables import read_raw_state, read_table

#: Rows of the larger table in one bucket, which one task holds in memory to sort and join them.
BUCKET_ROWS = 4_000_000


def bucket_count(rows: int) -> int:
    """Buckets for tables of which the larger has ``rows`` rows."""
    return max(1, -(-rows // BUCKET_ROWS))


def store_buckets(df: DataFrame, folder: str, key: str, buckets: int) -> None:
    """Write ``df`` to ``folder`` in sorted buckets of ``key``."""
    name = _table_name(folder)
    (df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
     .option("path", folder).saveAsTable(name))


def read_buckets(spark: SparkSession, folder: str, schema: str, key: str, buckets: int) -> DataFrame:
    """The table in ``folder``; Spark learns its buckets anew where this session has not written it."""
    name = _table_name(folder)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet "
              f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{folder}'")
    return spark.table(name)


def _table_name(folder: str) -> str:
    return "buckets_" + hashlib.sha1(folder.encode()).hexdigest()[:16]


LINES = "cart_id bigint, product_id bigint, quantity int"
CARTS = "cart_id bigint, user_id bigint, order_date date, _ingested_at timestamp"


def store_orders(spark: SparkSession, root: str, store: StateStore) -> dict:
    """Cleaned carts and lines of the raw tables at ``root`` in equal buckets; where they lie."""
    m = build_models(read_raw_state(spark, root))
    rows = read_table(spark, root, "raw_cart_items").count()
    folder = store.new_folder("orders", "buckets")
    record = {"folder": store.qualified(folder), "buckets": bucket_count(rows)}
    store_buckets(m.stg_carts, f"{record['folder']}/carts", "cart_id", record["buckets"])
    store_buckets(m.stg_cart_items, f"{record['folder']}/lines", "cart_id", record["buckets"])
    return record


def sales_from_buckets(spark: SparkSession, record: dict, products: DataFrame) -> DataFrame:
    """The whole sales fact from stored buckets and the cleaned products."""
    carts = read_buckets(spark, f"{record['folder']}/carts", CARTS, "cart_id", record["buckets"])
    lines = read_buckets(spark, f"{record['folder']}/lines", LINES, "cart_id", record["buckets"])
    return fct_sales(carts, lines, products)


def fct_sales_from_buckets_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole sales fact; the buckets are written on the first call and used again while the tables stay the same."""
    store = StateStore(spark, work_root(spark, "orders", f"{root}/raw_carts.parquet", f"{root}/raw_cart_items.parquet"))
    done = store.records().get("orders")
    if not done:
        done = store_orders(spark, root, store)
        store.record("orders", done)
    return sales_from_buckets(spark, done, stg_products(read_table(spark, root, "raw_products")))
