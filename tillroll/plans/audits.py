"""Audits of what the loads did: lines that carts no longer hold, sales at past prices, and records of rejected days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.json import integral_field, is_object, parsed_body
from tillroll.operators.validate import classify
from tillroll.plans.history import fct_sales_full_refresh, products_snapshot
from tillroll.plans.load import TABLES, loadable_days, read_initial_state, state_after
from tillroll.plans.models import model_sql, stg_cart_items, stg_products
from tillroll.schemas import AMOUNT, FEEDS
from tillroll.sources.feeds import all_batches
from tillroll.sources.statestore import StateStore, work_root
from tillroll.sources.tables import RawState, read_feeds, read_raw_state


def _amount(price: str):
    return (F.col("quantity").cast("decimal(10,0)") * F.col(price)).cast(AMOUNT)


def removed_cart_lines(state: RawState) -> DataFrame:
    """Stored lines that the latest record of their cart no longer holds, at the current price.

    Loads never delete, so the sales fact still counts them. Carts whose
    record is not a JSON object say nothing about their lines and are left out.
    """
    v = F.col("v")
    carts = (state.carts.select("cart_id", parsed_body(F.col("_src")).alias("v")).where(is_object(v)))
    held = (carts.select("cart_id", F.explode(F.try_variant_get(v, "$.products", "array<variant>")).alias("line"))
            .select("cart_id", integral_field(F.col("line"), "$.productId").alias("product_id")))
    removed = (stg_cart_items(state.cart_items).join(carts.select("cart_id"), "cart_id", "left_semi")
               .join(held, ["cart_id", "product_id"], "left_anti"))
    return (removed.join(stg_products(state.products).select("product_id", "price"), "product_id", "left")
            .select("cart_id", "product_id", "quantity", _amount("price").alias("line_amount")))


def sales_at_order_price(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Every sale at the price valid at the end of its order date (UTC), beside its current amount.

    Sales older than a product's history take its first version. A product has
    at most one version for each loaded day, so its versions travel as one
    short array and each sale meets one row.
    """
    versions = (history.groupBy("product_id")
                .agg(F.sort_array(F.collect_list(F.struct("valid_from", "price"))).alias("versions")))
    next_day = F.date_add("order_date", 1).cast("timestamp_ntz")
    known = F.filter("versions", lambda x: x.valid_from < next_day)
    version = F.coalesce(F.get(known, F.size(known) - 1), F.get("versions", F.lit(0)))
    return (fact.join(versions, "product_id", "left")
            .withColumn("order_price", F.when(F.col("order_date").isNotNull(), version.price))
            .select("cart_id", "product_id", "order_date", "quantity", "order_price",
                    _amount("order_price").alias("order_amount"), F.col("line_amount").alias("current_amount")))


def judged_records(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every record of every day's batch: entity, land_date, record_id, body, reason (null when valid) and outcome.

    Invalid records are 'quarantined'. Valid ones are 'superseded' when a later
    day brings a valid record of the same id, and 'current' otherwise.
    """
    out = None
    for entity, feed in feeds.items():
        rows = (classify(all_batches(feed), entity)
                .select(F.lit(entity).alias("entity"), "land_date", "record_id", "body", "reason"))
        out = rows if out is None else out.unionByName(rows)
    # A valid record is the only one of its id on its day, so these groups stay small.
    last = F.max("land_date").over(Window.partitionBy("entity", "record_id"))
    valid = (out.where(F.col("reason").isNull())
             .withColumn("outcome", F.when(last > F.col("land_date"), "superseded").otherwise("current")))
    return valid.unionByName(out.where(F.col("reason").isNotNull()).withColumn("outcome", F.lit("quarantined")))


def recover_rejected_days(spark: SparkSession, root: str) -> DataFrame:
    """Load the valid records of all days, rejected days included, and report those of the rejected days.

    The four raw tables, the quarantine (with text and reason) and the report
    are stored in one committed folder. A second run finds and reports it.
    """
    inputs = [f"{root}/{name}.parquet" for name in [*TABLES, *FEEDS.values()]]
    store = StateStore(spark, work_root(spark, "recovery", *inputs))
    done = store.records().get("recovered")
    if not done:
        feeds = read_feeds(spark, root)
        staged = store.new_folder("records", "judged")
        judged_records(feeds).write.parquet(staged)
        records = spark.read.parquet(staged)
        valid = {e: records.where((F.col("entity") == e) & F.col("reason").isNull()).select("land_date", "body") for e in feeds}
        rejected = [day for day, loads in loadable_days(feeds) if not loads]
        of_rejected = records.where(F.col("land_date").isin(rejected))
        folder = store.new_folder("state", "recovered")
        store.write_tables(folder, {
            **state_after(read_initial_state(spark, root), valid).tables(),
            "quarantine": of_rejected.where(F.col("reason").isNotNull()).select("land_date", "entity", "body", "reason"),
            "report": of_rejected.select("entity", "land_date", "record_id", "outcome")})
        done = {"folder": folder}
        store.record("recovered", done)
    return store.read_tables(done["folder"], ["report"])["report"]


def removed_cart_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return removed_cart_lines(read_raw_state(spark, root))


def sales_at_order_price_job(spark: SparkSession, root: str) -> DataFrame:
    plan = loadable_days(read_feeds(spark, root))
    return sales_at_order_price(fct_sales_full_refresh(spark, root, plan), products_snapshot(spark, root, plan))


# Reference SQL (DuckDB).
REMOVED_CART_LINES_SQL = model_sql(""",
objects AS (SELECT cart_id, _src FROM raw_carts WHERE json_valid(_src) AND json_type(_src) = 'OBJECT'),
held AS (
  SELECT cart_id, TRY_CAST(json_extract_string(line, '$.productId') AS BIGINT) AS product_id
  FROM (SELECT cart_id, unnest(json_extract(_src, '$.products[*]')) AS line FROM objects
        WHERE json_type(_src, '$.products') = 'ARRAY'))
SELECT i.cart_id, i.product_id, i.quantity,
       CAST(CAST(i.quantity AS DECIMAL(10,0)) * p.price AS DECIMAL(21,2)) AS line_amount
FROM stg_cart_items i LEFT JOIN stg_products p ON p.product_id = i.product_id
WHERE i.cart_id IN (SELECT cart_id FROM objects)
  AND NOT EXISTS (SELECT 1 FROM held h WHERE h.cart_id = i.cart_id AND h.product_id = i.product_id)
""")
