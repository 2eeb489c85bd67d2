"""Data profiling of the raw tables and the landed feeds.

These reports explain what the models silently drop or what the load does
not read: repeated and orphaned cart lines, null and blank counts per
column, email domains, products whose typed columns drifted from their
stored record, per-day feed statistics, late-arriving carts and top-level
fields nobody reads.  Every report is one or a few aggregates; the
per-landing statistics pre-aggregate to one row per landing before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions.dates import cut_date
from tillroll.functions.json import field, is_object, parsed_body
from tillroll.functions.text import is_blank
from tillroll.operators.flatten import product_columns
from tillroll.operators.validate import validate_feeds
from tillroll.plans.models import model_sql, stg_cart_items, stg_users
from tillroll.sources.feeds import all_batches
from tillroll.sources.tables import RawState, read_feeds, read_raw_state, read_table

# Top-level record fields the load reads, per feed.
READ_FIELDS = {
    "products": ["id", "title", "price", "category", "description"],
    "users": ["id", "email", "username", "name", "address", "phone"],
    "carts": ["id", "userId", "date", "products"],
}


def repeated_line_rows(raw_cart_items: DataFrame) -> DataFrame:
    """Distinct cart-line rows occurring more than once, with their number of copies."""
    return (raw_cart_items.groupBy("cart_id", "product_id", "quantity")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def orphan_lines(raw: RawState) -> DataFrame:
    """De-duplicated cart lines whose product or cart is not stored.

    Both key sets are unique by construction; two left joins mark the lines,
    and adaptive execution picks broadcast or sort-merge from measured sizes.
    """
    products = raw.products.select("product_id", F.lit(True).alias("_p"))
    carts = raw.carts.select("cart_id", F.lit(True).alias("_c"))
    lines = (stg_cart_items(raw.cart_items)
             .join(products, "product_id", "left")
             .join(carts, "cart_id", "left"))
    return (lines.select("cart_id", "product_id", "quantity",
                         F.col("_p").isNull().alias("missing_product"),
                         F.col("_c").isNull().alias("missing_cart"))
            .where(F.col("missing_product") | F.col("missing_cart")))


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: rows, nulls, blanks (text only) and distinct values.

    Each column is read alone and reduced to its distinct values with their
    counts, which combine map-side; long text is replaced by its digest first.
    """
    out = None
    for f in df.schema.fields:
        c = F.col(f.name)
        text = isinstance(f.dataType, StringType)
        # A digest has 64 characters, so it equals no text that is kept as it is.
        value = F.when(F.length(c) >= 64, F.sha2(c, 256)).otherwise(c) if text else c
        blank = F.coalesce(is_blank(c), F.lit(False)) if text else F.lit(False)
        values = df.select(value.alias("value"), blank.alias("blank")).groupBy("value", "blank").agg(
            F.count(F.lit(1)).alias("n"))

        def rows_where(condition: Column) -> Column:
            return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")

        stats = values.agg(
            rows_where(F.lit(True)).alias("rows"), rows_where(F.col("value").isNull()).alias("nulls"),
            (rows_where(F.col("blank")) if text else F.lit(None).cast("long")).alias("blanks"),
            F.count("value").alias("distinct_values"))
        column = stats.select(F.lit(name).alias("table"), F.lit(f.name).alias("column"), *stats.columns)
        out = column if out is None else out.unionByName(column)
    return out


def column_profile(raw: RawState) -> DataFrame:
    out = None
    for name, df in raw.tables().items():
        p = profile_table(name, df)
        out = p if out is None else out.unionByName(p)
    return out


def email_domains(raw_users: DataFrame) -> DataFrame:
    """Users per lower-cased email domain (text after the last '@'); NULL is one group."""
    email = F.col("email")
    domain = F.when(F.instr(email, "@") > 0,
                    F.lower(F.trim(F.substring_index(email, "@", -1))))
    return (stg_users(raw_users).select(domain.alias("domain"))
            .groupBy("domain").agg(F.count(F.lit(1)).alias("users")))


def src_mismatch(raw_products: DataFrame) -> DataFrame:
    """Stored products whose title, price, category or description disagree with ``_src``."""
    parsed = raw_products.withColumn("v", parsed_body(F.col("_src")))
    src = parsed.select("product_id", "title", "price", "category", "description",
                        *[c.alias(f"src_{n}") for c, n in
                          zip(product_columns(F.col("v"))[1:], ["title", "price", "category", "description"])])
    flags = [(~F.col(n).eqNullSafe(F.col(f"src_{n}"))).alias(f"{n}_differs")
             for n in ["title", "price", "category", "description"]]
    out = src.select("product_id", *flags)
    return out.where(F.col("title_differs") | F.col("price_differs") | F.col("category_differs")
                     | F.col("description_differs"))


def feed_day_summary(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and landing day: landings, batch size, superseded rows and invalid records."""
    invalid = (validate_feeds(feeds).groupBy("entity", "land_date")
               .agg(F.count(F.lit(1)).alias("invalid_records")))
    out = None
    for entity, feed in feeds.items():
        per_landing = feed.groupBy("land_date", "landed_at").agg(F.count(F.lit(1)).alias("n"))
        latest = F.max_by("n", "landed_at")
        day = (per_landing.groupBy("land_date")
               .agg(F.count(F.lit(1)).alias("landings"), latest.alias("batch_records"),
                    F.sum("n").alias("_all"))
               .select(F.lit(entity).alias("entity"), "land_date", F.col("landings").cast("long"),
                       F.col("batch_records").cast("long"),
                       (F.col("_all") - F.col("batch_records")).cast("long").alias("superseded_records")))
        out = day if out is None else out.unionByName(day)
    # One row per (entity, day) on both sides: tiny.
    return (out.join(invalid, ["entity", "land_date"], "left")
            .select("entity", "land_date", "landings", "batch_records", "superseded_records",
                    F.coalesce("invalid_records", F.lit(0)).cast("long").alias("invalid_records")))


def cart_arrival_lag(feed_carts: DataFrame) -> DataFrame:
    """Per landing day: dated carts, late (2+ days), future-dated, and the greatest lag."""
    v = F.col("v")
    text = field(v, "$.date", "string")
    d = F.when(F.regexp_like(F.substring(text, 1, 10), F.lit(r"^\d{4}-\d{2}-\d{2}$")), cut_date(text))
    lag = F.datediff(F.col("land_date"), F.col("d"))
    return (all_batches(feed_carts).withColumn("v", parsed_body(F.col("body")))
            .where(is_object(v))
            .select("land_date", d.alias("d"))
            .where(F.col("d").isNotNull())
            .groupBy("land_date")
            .agg(F.count(F.lit(1)).alias("carts"), F.count_if(lag >= 2).alias("late_carts"),
                 F.count_if(lag < 0).alias("future_carts"), F.max(lag).cast("int").alias("max_lag_days")))


def unexpected_fields(feeds: dict[str, DataFrame]) -> DataFrame:
    """Top-level keys the load does not read: records having each, first and last day seen."""
    out = None
    for entity, feed in feeds.items():
        known = F.array(*[F.lit(k) for k in READ_FIELDS[entity]])
        keys = F.array_except(F.array_distinct(F.json_object_keys(F.col("body"))), known)
        part = (all_batches(feed).withColumn("v", parsed_body(F.col("body")))
                .where(is_object(F.col("v")))
                .select("land_date", F.explode(keys).alias("field"))
                .groupBy("field")
                .agg(F.count(F.lit(1)).alias("records"), F.min("land_date").alias("first_land_date"),
                     F.max("land_date").alias("last_land_date"))
                .select(F.lit(entity).alias("entity"), "field", "records", "first_land_date",
                        "last_land_date"))
        out = part if out is None else out.unionByName(part)
    return out


def repeated_line_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return repeated_line_rows(read_table(spark, root, "raw_cart_items"))


def orphan_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_lines(read_raw_state(spark, root))


def column_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return column_profile(read_raw_state(spark, root))


def email_domains_job(spark: SparkSession, root: str) -> DataFrame:
    return email_domains(read_table(spark, root, "raw_users"))


def src_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    return src_mismatch(read_table(spark, root, "raw_products"))


def feed_day_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_day_summary(read_feeds(spark, root))


def cart_arrival_lag_job(spark: SparkSession, root: str) -> DataFrame:
    return cart_arrival_lag(read_table(spark, root, "feed_carts"))


def unexpected_fields_job(spark: SparkSession, root: str) -> DataFrame:
    return unexpected_fields(read_feeds(spark, root))


# Reference SQL (DuckDB) for the reports it can state over the raw tables.
REPEATED_LINE_ROWS_SQL = """
SELECT cart_id, product_id, quantity, count(*) AS copies
FROM raw_cart_items GROUP BY cart_id, product_id, quantity HAVING count(*) > 1
"""
ORPHAN_LINES_SQL = model_sql("""
SELECT i.cart_id, i.product_id, i.quantity,
       i.product_id NOT IN (SELECT product_id FROM raw_products) AS missing_product,
       i.cart_id NOT IN (SELECT cart_id FROM raw_carts) AS missing_cart
FROM stg_cart_items i
WHERE i.product_id NOT IN (SELECT product_id FROM raw_products)
   OR i.cart_id NOT IN (SELECT cart_id FROM raw_carts)
""")
EMAIL_DOMAINS_SQL = model_sql("""
SELECT CASE WHEN strpos(email, '@') > 0
            THEN lower(trim(split_part(email, '@', -1), ' ')) END AS domain,
       count(*) AS users
FROM stg_users GROUP BY 1
""")
