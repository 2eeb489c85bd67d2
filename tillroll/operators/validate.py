"""Validation of delivered feed records.

Each record gets the first reason that applies, in this order:
``malformed``, ``missing_key``, ``null_key``, ``bad_type``, ``bad_date``,
``repeated_line``, ``repeated_key``.  All checks but the last are row-local
expressions (the cart lines are tested with higher-order array functions, so
no explode or regroup is needed); the repeated-key check is one count per
(day, id).  Carts that hold plain whole numbers only, as nearly all do, are
passed by a short test and skip the detailed ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.json import (PLAIN_NUMBER, field, field_absent, field_is_json_null,
                                     integral_field, is_object, parsed_body, price_field)
from tillroll.sources.feeds import all_batches
from tillroll.sources.tables import read_feeds

# Keys each entity's record must carry (line keys are checked separately).
REQUIRED_KEYS = {
    "products": ["id", "title", "price", "category"],
    "users": ["id"],
    "carts": ["id", "userId"],
}
# Keys that must be integral when present and not null.
INTEGRAL_KEYS = {"products": ["id"], "users": ["id"], "carts": ["id", "userId"]}
LINE_KEYS = ["productId", "quantity"]


def _lines(v: Column) -> Column:
    return F.coalesce(F.try_variant_get(v, "$.products", "array<variant>"), F.array().cast("array<variant>"))


def _line_texts(v: Column) -> Column:
    """Product id and quantity of every line as text, read in one go."""
    kind = "array<struct<productId string, quantity string>>"
    return F.coalesce(field(v, "$.products", kind), F.array().cast(kind))


def _exists(arr: Column, pred) -> Column:
    return F.exists(arr, pred)


def _not_integral(v: Column, path: str) -> Column:
    present = ~field_absent(v, path) & ~field_is_json_null(v, path)
    return present & integral_field(v, path).isNull()


def _line_not_integral(x: Column, key: str) -> Column:
    return _not_integral(x, f"$.{key}")


def _bad_price(v: Column) -> Column:
    present = ~field_absent(v, "$.price") & ~field_is_json_null(v, "$.price")
    return present & price_field(v, "$.price").isNull()


def _bad_date(v: Column) -> Column:
    text = F.try_variant_get(v, "$.date", "string")
    is_text = F.coalesce(F.schema_of_variant(F.variant_get(v, "$.date", "variant")) == "STRING", F.lit(False))
    head = F.substring(text, 1, 10)
    real = (F.length(head) == 10) & F.try_to_date(head, "yyyy-MM-dd").isNotNull() \
        & F.regexp_like(head, F.lit(r"^\d{4}-\d{2}-\d{2}$"))
    return (F.length(text) > 0) & ~F.coalesce(real, F.lit(False)) & is_text


def _sound_cart(v: Column, lines: Column) -> Column:
    """True for a cart that has none of the row-local faults for certain; ``lines`` is :func:`_line_texts`."""
    ids = lines.productId.try_cast("array<bigint>")
    plain = F.forall(lines, lambda x: F.coalesce(x.productId.rlike(PLAIN_NUMBER) & x.quantity.rlike(PLAIN_NUMBER), F.lit(False)))
    return F.coalesce(field(v, "$.id", "string").rlike(PLAIN_NUMBER) & field(v, "$.userId", "string").rlike(PLAIN_NUMBER)
                      & plain & (F.size(F.array_distinct(ids)) == F.size(ids)) & ~_bad_date(v), F.lit(False))


def classify(records: DataFrame, entity: str) -> DataFrame:
    """Add ``v`` (parsed record), ``record_id`` and ``reason`` (NULL when valid)."""
    v = F.col("v")
    df = records.withColumn("v", parsed_body(F.col("body")))
    if entity == "carts":
        df = df.withColumn("_lines", _line_texts(v))
    missing = F.lit(False)
    for key in REQUIRED_KEYS[entity]:
        missing = missing | field_absent(v, f"$.{key}")
    null_key = field_is_json_null(v, "$.id")
    bad_type = F.lit(False)
    for key in INTEGRAL_KEYS[entity]:
        bad_type = bad_type | _not_integral(v, f"$.{key}")
    if entity == "products":
        bad_type = bad_type | _bad_price(v)
    bad_date = F.lit(False)
    repeated_line = F.lit(False)
    if entity == "carts":
        lines = _lines(v)
        missing = missing | _exists(lines, lambda x: field_absent(x, "$.productId") | field_absent(x, "$.quantity"))
        null_key = null_key | _exists(lines, lambda x: field_is_json_null(x, "$.productId"))
        bad_type = bad_type | _exists(lines, lambda x: _line_not_integral(x, "productId")
                                      | _line_not_integral(x, "quantity"))
        bad_date = _bad_date(v)
        ids = F.transform(lines, lambda x: integral_field(x, "$.productId"))
        repeated_line = F.size(F.array_distinct(ids)) < F.size(ids)
    df = df.withColumn("_sound", _sound_cart(v, F.col("_lines")) if entity == "carts" else F.lit(False))
    reason = (F.when(F.col("_sound"), None)
              .when(~is_object(v), "malformed")
              .when(missing, "missing_key")
              .when(null_key, "null_key")
              .when(bad_type, "bad_type")
              .when(bad_date, "bad_date")
              .when(repeated_line, "repeated_line"))
    df = df.withColumn("record_id", F.when(F.col("_sound") | is_object(v), integral_field(v, "$.id"))) \
           .withColumn("_early", reason)
    # Every record of a day sharing an id is reported (exact copies included).
    # Records without a readable id repeat no key; their text spreads them over tasks.
    w = Window.partitionBy("land_date", "record_id", F.when(F.col("record_id").isNull(), F.xxhash64("body")))
    copies = F.when(F.col("record_id").isNotNull(), F.count(F.lit(1)).over(w)).otherwise(F.lit(1))
    return (df.withColumn("reason", F.coalesce(F.col("_early"),
                                               F.when(copies > 1, F.lit("repeated_key"))))
            .drop("_early", "_sound", "_lines"))


def validate_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every invalid record of every day's batch: land_date, entity, record_id, reason."""
    out = None
    for entity, feed in feeds.items():
        bad = (classify(all_batches(feed), entity).where(F.col("reason").isNotNull())
               .select("land_date", F.lit(entity).alias("entity"), "record_id", "reason"))
        out = bad if out is None else out.unionByName(bad)
    return out


def rejected_days(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per landing day with any invalid record (any entity)."""
    return validate_feeds(feeds).select("land_date").distinct()


def validate_feeds_job(spark: SparkSession, root: str) -> DataFrame:
    return validate_feeds(read_feeds(spark, root))
