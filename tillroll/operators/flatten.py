"""Turning a day's delivered records into typed raw-table rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import cut_date
from tillroll.functions.json import field, field_absent, integral_field, parsed_body, price_field
from tillroll.functions.text import strip_unicode_space


def _parsed(batch: DataFrame) -> DataFrame:
    return batch if "v" in batch.columns else batch.withColumn("v", parsed_body(F.col("body")))


def _text(v: Column, path: str) -> Column:
    return field(v, path, "string")


def product_columns(v: Column) -> list[Column]:
    """Typed product fields of a parsed record (shared with source-record checks)."""
    description = F.when(field_absent(v, "$.description"), F.lit("")).otherwise(_text(v, "$.description"))
    return [integral_field(v, "$.id").alias("product_id"),
            _text(v, "$.title").alias("title"),
            price_field(v, "$.price").alias("price"),
            _text(v, "$.category").alias("category"),
            description.alias("description")]


def flatten_products(batch: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """product_id, title, price (cents, half away from zero), category, description ('' if absent), _src.

    Columns named in ``keep`` are passed through from the batch.
    """
    b = _parsed(batch)
    return b.select(*product_columns(F.col("v")), F.col("body").alias("_src"), *keep)


def flatten_users(batch: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Users with first and last name joined and stripped, and the city lifted from the address.

    Columns named in ``keep`` are passed through from the batch.
    """
    v = F.col("v")
    first = F.coalesce(_text(v, "$.name.firstname"), F.lit(""))
    last = F.coalesce(_text(v, "$.name.lastname"), F.lit(""))
    return _parsed(batch).select(
        integral_field(v, "$.id").alias("user_id"),
        _text(v, "$.email").alias("email"),
        _text(v, "$.username").alias("username"),
        strip_unicode_space(F.concat(first, F.lit(" "), last)).alias("full_name"),
        _text(v, "$.address.city").alias("city"),
        _text(v, "$.phone").alias("phone"),
        F.col("body").alias("_src"), *keep)


def flatten_carts(batch: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cart headers; the date is the first ten characters of its text, no zone shift.

    Columns named in ``keep`` are passed through from the batch.
    """
    v = F.col("v")
    return _parsed(batch).select(
        integral_field(v, "$.id").alias("cart_id"),
        integral_field(v, "$.userId").alias("user_id"),
        cut_date(_text(v, "$.date")).alias("date"),
        F.col("body").alias("_src"), *keep)


def explode_cart_items(batch: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of each cart's products array (none for empty or absent arrays).

    A quantity beyond the INT range raises an error instead of becoming NULL.

    Columns named in ``keep`` are passed through from the batch.
    """
    v = F.col("v")
    lines = _parsed(batch).select(
        integral_field(v, "$.id").alias("cart_id"),
        F.explode(F.try_variant_get(v, "$.products", "array<variant>")).alias("line"), *keep)
    x = F.col("line")
    return lines.select("cart_id", integral_field(x, "$.productId").alias("product_id"),
                        integral_field(x, "$.quantity").cast("int").alias("quantity"), *keep)
