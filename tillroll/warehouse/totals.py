"""Revenue per product and orders per customer, kept up to date from the rows that each day changes.

Both are sums, so a day adds one small folder of differences: a replaced row counts
with its old values taken away and its new ones added. Reading adds up the
differences of each key. An order counts once however many lines it has; the
number of lines of each customer and cart tells when an order appears or is gone.
Only carts of the day's changes are looked up.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Folders of differences that are added up into one.
MOST_FOLDERS = 12
KEYS = {"products": ["product_id"], "carts": ["customer_id", "cart_id"], "customers": ["customer_id"]}
SUMS = {"products": {"revenue": "decimal(31,2)", "priced": "bigint", "lines": "bigint"}, "carts": {"lines": "bigint"}, "customers": {"orders": "bigint"}}
SCHEMAS = {name: ", ".join([f"{k} bigint" for k in KEYS[name]] + [f"{c} {t}" for c, t in sums.items()]) for name, sums in SUMS.items()}


def _signed(changes: DataFrame) -> DataFrame:
    """Every new row with sign 1 and every row that it replaces with sign -1."""
    new = changes.select("cart_id", "product_id", "customer_id", "line_amount", F.lit(1).alias("sign"))
    old = changes.filter(F.col("old").isNotNull()).select("cart_id", "product_id", "old.customer_id", "old.line_amount", F.lit(-1).alias("sign"))
    return new.union(old)


def _total(name: str, rows: DataFrame) -> DataFrame:
    """Sums per key; keys whose sums are all zero are gone."""
    some = reduce(Column.__or__, [F.col(c) != 0 for c in SUMS[name]])
    return rows.groupBy(*KEYS[name]).agg(*(F.sum(c).cast(t).alias(c) for c, t in SUMS[name].items())).filter(some)


@dataclass(frozen=True)
class Totals:
    """Folders of differences, oldest first, of each kind of total."""

    products: tuple[str, ...] = ()
    carts: tuple[str, ...] = ()
    customers: tuple[str, ...] = ()

    def record(self) -> dict:
        return asdict(self)

    @classmethod
    def from_record(cls, record: dict) -> Totals:
        return cls(**{name: tuple(folders) for name, folders in record.items()})

    def _read(self, spark: SparkSession, name: str) -> DataFrame:
        folders = getattr(self, name)
        return spark.read.schema(SCHEMAS[name]).parquet(*folders) if folders else spark.createDataFrame([], SCHEMAS[name])

    def after(self, changes: DataFrame, folder: str) -> Totals:
        """The totals after ``changes`` of the fact (new rows with their ``old`` values), written below ``folder``."""
        spark, signed = changes.sparkSession, _signed(changes)
        products = signed.select("product_id", (F.coalesce("line_amount", F.lit(0)) * F.col("sign")).cast("decimal(31,2)").alias("revenue"),
                                 F.when(F.col("line_amount").isNotNull(), F.col("sign")).otherwise(0).cast("long").alias("priced"),
                                 F.col("sign").cast("long").alias("lines"))
        _total("products", products).write.parquet(f"{folder}/products")
        _total("carts", signed.select("customer_id", "cart_id", F.col("sign").cast("long").alias("lines"))).write.parquet(f"{folder}/carts")
        moved = spark.read.schema(SCHEMAS["carts"]).parquet(f"{folder}/carts")
        before = _total("carts", self._read(spark, "carts").join(moved.select("cart_id").distinct(), "cart_id", "left_semi").select("customer_id", "cart_id", "lines"))
        known = before.select(F.col("customer_id").alias("_customer"), F.col("cart_id").alias("_cart"), F.col("lines").alias("_before"))
        orders = (moved.join(known, F.col("customer_id").eqNullSafe(F.col("_customer")) & (F.col("cart_id") == F.col("_cart")), "left")
                  .withColumn("_before", F.coalesce("_before", F.lit(0)))
                  .select("customer_id", ((F.col("_before") + F.col("lines") > 0).cast("long") - (F.col("_before") > 0).cast("long")).alias("orders")))
        _total("customers", orders).write.parquet(f"{folder}/customers")
        return Totals(**{name: (*getattr(self, name), f"{folder}/{name}") for name in SCHEMAS})

    def compacted(self, spark: SparkSession, folder: str) -> Totals:
        """The same totals; kinds with many folders are added up into one below ``folder``."""
        out = self
        for name in SCHEMAS:
            if len(getattr(self, name)) > MOST_FOLDERS:
                _total(name, self._read(spark, name)).write.parquet(f"{folder}/{name}")
                out = replace(out, **{name: (f"{folder}/{name}",)})
        return out

    def revenue_by_product(self, spark: SparkSession) -> DataFrame:
        """product_id and revenue of every product with a sale; null where no sale has an amount."""
        sums = _total("products", self._read(spark, "products"))
        return sums.select("product_id", F.when(F.col("priced") > 0, F.col("revenue")).alias("revenue"))

    def orders_by_customer(self, spark: SparkSession) -> DataFrame:
        """customer_id and the number of carts with a sale."""
        return _total("customers", self._read(spark, "customers"))
