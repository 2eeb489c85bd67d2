"""Reading the stored raw tables and feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import FEEDS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawState:
    """The four keyed raw tables as one unit of state.

    ``lines_unique`` says that the cart lines hold no repeated row, as after every load.
    """

    products: DataFrame
    users: DataFrame
    carts: DataFrame
    cart_items: DataFrame
    lines_unique: bool = False

    def tables(self) -> dict[str, DataFrame]:
        return {"raw_products": self.products, "raw_users": self.users,
                "raw_carts": self.carts, "raw_cart_items": self.cart_items}

    @staticmethod
    def of(tables: dict[str, DataFrame], lines_unique: bool = False) -> "RawState":
        return RawState(tables["raw_products"], tables["raw_users"],
                        tables["raw_carts"], tables["raw_cart_items"], lines_unique)


def read_raw_state(spark: SparkSession, root: str) -> RawState:
    """Read raw_products, raw_users, raw_carts and raw_cart_items from ``root``."""
    return RawState(*(read_table(spark, root, n) for n in
                      ("raw_products", "raw_users", "raw_carts", "raw_cart_items")))


def read_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read the three landed feeds, keyed by entity name."""
    return {entity: read_table(spark, root, name) for entity, name in FEEDS.items()}
