"""What the incremental steps of many landing days write to the sales fact, found in one pass.

A step replaces by key the sales of carts dated on or after the fact's latest order
date, its mark. Steps never lower that date, so the marks of all days follow from the
day on which each order date first shows in a sale. With the marks known, every step
is a lookup of the cart, line and price that were in force on its day. Only carts that
are at some time dated on or after the first mark take part.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.schemas import AMOUNT
from tillroll.warehouse.fact import FACT_COLUMNS, FACT_KEY, VALUES

#: The day of rows that stood there before any landing day.
START = dt.date(1900, 1, 1)


def versions(initial: DataFrame, loaded: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of the tables before and of each day's load (by ``land_date``), with the day ``since`` which they are in force."""
    return (initial.select(*columns, F.lit(START).alias("since"))
            .unionByName(loaded.select(*columns, F.col("land_date").alias("since"))))


def _histories(rows: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """One row per key with its versions in order; a key has at most one for each landing day."""
    return rows.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("since", value))).alias(name))


def _in_force(history: str, day: str) -> Column:
    """The version in force after the load of ``day``; null if there was none yet."""
    known = F.filter(history, lambda x: x.since <= F.col(day))
    return F.get(known, F.size(known) - 1)


def marks(first: dt.date, latest: dict[dt.date, dt.date], days: Sequence[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """Each day with the mark of its step; ``latest`` is the latest order date that first shows in a sale on a day."""
    out, mark = [], max([first, *(date for day, date in latest.items() if day == START)])
    for day in days:
        out.append((day, mark))
        mark = max(mark, latest.get(day, mark))
    return out


def all_step_changes(carts: DataFrame, lines: DataFrame, products: DataFrame, first_mark: dt.date, days: Sequence[dt.date]) -> DataFrame:
    """The rows that each day's step writes: ``land_date`` and the columns of a step's changes.

    ``carts``, ``lines`` and ``products`` are :func:`versions` of the raw tables.
    """
    spark = carts.sparkSession
    of_cart = Window.partitionBy("cart_id")
    recent = F.coalesce(F.col("order_date") >= F.lit(first_mark), F.lit(False))
    carts = (carts.select("cart_id", F.col("user_id").alias("customer_id"), F.col("date").alias("order_date"), "since")
             .withColumn("until", F.lead("since").over(of_cart.orderBy("since")))
             .withColumn("recent", recent).withColumn("_ever", F.max(recent).over(of_cart)).where("_ever").drop("_ever")
             .checkpoint())
    # Dealt out by cart once, for the join and the groups.
    lines = _histories(lines.repartition("cart_id").join(carts.select("cart_id").distinct(), "cart_id", "left_semi"),
                       FACT_KEY, "quantity", "quantities").checkpoint()
    prices = _histories(products, ["product_id"], "price", "prices")

    # A cart shows in the fact from the day on which one of its lines has a known product.
    shown = (lines.join(prices.select("product_id", F.get("prices", F.lit(0)).since.alias("_known")), "product_id")
             .groupBy("cart_id").agg(F.min(F.greatest(F.get("quantities", F.lit(0)).since, "_known")).alias("_shown")))
    dated = (carts.where("recent").join(shown, "cart_id").withColumn("since", F.greatest("since", "_shown"))
             .where(F.col("until").isNull() | (F.col("since") < F.col("until"))))
    latest = dict(dated.groupBy("since").agg(F.max("order_date")).collect())  # one row per day
    steps = spark.createDataFrame(marks(first_mark, latest, days), "land_date date, mark date")

    written = (carts.where("recent").join(F.broadcast(steps), (F.col("land_date") >= F.col("since")) & (F.col("order_date") >= F.col("mark"))
                                          & (F.col("until").isNull() | (F.col("land_date") < F.col("until"))))
               .select("cart_id", "customer_id", "order_date", "land_date"))
    before = carts.where(F.col("since") == F.lit(START)).select("cart_id", "customer_id", "order_date", F.col("since").alias("land_date"))
    sales = (written.unionByName(before).join(lines, "cart_id")
             .withColumn("_line", _in_force("quantities", "land_date")).where(F.col("_line").isNotNull()).drop("quantities")
             .join(prices, "product_id")
             .withColumn("_price", _in_force("prices", "land_date")).where(F.col("_price").isNotNull())
             .select("land_date", "cart_id", "customer_id", "order_date", "product_id", F.col("_line.quantity").alias("quantity"),
                     (F.col("_line.quantity").cast("decimal(10,0)") * F.col("_price.price")).cast(AMOUNT).alias("line_amount")))
    old = F.lag(F.struct(*VALUES)).over(Window.partitionBy(*FACT_KEY).orderBy("land_date"))
    return (sales.withColumn("old", old).where(F.col("land_date") > F.lit(START))
            .select("land_date", *FACT_COLUMNS, F.when(F.col("old").isNull(), "inserted").otherwise("replaced").alias("action"),
                    (~F.struct(*VALUES).eqNullSafe(F.col("old"))).alias("changed"), "old"))


def net_changes(changes: DataFrame) -> DataFrame:
    """The changes of many steps as those of one: each key's last values beside those before the first step."""
    values = [c for c in changes.columns if c not in (*FACT_KEY, "land_date", "old", "action", "changed")]
    net = changes.groupBy(*FACT_KEY).agg(F.max_by(F.struct(*values), "land_date").alias("_new"), F.min_by("old", "land_date").alias("old"))
    return net.select(*FACT_KEY, *(F.col(f"_new.{c}").alias(c) for c in values), "old").select(*FACT_COLUMNS, "old")
