"""The sales fact stored by order month.

Each month lies in a folder of its own. A step first writes the rows that it
inserts or replaces, beside the values they had, and then writes anew only the
months that hold such rows, before or after. A cart that moves to another month so
leaves its old one. The folders of all other months stay as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.statestore import StateStore

FACT_KEY = ["cart_id", "product_id"]
FACT_SCHEMA = "cart_id bigint, customer_id bigint, order_date date, product_id bigint, quantity int, line_amount decimal(21,2)"
FACT_COLUMNS = [field.split()[0] for field in FACT_SCHEMA.split(", ")]
VALUES = [c for c in FACT_COLUMNS if c not in FACT_KEY]
#: Columns of a step's changes: the new row, what happened to it, and its old values.
CHANGES_SCHEMA = FACT_SCHEMA + ", action string, changed boolean, old struct<customer_id: bigint, order_date: date, quantity: int, line_amount: decimal(21,2)>"


def month_of(order_date: Column | str) -> Column:
    """Name of the month's folder; rows without a date have one of their own."""
    return F.coalesce(F.date_format(order_date, "yyyy-MM"), F.lit("undated"))


def step_changes(fact: DataFrame, written: DataFrame) -> DataFrame:
    """``written`` rows with action ('inserted' or 'replaced'), whether any value changed, and their old values."""
    old = fact.select(*FACT_KEY, F.struct(*VALUES).alias("old"))
    action = F.when(F.col("old").isNull(), "inserted").otherwise("replaced")
    return (written.select(*FACT_COLUMNS).join(old, FACT_KEY, "left")
            .select(*FACT_COLUMNS, action.alias("action"), (~F.struct(*VALUES).eqNullSafe(F.col("old"))).alias("changed"), "old"))


def all_new(fact: DataFrame) -> DataFrame:
    """A whole fact as the changes of a first step: nothing stood there before."""
    return fact.select(*FACT_COLUMNS, F.lit("inserted").alias("action"), F.lit(True).alias("changed"),
                       F.lit(None).cast(CHANGES_SCHEMA.partition("old ")[2].replace(": ", ":")).alias("old"))


@dataclass(frozen=True)
class MonthlyFact:
    """``months`` names the folder of every order month."""

    spark: SparkSession
    months: dict[str, str]

    def read(self) -> DataFrame:
        return self._of(self.months.values())

    def _of(self, folders) -> DataFrame:
        folders = list(folders)
        return self.spark.read.schema(FACT_SCHEMA).parquet(*folders) if folders else self.spark.createDataFrame([], FACT_SCHEMA)

    @classmethod
    def write(cls, rows: DataFrame, folder: str) -> MonthlyFact:
        """A fact of ``rows``, stored below ``folder``."""
        spark = rows.sparkSession
        (rows.select(*FACT_COLUMNS, month_of("order_date").alias("month"))
         .hint("rebalance", "month")  # a month's rows in few files, a large month in several tasks
         .write.partitionBy("month").parquet(folder))
        names = [n for n in StateStore(spark, folder).list_names(folder) if n.startswith("month=")]
        return cls(spark, {n.removeprefix("month="): f"{folder}/{n}" for n in names})

    def replaced(self, changes: DataFrame, folder: str) -> MonthlyFact:
        """The fact with the rows of ``changes`` in place of those with their keys; touched months go to ``folder``."""
        before = F.when(F.col("old").isNotNull(), month_of("old.order_date"))
        touched = {m for row in changes.select(month_of("order_date"), before).distinct().collect() for m in row if m}  # months, not rows
        if not touched:
            return self
        kept = self._of(path for month, path in self.months.items() if month in touched).join(changes.select(*FACT_KEY), FACT_KEY, "left_anti")
        written = MonthlyFact.write(kept.select(*FACT_COLUMNS).unionByName(changes.select(*FACT_COLUMNS)), folder)
        return MonthlyFact(self.spark, {m: p for m, p in self.months.items() if m not in touched} | written.months)
