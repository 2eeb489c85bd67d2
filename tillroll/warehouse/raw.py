"""The raw tables as a base and one small folder per loaded day.

A load writes the rows of its day and nothing else. Reading puts the last row of
every changed key in place of the stored one. When the changed rows of a table
reach a fifth of it, the table is written once in full and becomes the new base, so
the cost of rewriting stays in proportion to the rows that were loaded.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType, StructField, StructType

from tillroll.functions.dates import moment
from tillroll.operators.upsert import last_per_key, upsert
from tillroll.schemas import RAW_TABLES, conform, empty_table
from tillroll.sources.statestore import StateStore
from tillroll.sources.tables import RawState

#: Share of a table's rows that may lie in day folders before it is written anew.
MOST_CHANGED = 0.2


@dataclass(frozen=True)
class Layers:
    """One raw table: the folder of its base, one folder per later load, and its numbers of rows.

    ``copies`` says that the base may hold repeated rows, as tables from elsewhere do.
    """

    name: str
    base: str
    days: tuple[str, ...] = ()
    rows: int = 0
    changed: int = 0
    copies: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        schema, keys = RAW_TABLES[self.name]
        base = conform(spark.read.parquet(self.base), schema) if self.base else empty_table(spark, self.name)
        if self.copies:
            # Few rows repeat. The upsert needs the same partitions; without one, those of the join with the carts serve.
            base = base.repartition(*(keys if self.days else keys[:1])).distinct()
        if not self.days:
            return base
        changes = spark.read.schema(StructType([*schema.fields, StructField("_new", BooleanType()), StructField("_load", StringType())])).parquet(*self.days)
        return upsert(base, last_per_key(changes.drop("_new"), keys, "_load"), keys)

    def keys(self, spark: SparkSession) -> DataFrame:
        """The keys of the table; one that was loaded again stands here more than once."""
        schema, keys = RAW_TABLES[self.name]
        parts = [conform(spark.read.parquet(self.base), schema).select(*keys)] if self.base else []
        parts += [spark.read.schema(schema).parquet(*self.days).select(*keys)] if self.days else []
        return reduce(DataFrame.union, parts) if parts else empty_table(spark, self.name).select(*keys)


class RawTables:
    """The four raw tables, as they are after some load."""

    def __init__(self, spark: SparkSession, layers: dict[str, Layers]):
        self.spark = spark
        self.layers = layers

    @classmethod
    def initial(cls, spark: SparkSession, root: str) -> RawTables:
        """``<root>/<table>.parquet``, or an empty table where there is none."""
        store = StateStore(spark, root)
        layers = {}
        for name in RAW_TABLES:
            path = store.path(f"{name}.parquet")
            start = Layers(name, path if store.exists(path) else "", copies=name == "raw_cart_items")
            layers[name] = replace(start, rows=start.read(spark).count())
        return cls(spark, layers)

    @classmethod
    def from_record(cls, spark: SparkSession, record: dict) -> RawTables:
        """The tables that :meth:`record` described."""
        return cls(spark, {name: Layers(**{**r, "days": tuple(r["days"])}) for name, r in record.items()})

    def record(self) -> dict:
        """Everything needed to read the tables again, for a small JSON file."""
        return {name: asdict(layer) for name, layer in self.layers.items()}

    def state(self) -> RawState:
        return RawState.of({name: layer.read(self.spark) for name, layer in self.layers.items()}, lines_unique=True)

    def last_load(self) -> RawState:
        """The rows that the latest load wrote, as it wrote them: a key that it repeats stands here twice."""
        return RawState.of({name: conform(self.spark.read.parquet(layer.days[-1]), RAW_TABLES[name][0]) for name, layer in self.layers.items()})

    def rows(self) -> dict[str, int]:
        return {name: layer.rows for name, layer in self.layers.items()}

    def load(self, batch: dict[str, DataFrame], run_ts: dt.datetime, folder: str) -> tuple[RawTables, list[dict]]:
        """The tables with ``batch`` on top, and what it did to each: rows before, inserted, updated, after.

        All four parts are written below ``folder`` before any counts. Of the
        stored tables only the keys are read, to tell new rows from replaced ones.
        """
        store = StateStore(self.spark, folder)
        layers, report = {}, []
        for name, layer in self.layers.items():
            schema, keys = RAW_TABLES[name]
            rows = batch[name]
            if "_ingested_at" in schema.names:
                rows = rows.withColumn("_ingested_at", moment(run_ts).cast("timestamp"))
            known = (layer.keys(self.spark).join(rows.select(*keys), keys, "left_semi").distinct()
                     .withColumn("_known", F.lit(True)))
            seen = Observation(f"load_{name}")
            (rows.join(known, keys, "left")
             .select(*schema.names, F.col("_known").isNull().alias("_new"), F.lit(f"{run_ts:%Y-%m-%dT%H:%M:%S.%f}").alias("_load"))
             .observe(seen, F.count("*").alias("rows"), F.count_if("_new").alias("new"))
             .write.parquet(f"{folder}/{name}"))
            total, new = seen.get["rows"], seen.get["new"]
            layers[name] = replace(layer, days=(*layer.days, f"{folder}/{name}"), rows=layer.rows + new, changed=layer.changed + total)
            report.append(dict(table=name, rows_before=layer.rows, inserted=new, updated=total - new, rows_after=layer.rows + new,
                               status="loaded"))
        store.commit(folder)
        return RawTables(self.spark, layers), report

    def load_days(self, batches: dict[str, DataFrame], days: Sequence[dt.date], run_time: Column, folder: str) -> list[RawTables]:
        """The tables after each of ``days``, as if one had been loaded after the other.

        ``batches`` hold the rows of all these days, with their ``land_date``; ``run_time``
        is the time of a row's load. Every table is written in one pass, with one folder
        for each day, and its new keys are counted on the first day that brings them.
        """
        store = StateStore(self.spark, folder)
        after = [{} for _ in days]
        for name, layer in self.layers.items():
            schema, keys = RAW_TABLES[name]
            rows = batches[name]
            if "_ingested_at" in schema.names:
                rows = rows.withColumn("_ingested_at", run_time.cast("timestamp"))
            (rows.select(*schema.names, F.date_format(run_time, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("_load"), "land_date")
             .hint("rebalance", "land_date")  # a day's rows in few files, a large day in several tasks
             .write.partitionBy("land_date").parquet(f"{folder}/{name}"))
            written = self.spark.read.schema(StructType([*schema.fields, StructField("land_date", DateType())])).parquet(f"{folder}/{name}")
            total = dict(written.groupBy("land_date").count().collect())  # one row per day, here and below
            new = dict(written.groupBy(*keys).agg(F.min("land_date").alias("land_date")).join(layer.keys(self.spark), keys, "left_anti")
                       .groupBy("land_date").count().collect())
            for k, day in enumerate(days):
                if day in total:
                    layer = replace(layer, days=(*layer.days, f"{folder}/{name}/land_date={day}"), rows=layer.rows + new.get(day, 0),
                                    changed=layer.changed + total[day])
                after[k][name] = layer
        store.commit(folder)
        return [RawTables(self.spark, layers) for layers in after]

    def compacted(self, folder: str) -> RawTables:
        """The same tables, with those written in full below ``folder`` whose changed rows are many."""
        layers = {}
        for name, layer in self.layers.items():
            if layer.days and layer.changed > MOST_CHANGED * layer.rows:
                layer.read(self.spark).write.parquet(f"{folder}/{name}")
                layer = Layers(name, f"{folder}/{name}", rows=layer.rows)
            layers[name] = layer
        return RawTables(self.spark, layers)
