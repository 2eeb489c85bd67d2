"""Declared data checks over the models: not-null, uniqueness and relationships.

Each check is an aggregate or anti join over one model, so every check is a
distributed job whose output is bounded by its failures, never by the model.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.models import Models, build_models, int_order_items, model_sql, models_at
from tillroll.sources.tables import RawState

# The declared checks: (model, column).
NOT_NULL = [
    ("stg_products", "product_id"),
    ("stg_users", "user_id"),
    ("stg_carts", "cart_id"),
    ("stg_cart_items", "cart_id"),
    ("stg_cart_items", "product_id"),
    ("dim_product", "product_id"),
    ("dim_customer", "customer_id"),
    ("fct_sales", "cart_id"),
]
UNIQUE = [
    ("stg_products", "product_id"),
    ("stg_users", "user_id"),
    ("stg_carts", "cart_id"),
    ("dim_product", "product_id"),
    ("dim_customer", "customer_id"),
]
# (child model, child column, parent model, parent column)
RELATIONSHIPS = [
    ("int_order_items", "product_id", "stg_products", "product_id"),
    ("fct_sales", "product_id", "dim_product", "product_id"),
]


class CheckFailed(RuntimeError):
    """Raised when a run is asked to stop on any failing check."""


def _model(m: Models, name: str) -> DataFrame:
    return getattr(m, name)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(m: Models) -> DataFrame:
    """One row per not-null check: rows of the model whose column is NULL.

    Checks on the same model share one aggregate, so each model is scanned once.
    """
    by_model: dict[str, list[str]] = {}
    for model, column in NOT_NULL:
        by_model.setdefault(model, []).append(column)
    parts = []
    for model, columns in by_model.items():
        counts = _model(m, model).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        for c in columns:
            parts.append(counts.select(F.lit(model).alias("model"), F.lit(c).alias("column"),
                                       F.col(c).cast("long").alias("failures")))
    return _union(parts)


def check_unique(m: Models) -> DataFrame:
    """Non-null key values that occur in more than one row of their model."""
    parts = []
    for model, column in UNIQUE:
        repeated = (_model(m, model).where(F.col(column).isNotNull())
                    .groupBy(column).agg(F.count(F.lit(1)).alias("n_records"))
                    .where(F.col("n_records") > 1))
        parts.append(repeated.select(F.lit(model).alias("model"), F.lit(column).alias("column"),
                                     F.col(column).cast("long").alias("value"), "n_records"))
    return _union(parts)


def check_relationships(m: Models, parents: Models | None = None) -> DataFrame:
    """Child rows whose non-null key matches no parent key (repeats each reported).

    ``parents`` are models to look for the parents in, where ``m`` holds some rows only.
    """
    parts = []
    for child, column, parent, pcolumn in RELATIONSHIPS:
        keys = _model(parents or m, parent).select(F.col(pcolumn).alias(column)).where(F.col(column).isNotNull())
        orphans = (_model(m, child).select(column).where(F.col(column).isNotNull())
                   .join(keys, column, "left_anti"))
        parts.append(orphans.select(F.lit(child).alias("model"), F.lit(column).alias("column"),
                                    F.col(column).cast("long").alias("value")))
    return _union(parts)


def check_suite(m: Models, parents: Models | None = None) -> DataFrame:
    """All fifteen checks with their failure counts and pass or fail status."""
    not_null = check_not_null(m).select("model", "column", F.lit("not_null").alias("check"), "failures")
    unique_counts = (check_unique(m).groupBy("model", "column")
                     .agg(F.count(F.lit(1)).alias("failures")))
    rel_counts = (check_relationships(m, parents).groupBy("model", "column")
                  .agg(F.count(F.lit(1)).alias("failures")))
    spark = m.stg_products.sparkSession
    declared_u = spark.createDataFrame(UNIQUE, "model string, column string")
    declared_r = spark.createDataFrame([(c, col) for c, col, _, _ in RELATIONSHIPS], "model string, column string")
    # The declared lists are fixed and tiny; a check without failures has no
    # row in the counts and is filled in with zero.
    unique = (declared_u.join(F.broadcast(unique_counts), ["model", "column"], "left")
              .select("model", "column", F.lit("unique").alias("check"),
                      F.coalesce("failures", F.lit(0)).cast("long").alias("failures")))
    rel = (declared_r.join(F.broadcast(rel_counts), ["model", "column"], "left")
           .select("model", "column", F.lit("relationships").alias("check"),
                   F.coalesce("failures", F.lit(0)).cast("long").alias("failures")))
    out = not_null.unionByName(unique).unionByName(rel)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def changed_models(whole: Models, day: RawState, sales: DataFrame) -> Models:
    """The models' rows that one load changed: those of its own records, and the ``sales`` it wrote.

    After a pass over the whole models, checking these rows finds what the load
    damaged. Of the whole models only the products are read, as parents.
    """
    m = build_models(day)
    return replace(m, int_order_items=int_order_items(m.stg_cart_items, whole.stg_products), fct_sales=sales)


def run_checks(m: Models, fail_on_error: bool = True, parents: Models | None = None) -> list[dict]:
    """Evaluate the suite; raise :class:`CheckFailed` when any check fails."""
    rows = [r.asDict() for r in check_suite(m, parents).collect()]
    failed = [r for r in rows if r["status"] == "fail"]
    if failed and fail_on_error:
        names = ", ".join(f"{r['check']}({r['model']}.{r['column']})" for r in failed)
        raise CheckFailed(f"{len(failed)} data checks failed: {names}")
    return rows


def check_not_null_job(spark: SparkSession, root: str) -> DataFrame:
    return check_not_null(models_at(spark, root))


def check_unique_job(spark: SparkSession, root: str) -> DataFrame:
    return check_unique(models_at(spark, root))


def check_relationships_job(spark: SparkSession, root: str) -> DataFrame:
    return check_relationships(models_at(spark, root))


def check_suite_job(spark: SparkSession, root: str) -> DataFrame:
    return check_suite(models_at(spark, root))


# Reference SQL (DuckDB) over the model CTEs.
CHECK_NOT_NULL_SQL = model_sql(" UNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {m}"
    for m, c in NOT_NULL))
CHECK_UNIQUE_SQL = model_sql(" UNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS \"column\", CAST({c} AS BIGINT) AS value, count(*) AS n_records "
    f"FROM {m} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for m, c in UNIQUE))
CHECK_RELATIONSHIPS_SQL = model_sql(" UNION ALL ".join(
    f"SELECT '{ch}' AS model, '{c}' AS \"column\", CAST({c} AS BIGINT) AS value FROM {ch} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"
    for ch, c, p, pc in RELATIONSHIPS))
