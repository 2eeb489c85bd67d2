"""Products to recommend to each customer, from what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.pairs import co_occurring_pairs
from tillroll.plans.models import model_sql, models_at


def similar_products(fact: DataFrame, min_carts: int = 3) -> DataFrame:
    """product_id, other_id and similarity, both ways round, of products that share at least ``min_carts`` carts.

    Similarity is the share of carts with both among carts with at least one.
    """
    lines = fact.select("cart_id", "product_id").distinct()
    carts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("carts"))
    a, b = (carts.select(F.col("product_id").alias(f"item_{x}"), F.col("carts").alias(f"carts_{x}")) for x in "ab")
    pairs = (co_occurring_pairs(lines, "cart_id", "product_id", min_carts).join(a, "item_a").join(b, "item_b")
             .withColumn("similarity", F.col("groups") / (F.col("carts_a") + F.col("carts_b") - F.col("groups"))))
    ways = F.explode(F.array(F.struct(F.col("item_a").alias("product_id"), F.col("item_b").alias("other_id")),
                             F.struct(F.col("item_b").alias("product_id"), F.col("item_a").alias("other_id"))))
    return pairs.select(ways.alias("way"), "similarity").select("way.*", "similarity")


def product_recommendations(fact: DataFrame, most: int = 5, many: int = 100) -> DataFrame:
    """Up to ``most`` products per customer that they haven't bought, most similar to a bought one first.

    Of each bought product's partners, only the best ``most`` that aren't bought yet
    can count. A customer who bought n products finds them among the first n + ``most``.
    They are picked at once where a customer bought up to ``many`` products, whose
    list is then short; for others, such as guest accounts, bought ones are joined away.
    """
    bought = fact.where(F.col("customer_id").isNotNull()).select("customer_id", "product_id").distinct()
    sizes = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_bought"))
    best_first = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "other_id")
    partners = similar_products(fact).withColumn("place", F.row_number().over(best_first)).checkpoint()

    owned = (bought.join(sizes.where(F.col("n_bought") <= many), "customer_id").groupBy("customer_id")
             .agg(F.collect_list("product_id").alias("owned")))
    first = (partners.where(F.col("place") <= many + most).groupBy("product_id")
             .agg(F.sort_array(F.collect_list(F.struct("place", "other_id", "similarity"))).alias("first")))
    unknown = F.filter(F.slice("first", 1, F.size("owned") + most), lambda x: ~F.array_contains("owned", x.other_id))
    few = (owned.select("customer_id", "owned", F.explode("owned").alias("product_id")).join(first, "product_id")
           .select("customer_id", "product_id", F.explode(F.slice(unknown, 1, most)).alias("partner"))
           .select("customer_id", "product_id", F.col("partner.other_id").alias("candidate"), "partner.similarity"))
    lots = (bought.join(sizes.where(F.col("n_bought") > many), "customer_id").join(partners, "product_id")
            .where(F.col("place") <= F.col("n_bought") + most)
            .select("customer_id", "product_id", F.col("other_id").alias("candidate"), "similarity")
            .join(bought.withColumnRenamed("product_id", "candidate"), ["customer_id", "candidate"], "left_anti"))

    new = (few.unionByName(lots).groupBy("customer_id", "candidate")
           .agg(F.max(F.struct("similarity", (-F.col("product_id")).alias("minus_id"))).alias("best")))
    order = Window.partitionBy("customer_id").orderBy(F.desc("best.similarity"), "candidate")
    return (new.withColumn("position", F.row_number().over(order)).where(F.col("position") <= most)
            .select("customer_id", "position", F.col("candidate").alias("product_id"),
                    F.col("best.similarity").alias("score"), (-F.col("best.minus_id")).alias("because_of")))


def product_recommendations_job(spark: SparkSession, root: str) -> DataFrame:
    return product_recommendations(models_at(spark, root).fct_sales)


# Reference SQL (DuckDB): all candidates of every customer, without the bound on partners.
PRODUCT_RECOMMENDATIONS_SQL = model_sql(""",
lines AS (SELECT DISTINCT cart_id, product_id FROM fct_sales),
carts AS (SELECT product_id, count(*) AS n FROM lines GROUP BY 1),
together AS (
  SELECT a.product_id AS p, b.product_id AS q, count(*) AS n
  FROM lines a JOIN lines b ON a.cart_id = b.cart_id AND a.product_id <> b.product_id GROUP BY 1, 2 HAVING count(*) >= 3),
alike AS (
  SELECT p, q, CAST(t.n AS DOUBLE) / (a.n + b.n - t.n) AS score
  FROM together t JOIN carts a ON a.product_id = p JOIN carts b ON b.product_id = q),
bought AS (SELECT DISTINCT customer_id, product_id FROM fct_sales WHERE customer_id IS NOT NULL),
best AS (
  SELECT customer_id, q, score, p, row_number() OVER (PARTITION BY customer_id, q ORDER BY score DESC, p) AS k
  FROM bought JOIN alike ON product_id = p),
ranked AS (
  SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, q) AS INTEGER) AS position,
         q AS product_id, score, p AS because_of
  FROM best WHERE k = 1 AND NOT EXISTS (
    SELECT 1 FROM bought b WHERE b.customer_id = best.customer_id AND b.product_id = best.q))
SELECT * FROM ranked WHERE position <= 5
""")
