"""Products that are ordered together more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_ordered_together(raw: DataFrame) -> DataFrame:
    """One row per pair of products with a common order: orders with both and with each, and the pair's lift.

    An order's basket holds each of its products once, however many rows, versions or
    items name it.  The lift is the number of common orders over the number
    expected if products were ordered independently of each other.

    One shuffle gathers the baskets for the counts of pairs and of products.  Pairs are counted
    within each task before they are shuffled, so popular ones cost no more than others.
    """
    baskets = raw.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    firsts = baskets.select("products", F.posexplode("products").alias("place", "product_a"))
    later = F.slice("products", F.col("place") + 2, F.size("products"))
    together = firsts.select("product_a", F.explode(later).alias("product_b")).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders"))
    each = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    n_baskets = baskets.agg(F.count(F.lit(1))).scalar().cast("double")
    of = lambda side: each.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"n_orders_{side}"))
    lift = F.col("n_orders") * n_baskets / (F.col("n_orders_a").cast("double") * F.col("n_orders_b"))
    return together.join(of("a"), "product_a").join(of("b"), "product_b").select(
        "product_a", "product_b", "n_orders", "n_orders_a", "n_orders_b", lift.alias("lift"))


# Reference SQL (DuckDB, view ``order_records``): baskets joined with themselves.
PRODUCTS_ORDERED_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_records),
     p AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
     t AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS n_orders
           FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, n_orders, a.n AS n_orders_a, c.n AS n_orders_b,
       CAST(n_orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (CAST(a.n AS DOUBLE) * c.n) AS lift
FROM t JOIN p a ON a.product_id = product_a JOIN p c ON c.product_id = product_b
"""
