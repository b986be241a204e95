"""Groups of customers by how recently, how often and for how much they order."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.sources.records import CURRENT_ORDER_ITEMS_SQL

MEASURES = ("days_since_order", "n_orders", "total_sales")
#: Customers closer than this in every scaled measure are one weighted point when the groups are learned.
CELL = 0.1
#: Starting points tried; the groups with the smallest distances are taken.
STARTS = 3


def customer_measures(current_items: DataFrame) -> DataFrame:
    """Per customer: days from its latest order to the latest of all, distinct orders, and sales.

    Items without a customer or an order time are left out.  Items are added up per
    order first, so an account with a large part of all orders fills no task.
    """
    items = current_items.where("customer_id IS NOT NULL AND order_ts IS NOT NULL")
    latest = items.agg(F.to_date(F.max("order_ts"))).scalar()
    orders = items.groupBy("customer_id", "order_id").agg(F.max("order_ts").alias("time"), F.sum("sales").alias("sales"))
    return orders.groupBy("customer_id").agg(
        F.max("time").alias("time"), F.count(F.lit(1)).alias("n_orders"), F.coalesce(F.sum("sales"), F.lit(0.0)).alias("total_sales"),
    ).select("customer_id", F.datediff(latest, F.to_date("time")).alias("days_since_order"), "n_orders", "total_sales")


def _scaled(customers: DataFrame) -> list[Column]:
    """ln(1 + x) of each measure with mean 0 and variance 1; 0 for a measure that is equal for all."""
    logs = {m: F.log1p(F.greatest(F.col(m).cast("double"), F.lit(0.0))) for m in MEASURES}
    stats = customers.agg(*[f(x).alias(f"{name}_{m}") for m, x in logs.items() for name, f in (("mean", F.mean), ("std", F.stddev_pop))]).first()
    return [((x - stats[f"mean_{m}"]) / (stats[f"std_{m}"] or 1.0)).alias(m) for m, x in logs.items()]


def customer_order_groups(customers: DataFrame, groups: int = 5) -> DataFrame:
    """``customers``, rows of :func:`customer_measures`, with ``customer_group`` from 1 to ``groups`` (k-means).

    ``customers`` is read several times, so pass a written table.  The groups are
    learned from small cells of the scaled measures, weighted by their
    customers: there are only so many cells, however many customers there are.  The
    cells are put in order first, so that row order does not matter.  Customers with equal
    measures share a group; with fewer different customers than groups, some groups stay empty.
    """
    if customers.isEmpty():
        return customers.withColumn("customer_group", F.lit(None).cast("int"))
    scaled = _scaled(customers)
    cells = customers.select(*[F.round(x / CELL).alias(m) for x, m in zip(scaled, MEASURES)]).groupBy(*MEASURES).agg(
        F.count(F.lit(1)).cast("double").alias("n")).orderBy(*MEASURES)
    points = cells.select("n", array_to_vector(F.array(*[F.col(m) * CELL for m in MEASURES])).alias("point")).persist()
    n_cells = points.count()
    if n_cells == 1:
        points.unpersist()
        return customers.withColumn("customer_group", F.lit(1))
    kmeans = KMeans(k=min(groups, n_cells), featuresCol="point", weightCol="n", predictionCol="group", maxIter=50)
    models = [kmeans.setSeed(seed).fit(points) for seed in range(STARTS)]
    points.unpersist()
    best = min(models, key=lambda m: m.summary.trainingCost)
    grouped = best.transform(customers.withColumn("point", array_to_vector(F.array(*scaled))))
    return grouped.select("customer_id", *MEASURES, (F.col("group") + 1).alias("customer_group"))


# Reference SQL (DuckDB, view ``order_records``): what the groups are learned from.
CUSTOMER_MEASURES_SQL = f"""
WITH i AS (SELECT * FROM ({CURRENT_ORDER_ITEMS_SQL}) WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL)
SELECT customer_id, CAST((SELECT CAST(max(order_ts) AS DATE) FROM i) - CAST(max(order_ts) AS DATE) AS INTEGER) AS days_since_order,
       count(DISTINCT order_id) AS n_orders, coalesce(sum(sales), 0) AS total_sales
FROM i GROUP BY customer_id
"""
