"""Whether customers order again after early, punctual and late deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numeric import percentage
from orderlens.sources.records import CURRENT_ORDER_ITEMS_SQL

DELIVERIES = ("late", "on_time", "early", "unknown")


def customer_orders(current_items: DataFrame) -> DataFrame:
    """One row per order of a customer: its time (its earliest item's) and its delivery by its greatest delay."""
    orders = current_items.where("customer_id IS NOT NULL AND order_ts IS NOT NULL").groupBy("customer_id", "order_id").agg(
        F.min("order_ts").alias("time"), F.max(F.col("days_real") - F.col("days_scheduled")).alias("delay"))
    delay = F.col("delay")
    return orders.select("customer_id", "order_id", "time", F.when(delay > 0, "late").when(delay == 0, "on_time")
                         .when(delay < 0, "early").otherwise("unknown").alias("delivery"))


def repeat_orders_after_delivery(orders: DataFrame, days: int = 90) -> DataFrame:
    """Per delivery: orders, and how many of them the same customer followed with a later one within ``days`` days.

    ``orders`` are rows of :func:`customer_orders`; it is read twice, so pass a
    written table.  Orders too recent to have had all those days are left out.

    Orders are counted per customer and moment, then per customer and calendar day.
    All orders of a day but its last ones are followed that day; for the
    last ones the customer's next day with an order decides.  So only days are put in order,
    and an account with a large part of all orders fills no task.
    """
    latest = orders.agg(F.max("time")).first()[0]
    span = F.expr(f"INTERVAL '{days}' DAY")
    due = F.col("time") <= F.lit(latest and str(latest)).cast("timestamp_ntz") - span
    counts = lambda of: F.struct(*[of(d).alias(d) for d in DELIVERIES])
    moments = orders.groupBy("customer_id", "time").agg(counts(lambda d: F.count_if(due & (F.col("delivery") == d))).alias("n"))
    per_day = moments.groupBy("customer_id", F.to_date("time").alias("day")).agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.max_by("n", "time").alias("n_last"),
        counts(lambda d: F.sum(F.col("n")[d])).alias("n"))
    following = F.lead("first").over(Window.partitionBy("customer_id").orderBy("day"))
    followed = F.coalesce(following <= F.col("last") + span, F.lit(False))
    each = F.explode(F.array(*[F.struct(
        F.lit(d).alias("delivery"), F.col("n")[d].alias("n"),
        (F.col("n")[d] - F.when(F.col("followed"), 0).otherwise(F.col("n_last")[d])).alias("repeated")) for d in DELIVERIES]))
    return (per_day.withColumn("followed", followed).select(each.alias("each")).select("each.*")
            .groupBy("delivery").agg(F.sum("n").alias("n_orders"), F.sum("repeated").alias("n_repeated")).where("n_orders > 0")
            .withColumn("repeat_pct", percentage(F.col("n_repeated"), F.col("n_orders"))))


# Reference SQL (DuckDB, view ``order_records``): each order looks ahead over its customer's orders.
REPEAT_ORDERS_AFTER_DELIVERY_SQL = f"""
WITH o AS (
  SELECT customer_id, order_id, min(order_ts) AS time, max(days_real - days_scheduled) AS delay
  FROM ({CURRENT_ORDER_ITEMS_SQL}) WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL GROUP BY ALL
), r AS (
  SELECT CASE WHEN delay > 0 THEN 'late' WHEN delay = 0 THEN 'on_time' WHEN delay < 0 THEN 'early' ELSE 'unknown' END AS delivery,
         EXISTS (SELECT 1 FROM o AS n WHERE n.customer_id = o.customer_id AND n.time > o.time
                 AND n.time <= o.time + INTERVAL 90 DAY) AS repeated
  FROM o WHERE time <= (SELECT max(time) FROM o) - INTERVAL 90 DAY
)
SELECT delivery, count(*) AS n_orders, count_if(repeated) AS n_repeated, 100.0 * count_if(repeated) / count(*) AS repeat_pct
FROM r GROUP BY 1
"""
