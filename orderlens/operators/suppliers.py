"""Response time of each supplier, from order lines that name one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import calendar_days


def supplier_response_time_by_supplier(lineitem: DataFrame, orders: DataFrame, supplier: DataFrame) -> DataFrame:
    """Per supplier: its lines shipped on or after the order date, and their mean calendar days from order to shipment.

    Lines meet their orders first and are then reduced to one row per supplier in
    each task, so both large tables are shuffled once at most and suppliers join
    a table of their own size.  A supplier without such lines has 0 and NULL.
    """
    days = calendar_days("l_shipdate", "o_orderdate")
    lines = lineitem.where("l_shipdate IS NOT NULL AND l_suppkey IS NOT NULL").join(
        orders.where("o_orderdate IS NOT NULL"), F.col("l_orderkey") == F.col("o_orderkey"))
    times = lines.where(days >= 0).groupBy(F.col("l_suppkey").alias("s_suppkey")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.avg(days).alias("supplier_response_time"))
    return supplier.select("s_suppkey", "s_name").join(times, "s_suppkey", "left").select(
        "s_suppkey", "s_name", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), "supplier_response_time")


# Reference SQL (DuckDB, views ``lineitem``, ``orders`` and ``supplier``).
SUPPLIER_RESPONSE_TIME_BY_SUPPLIER_SQL = """
SELECT s_suppkey, s_name, count(d) AS n_lines, avg(d) AS supplier_response_time
FROM supplier LEFT JOIN (
  SELECT l_suppkey, date_diff('day', CAST(o_orderdate AS DATE), CAST(l_shipdate AS DATE)) AS d
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey
) ON l_suppkey = s_suppkey AND d >= 0
GROUP BY ALL
"""
