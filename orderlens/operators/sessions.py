"""Visits to the web shop: requests of one client with no long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.traffic import is_cart_addition, is_product_view, request_digest

CLIENT = ["ip", "user_agent"]


def web_shop_sessions(access_logs: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """One row per session with its first and last request, and how many requests, views and cart additions it has.

    A client is an address and a client software (NULL is one of its own).  A
    request that comes more than ``pause_minutes`` after the client's previous one
    starts a new session.  Lines logged twice count once.

    Time is cut into slots as long as the pause.  Requests of a client within one
    slot are always of the same session, so each slot is first reduced to one
    row, before the shuffle where possible, and only slots are put in order.  A crawler
    with a third of all requests is thus as cheap as any client that is always there.
    """
    pause = f"{pause_minutes} minutes"
    requests = access_logs.select(*CLIENT, "ts", request_digest().alias("request"),
                                  F.coalesce(is_product_view(), F.lit(False)).alias("view"),
                                  F.coalesce(is_cart_addition(), F.lit(False)).alias("cart")).distinct()
    slots = requests.groupBy(*CLIENT, F.window("ts", pause)["start"].alias("slot")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("requests"),
        F.count_if("view").alias("views"), F.count_if("cart").alias("carts"))
    in_order = Window.partitionBy(*CLIENT).orderBy("slot")
    starts = F.coalesce(F.col("first") > F.lag("last").over(in_order) + F.expr(f"INTERVAL '{pause_minutes}' MINUTE"), F.lit(True))
    return (slots.withColumn("starts", starts.cast("bigint"))
            .withColumn("session", F.sum("starts").over(in_order))
            .groupBy(*CLIENT, "session").agg(
                F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                F.sum("requests").alias("n_requests"), F.sum("views").alias("n_views"), F.sum("carts").alias("n_cart_adds"))
            .drop("session"))


# Reference SQL (DuckDB, view ``access_logs``): sessions from the pauses between single requests.
WEB_SHOP_SESSIONS_SQL = """
WITH r AS (
  SELECT DISTINCT ts, ip, method, url, status_code, bytes_sent, user_agent, product_id, category_name, department
  FROM access_logs
), p AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY ip, user_agent ORDER BY ts) > INTERVAL 30 MINUTE, true) AS starts FROM r
), s AS (
  SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY ip, user_agent ORDER BY ts) AS session FROM p
)
SELECT ip, user_agent, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_requests,
       count_if(method = 'GET' AND status_code < 400 AND category_name IS NOT NULL) AS n_views,
       count_if(method = 'POST' AND status_code IN (200, 304) AND starts_with(url, '/add_to_cart/')) AS n_cart_adds
FROM s GROUP BY ip, user_agent, session
"""
