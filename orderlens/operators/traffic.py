"""Web-shop traffic next to demand: product views from the access log per category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import percentage
from orderlens.functions.predicates import is_complete
from orderlens.sources.records import with_order_lines

# Columns that identify one request; a line logged twice repeats all of them
# under a new log id.
REQUEST_COLUMNS = ["ts", "ip", "method", "url", "status_code", "bytes_sent", "user_agent", "product_id",
                   "category_name", "department"]


def is_product_view() -> F.Column:
    """Successful product page views: GET, status below 400, known category."""
    return (F.col("method") == "GET") & (F.col("status_code") < 400) & F.col("category_name").isNotNull()


def is_cart_addition() -> F.Column:
    """Successful requests that put a product into the cart."""
    return (F.col("method") == "POST") & F.col("status_code").isin(200, 304) & F.col("url").startswith("/add_to_cart/")


def request_digest() -> F.Column:
    """SHA-256 of all fields of a request, NULLs included through their JSON form, times to the microsecond."""
    micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    return F.sha2(F.to_json(F.struct(*REQUEST_COLUMNS), {"timestampFormat": micros, "timestampNTZFormat": micros}), 256)


def views_per_category(access_logs: DataFrame) -> DataFrame:
    """Distinct product-view requests per category.

    A request is identified by the digest of all its fields, so the shuffle that
    removes lines logged twice carries a digest per view instead of the whole line.
    """
    return (access_logs.where(is_product_view())
            .select(F.col("category_name").alias("category"), request_digest().alias("_request"))
            .distinct()
            .groupBy("category").agg(F.count(F.lit(1)).alias("views")))


def category_views_and_orders(access_logs: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Per category: product views, order lines, completed lines and orders per thousand views.

    Both sides are aggregated to one row per category before the (small) full
    outer join; a category seen on only one side has zero on the other.
    """
    views = views_per_category(access_logs)
    lines = order_lines.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.count(F.when(is_complete(), F.lit(1))).alias("complete_lines"))
    joined = views.join(lines, "category", "full")
    return joined.select(
        "category",
        F.coalesce("views", F.lit(0)).alias("views"),
        F.coalesce("order_lines", F.lit(0)).alias("order_lines"),
        F.coalesce("complete_lines", F.lit(0)).alias("complete_lines"),
        (percentage(F.coalesce("order_lines", F.lit(0)), F.col("views")) * F.lit(10.0)).alias("lines_per_1000_views"),
    )


# Reference SQL (DuckDB, views ``access_logs`` and ``order_records``).
CATEGORY_VIEWS_AND_ORDERS_SQL = with_order_lines("""
, v AS (
  SELECT category_name AS category, count(*) AS views FROM (
    SELECT DISTINCT ts, ip, method, url, status_code, bytes_sent, user_agent, product_id, category_name, department
    FROM access_logs)
  WHERE method = 'GET' AND status_code < 400 AND category_name IS NOT NULL GROUP BY 1
), o AS (
  SELECT category, count(*) AS order_lines, count_if(status = 'COMPLETE') AS complete_lines
  FROM order_lines WHERE category IS NOT NULL GROUP BY 1
)
SELECT coalesce(v.category, o.category) AS category, CAST(coalesce(views, 0) AS BIGINT) AS views,
       CAST(coalesce(order_lines, 0) AS BIGINT) AS order_lines,
       CAST(coalesce(complete_lines, 0) AS BIGINT) AS complete_lines,
       CASE WHEN views > 0 THEN 1000.0 * coalesce(order_lines, 0) / views END AS lines_per_1000_views
FROM v FULL JOIN o ON v.category = o.category
""")
