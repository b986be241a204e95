"""Demand: order-line volume by place, category, segment, hour and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.bands import hour_band
from orderlens.functions.dates import year_month
from orderlens.functions.numeric import percentage
from orderlens.operators.metrics import count_by
from orderlens.sources.records import with_order_lines


def orders_by_country_category(order_lines: DataFrame) -> DataFrame:
    """Lines per order country and category, whatever their status."""
    return count_by(order_lines, F.col("order_country").alias("country"), "category")


def orders_by_store_city(order_lines: DataFrame) -> DataFrame:
    """Lines per store city (the customer city field), every city, unranked."""
    return count_by(order_lines, "store_city")


def orders_by_segment_hour(order_lines: DataFrame, closed: str = "both") -> DataFrame:
    """Lines per customer segment and order-hour band (``closed="both"``: the standard uneven bands)."""
    return count_by(order_lines, "segment", hour_band("order_ts", closed).alias("time"))


def orders_by_hour_category(order_lines: DataFrame, closed: str = "both") -> DataFrame:
    """Lines per order-hour band and category."""
    return count_by(order_lines, hour_band("order_ts", closed).alias("time"), "category")


def orders_by_month_category(order_lines: DataFrame) -> DataFrame:
    """Lines per month of year (1-12, years pooled) and category."""
    return count_by(order_lines, F.month("order_ts").alias("month"), "category")


def orders_by_year_month(order_lines: DataFrame) -> DataFrame:
    """Lines per ``yyyy-MM`` of the order date; months without lines are absent."""
    return count_by(order_lines, year_month("order_ts").alias("month_year"))


def orders_by_year_month_change(order_lines: DataFrame) -> DataFrame:
    """Monthly line counts over every calendar month from the first to the last,
    with the previous month's count, the change and the percentage change.

    The lines are first reduced to one row per month (partial aggregation), so
    the calendar and the ordered window run over a few hundred rows at most.
    """
    monthly = (order_lines.where(F.col("order_ts").isNotNull())
               .groupBy(F.trunc(F.to_date("order_ts"), "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("n_count")))
    w = Window.orderBy("month")
    # Each month with lines brings along the empty ones up to the next.
    until = F.coalesce(F.add_months(F.lead("month").over(w), -1), F.col("month"))
    filled = (monthly.withColumn("until", until)
              .select("n_count", F.posexplode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("gap", "month"))
              .select("month", F.when(F.col("gap") == 0, F.col("n_count")).otherwise(F.lit(0)).cast("long").alias("n_count")))
    prev = F.lag("n_count").over(w)
    return filled.select(
        F.date_format("month", "yyyy-MM").alias("month_year"),
        "n_count",
        prev.alias("prev_count"),
        (F.col("n_count") - prev).alias("change"),
        percentage(F.col("n_count") - prev, prev).alias("pct_change"),
    )


def top_store_cities_by_orders(order_lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` store cities with the most lines, most first, ties to the smaller city."""
    counts = count_by(order_lines.where(F.col("store_city").isNotNull()), "store_city")
    top = counts.orderBy(F.desc("n_count"), F.asc("store_city")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("n_count"), F.asc("store_city")))
    return top.select(rank.alias("rank"), "store_city", "n_count")


def top_customers_by_orders(order_lines: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the most distinct orders, with their distinct items.

    Both distinct counts come from one scan: Spark expands each row once per
    counted column and first reduces to distinct (customer, value) pairs,
    hash-partitioned on both, so one very large account is spread over many
    tasks rather than landing in one.
    """
    per_customer = (order_lines.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.countDistinct("order_id").alias("n_orders"),
                         F.countDistinct("order_item_id").alias("n_items")))
    top = per_customer.orderBy(F.desc("n_orders"), F.asc("customer_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("n_orders"), F.asc("customer_id")))
    return top.select(rank.alias("rank"), "customer_id", "n_orders", "n_items")


# ---------------------------------------------------------------- reference SQL
# DuckDB formulations over a view ``order_records``.

_UNEVEN_BAND = ("CASE WHEN order_ts IS NOT NULL THEN printf('%02d-%02d', "
                "CASE WHEN hour(order_ts) = 0 THEN 0 ELSE 2 * ((hour(order_ts) - 1) // 2) END, "
                "CASE WHEN hour(order_ts) = 0 THEN 0 ELSE 2 * ((hour(order_ts) - 1) // 2) END + 2) END")
_EVEN_BAND = ("CASE WHEN order_ts IS NOT NULL THEN printf('%02d-%02d', 2 * (hour(order_ts) // 2), "
              "2 * (hour(order_ts) // 2) + 2) END")
_COUNT = "CAST(count(*) AS BIGINT) AS n_count"

# Lines per order country and category.
ORDERS_BY_COUNTRY_CATEGORY_SQL = with_order_lines(
    f"SELECT order_country AS country, category, {_COUNT} FROM order_lines GROUP BY ALL")
# Lines per store city.
ORDERS_BY_STORE_CITY_SQL = with_order_lines(
    f"SELECT store_city, {_COUNT} FROM order_lines GROUP BY ALL")
# Lines per segment and uneven hour band.
ORDERS_BY_SEGMENT_HOUR_SQL = with_order_lines(
    f"SELECT segment, {_UNEVEN_BAND} AS time, {_COUNT} FROM order_lines GROUP BY ALL")
# Lines per uneven hour band and category.
ORDERS_BY_HOUR_CATEGORY_SQL = with_order_lines(
    f"SELECT {_UNEVEN_BAND} AS time, category, {_COUNT} FROM order_lines GROUP BY ALL")
# Lines per segment and even hour band.
ORDERS_BY_SEGMENT_EVEN_HOUR_BAND_SQL = with_order_lines(
    f"SELECT segment, {_EVEN_BAND} AS time, {_COUNT} FROM order_lines GROUP BY ALL")
# Lines per even hour band and category.
ORDERS_BY_HOUR_CATEGORY_EVEN_BAND_SQL = with_order_lines(
    f"SELECT {_EVEN_BAND} AS time, category, {_COUNT} FROM order_lines GROUP BY ALL")
# Lines per month of year and category.
ORDERS_BY_MONTH_CATEGORY_SQL = with_order_lines(
    f"SELECT CAST(month(order_ts) AS INTEGER) AS month, category, {_COUNT} FROM order_lines GROUP BY ALL")
# Lines per year and month.
ORDERS_BY_YEAR_MONTH_SQL = with_order_lines(
    f"SELECT strftime(order_ts, '%Y-%m') AS month_year, {_COUNT} FROM order_lines GROUP BY ALL")
# Monthly lines over the full calendar span with the change from the month before.
ORDERS_BY_YEAR_MONTH_CHANGE_SQL = with_order_lines("""
, monthly AS (
  SELECT date_trunc('month', order_ts) AS m, count(*) AS n FROM order_lines
  WHERE order_ts IS NOT NULL GROUP BY 1
), calendar AS (
  SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM monthly
), filled AS (
  SELECT calendar.m, coalesce(monthly.n, 0) AS n FROM calendar LEFT JOIN monthly USING (m)
)
SELECT strftime(m, '%Y-%m') AS month_year, CAST(n AS BIGINT) AS n_count,
       CAST(lag(n) OVER (ORDER BY m) AS BIGINT) AS prev_count,
       CAST(n - lag(n) OVER (ORDER BY m) AS BIGINT) AS change,
       CASE WHEN lag(n) OVER (ORDER BY m) <> 0
            THEN 100.0 * (n - lag(n) OVER (ORDER BY m)) / lag(n) OVER (ORDER BY m) END AS pct_change
FROM filled
""")
# The ten store cities with the most lines.
TOP_STORE_CITIES_BY_ORDERS_SQL = with_order_lines("""
SELECT CAST(row_number() OVER (ORDER BY n_count DESC, store_city) AS INTEGER) AS rank, store_city, n_count
FROM (SELECT store_city, CAST(count(*) AS BIGINT) AS n_count FROM order_lines
      WHERE store_city IS NOT NULL GROUP BY store_city)
ORDER BY n_count DESC, store_city LIMIT 10
""")
# The twenty customers with the most distinct orders.
TOP_CUSTOMERS_BY_ORDERS_SQL = with_order_lines("""
SELECT CAST(row_number() OVER (ORDER BY n_orders DESC, customer_id) AS INTEGER) AS rank,
       customer_id, n_orders, n_items
FROM (SELECT customer_id, CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders,
             CAST(count(DISTINCT order_item_id) AS BIGINT) AS n_items
      FROM order_lines WHERE customer_id IS NOT NULL GROUP BY customer_id)
ORDER BY n_orders DESC, customer_id LIMIT 20
""")
