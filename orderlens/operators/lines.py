"""Row-level views of the order lines: each step the reports take, applied to
every line so it can be inspected on its own (parsed times, derived columns,
the report filters, the lookup join and the partial counts)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.bands import discount_band, hour_band
from orderlens.functions.dates import calendar_days, parse_order_time, year_month
from orderlens.functions.predicates import (
    is_bad,
    is_complete,
    is_good,
    shipped_early,
)
from orderlens.operators.metrics import rollup_to_codes
from orderlens.schema import CANCELED
from orderlens.sources.records import duckdb_parse_time, with_order_lines

_KEY = ["order_item_id", "updated_at"]


def parsed_order_times(raw: DataFrame) -> DataFrame:
    """Each export row's date texts next to the wall-clock times parsed from them."""
    return raw.select(*_KEY, "order_date", "shipping_date",
                      parse_order_time("order_date").alias("order_ts"),
                      parse_order_time("shipping_date").alias("ship_ts"))


def derived_columns(order_lines: DataFrame) -> DataFrame:
    """The computed columns the reports group or average by, for every line."""
    d = calendar_days("ship_ts", "order_ts")
    return order_lines.select(
        *_KEY,
        F.date_format("order_ts", "HH:mm").alias("time_of_day"),
        F.hour("order_ts").alias("hour"),
        hour_band("order_ts").alias("hour_band"),
        F.to_date("order_ts").alias("order_day"),
        F.month("order_ts").alias("month"),
        F.year("order_ts").alias("year"),
        F.lpad(F.month("order_ts").cast("string"), 2, "0").alias("month_padded"),
        year_month("order_ts").alias("month_year"),
        discount_band("discount_rate").alias("discount_band"),
        d.alias("days_to_ship"),
        (F.col("days_real") - F.col("days_scheduled")).alias("real_minus_scheduled"),
        (d + F.col("days_real")).alias("cycle_days"),
    )


def early_lines(order_lines: DataFrame) -> DataFrame:
    """Lines shipped in fewer real days than scheduled (a NULL day count drops the line)."""
    return order_lines.where(shipped_early())


def complete_lines(order_lines: DataFrame) -> DataFrame:
    """Lines whose status is exactly COMPLETE."""
    return order_lines.where(is_complete())


def not_canceled_lines(order_lines: DataFrame) -> DataFrame:
    """Lines whose status is not exactly CANCELED (a NULL status drops the line)."""
    return order_lines.where(F.col("status") != F.lit(CANCELED))


def shipped_not_before_order(order_lines: DataFrame) -> DataFrame:
    """Lines whose ship date is not before their order date (both present)."""
    return order_lines.where(calendar_days("ship_ts", "order_ts") >= 0)


def good_or_bad_lines(order_lines: DataFrame) -> DataFrame:
    """Lines whose status counts for the perfect order index, with the side it counts on."""
    return (order_lines.where(is_good() | is_bad())
            .withColumn("side", F.when(is_good(), F.lit("good")).otherwise(F.lit("bad"))))


def lines_with_country_code(order_lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Each line paired with every lookup row of exactly its country (checked broadcast)."""
    lookup = codes.select("country", "ioc").where(F.col("country").isNotNull())
    return order_lines.join(lookup, order_lines["order_country"] == lookup["country"], "inner").drop("country")


def early_and_total_by_code(order_lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Per country code with an early line: early lines and all lines, side by side."""
    per_country = order_lines.groupBy("order_country").agg(
        F.count(F.when(shipped_early(), F.lit(1))).alias("late"), F.count(F.lit(1)).alias("total"))
    return rollup_to_codes(per_country, codes, ["late", "total"]).where(F.col("late") > 0)


def good_and_bad_counts(order_lines: DataFrame) -> DataFrame:
    """One row: lines with a good status and lines with a bad one, each NULL when none."""
    return order_lines.agg(
        F.sum(F.when(is_good(), F.lit(1))).cast("long").alias("good"),
        F.sum(F.when(is_bad(), F.lit(1))).cast("long").alias("bad"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB formulations over views ``order_records`` and ``country_codes``.

_D = "date_diff('day', CAST(order_ts AS DATE), CAST(ship_ts AS DATE))"
_LINE_COLUMNS = ("order_item_id, order_id, customer_id, product_id, updated_at, ingested_at, order_country, "
                 "order_city, store_city, segment, category, status, shipping_mode, days_scheduled, days_real, "
                 "price, benefit, sales, discount_rate, order_ts, ship_ts")

# Date texts and the times parsed from them.
PARSED_ORDER_TIMES_SQL = (
    "SELECT order_item_id, updated_at, order_date, shipping_date, "
    f"{duckdb_parse_time('order_date')} AS order_ts, {duckdb_parse_time('shipping_date')} AS ship_ts "
    "FROM order_records")
# Computed columns of every line.
DERIVED_COLUMNS_SQL = with_order_lines(f"""
SELECT order_item_id, updated_at, strftime(order_ts, '%H:%M') AS time_of_day,
       CAST(hour(order_ts) AS INTEGER) AS hour,
       CASE WHEN order_ts IS NOT NULL THEN printf('%02d-%02d',
            CASE WHEN hour(order_ts) = 0 THEN 0 ELSE 2 * ((hour(order_ts) - 1) // 2) END,
            CASE WHEN hour(order_ts) = 0 THEN 0 ELSE 2 * ((hour(order_ts) - 1) // 2) END + 2) END AS hour_band,
       CAST(order_ts AS DATE) AS order_day, CAST(month(order_ts) AS INTEGER) AS month,
       CAST(year(order_ts) AS INTEGER) AS year, lpad(CAST(month(order_ts) AS VARCHAR), 2, '0') AS month_padded,
       strftime(order_ts, '%Y-%m') AS month_year,
       CASE WHEN discount_rate > 0 AND discount_rate < 0.05 THEN '0.00-0.05'
            WHEN discount_rate >= 0.05 AND discount_rate < 0.10 THEN '0.05-0.10'
            WHEN discount_rate >= 0.10 AND discount_rate < 0.15 THEN '0.10-0.15'
            WHEN discount_rate >= 0.15 AND discount_rate < 0.20 THEN '0.15-0.20'
            WHEN discount_rate >= 0.20 AND discount_rate <= 0.25 THEN '0.20-0.25' ELSE '%0' END AS discount_band,
       CAST({_D} AS INTEGER) AS days_to_ship, days_real - days_scheduled AS real_minus_scheduled,
       CAST({_D} + days_real AS INTEGER) AS cycle_days
FROM order_lines
""")
EARLY_LINES_SQL = with_order_lines("SELECT * FROM order_lines WHERE days_real < days_scheduled")
COMPLETE_LINES_SQL = with_order_lines("SELECT * FROM order_lines WHERE status = 'COMPLETE'")
NOT_CANCELED_LINES_SQL = with_order_lines("SELECT * FROM order_lines WHERE status <> 'CANCELED'")
SHIPPED_NOT_BEFORE_ORDER_SQL = with_order_lines(f"SELECT * FROM order_lines WHERE {_D} >= 0")
GOOD_OR_BAD_LINES_SQL = with_order_lines(
    "SELECT *, CASE WHEN status IN ('COMPLETE', 'CLOSED') THEN 'good' ELSE 'bad' END AS side FROM order_lines "
    "WHERE status IN ('COMPLETE', 'CLOSED', 'CANCELED', 'SUSPECTED_FRAUD')")
LINES_WITH_COUNTRY_CODE_SQL = with_order_lines(
    f"SELECT {', '.join('o.' + c.strip() for c in _LINE_COLUMNS.split(','))}, c.ioc "
    "FROM order_lines o JOIN country_codes c ON o.order_country = c.country")
EARLY_AND_TOTAL_BY_CODE_SQL = with_order_lines(
    "SELECT c.ioc, CAST(count_if(o.days_real < o.days_scheduled) AS BIGINT) AS late, "
    "CAST(count(*) AS BIGINT) AS total FROM order_lines o JOIN country_codes c ON o.order_country = c.country "
    "GROUP BY c.ioc HAVING count_if(o.days_real < o.days_scheduled) > 0")
GOOD_AND_BAD_COUNTS_SQL = with_order_lines(
    "SELECT CAST(sum(CASE WHEN status IN ('COMPLETE', 'CLOSED') THEN 1 END) AS BIGINT) AS good, "
    "CAST(sum(CASE WHEN status IN ('CANCELED', 'SUSPECTED_FRAUD') THEN 1 END) AS BIGINT) AS bad FROM order_lines")
