"""Price, benefit and discount summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.bands import discount_band
from orderlens.functions.numeric import to_cents
from orderlens.functions.predicates import is_complete
from orderlens.sources.records import with_order_lines


def avg_price_by_country_category(order_lines: DataFrame) -> DataFrame:
    """Mean price per order country and category, rounded to cents, sorted by country (NULL first).

    The sort runs over the aggregated rows only.
    """
    return (order_lines.groupBy(F.col("order_country").alias("country"), "category")
            .agg(to_cents(F.avg("price")).alias("avg_price"))
            .orderBy(F.asc_nulls_first("country"), F.asc_nulls_first("category")))


def avg_benefit_by_store_category(order_lines: DataFrame) -> DataFrame:
    """Mean benefit of COMPLETE lines per store city and category, rounded to cents, sorted by city."""
    return (order_lines.where(is_complete())
            .groupBy(F.col("store_city").alias("city"), "category")
            .agg(to_cents(F.avg("benefit")).alias("benefit"))
            .orderBy(F.asc_nulls_first("city"), F.asc_nulls_first("category")))


def avg_benefit_by_category(order_lines: DataFrame) -> DataFrame:
    """Mean benefit of COMPLETE lines per category, rounded to cents."""
    return (order_lines.where(is_complete())
            .groupBy("category")
            .agg(to_cents(F.avg("benefit")).alias("benefit")))


def avg_sales_by_discount_band(order_lines: DataFrame, split_other: bool = False) -> DataFrame:
    """Unrounded mean sales of COMPLETE lines per category and discount band.

    By default zero, negative, NULL and above-0.25 rates share the catch-all
    band ``%0`` as in the standard report; ``split_other=True`` keeps them apart.
    """
    return (order_lines.where(is_complete())
            .groupBy("category", discount_band("discount_rate", split_other).alias("discount_rate"))
            .agg(F.avg("sales").alias("avg_sale_per_customer")))


def category_scorecard(order_lines: DataFrame) -> DataFrame:
    """One row per category: line count, mean price, and completed-line count, benefit and sales."""
    done = is_complete()
    return order_lines.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_count"),
        F.avg("price").alias("avg_price"),
        F.count(F.when(done, F.lit(1))).alias("complete_lines"),
        F.avg(F.when(done, F.col("benefit"))).alias("avg_benefit_complete"),
        F.avg(F.when(done, F.col("sales"))).alias("avg_sales_complete"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB formulations over a view ``order_records``.


def _cents(expr: str) -> str:
    # Round through the shortest decimal text of the double, as Spark's cast does.
    return f"TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(10,2))"


def _band_sql(split_other: bool) -> str:
    tail = ("WHEN discount_rate = 0 THEN '%0' WHEN discount_rate IS NULL THEN 'missing' ELSE 'out_of_range'"
            if split_other else "ELSE '%0'")
    return ("CASE WHEN discount_rate > 0 AND discount_rate < 0.05 THEN '0.00-0.05' "
            "WHEN discount_rate >= 0.05 AND discount_rate < 0.10 THEN '0.05-0.10' "
            "WHEN discount_rate >= 0.10 AND discount_rate < 0.15 THEN '0.10-0.15' "
            "WHEN discount_rate >= 0.15 AND discount_rate < 0.20 THEN '0.15-0.20' "
            f"WHEN discount_rate >= 0.20 AND discount_rate <= 0.25 THEN '0.20-0.25' {tail} END")


# Mean price per order country and category, in cents.
AVG_PRICE_BY_COUNTRY_CATEGORY_SQL = with_order_lines(
    f"SELECT order_country AS country, category, {_cents('avg(price)')} AS avg_price "
    "FROM order_lines GROUP BY ALL ORDER BY country NULLS FIRST, category NULLS FIRST")
# Mean benefit of COMPLETE lines per store city and category, in cents.
AVG_BENEFIT_BY_STORE_CATEGORY_SQL = with_order_lines(
    f"SELECT store_city AS city, category, {_cents('avg(benefit)')} AS benefit "
    "FROM order_lines WHERE status = 'COMPLETE' GROUP BY ALL ORDER BY city NULLS FIRST, category NULLS FIRST")
# Mean benefit of COMPLETE lines per category, in cents.
AVG_BENEFIT_BY_CATEGORY_SQL = with_order_lines(
    f"SELECT category, {_cents('avg(benefit)')} AS benefit FROM order_lines "
    "WHERE status = 'COMPLETE' GROUP BY ALL")
# Mean sales of COMPLETE lines per category and discount band, catch-all band pooled.
AVG_SALES_BY_DISCOUNT_BAND_SQL = with_order_lines(
    f"SELECT category, {_band_sql(False)} AS discount_rate, avg(sales) AS avg_sale_per_customer "
    "FROM order_lines WHERE status = 'COMPLETE' GROUP BY ALL")
# Mean sales of COMPLETE lines per category and discount band, zero, missing and out-of-range apart.
AVG_SALES_BY_DISCOUNT_BAND_SPLIT_OTHER_SQL = with_order_lines(
    f"SELECT category, {_band_sql(True)} AS discount_rate, avg(sales) AS avg_sale_per_customer "
    "FROM order_lines WHERE status = 'COMPLETE' GROUP BY ALL")
# Category measures side by side.
CATEGORY_SCORECARD_SQL = with_order_lines("""
SELECT category, CAST(count(*) AS BIGINT) AS n_count, avg(price) AS avg_price,
       CAST(count_if(status = 'COMPLETE') AS BIGINT) AS complete_lines,
       avg(CASE WHEN status = 'COMPLETE' THEN benefit END) AS avg_benefit_complete,
       avg(CASE WHEN status = 'COMPLETE' THEN sales END) AS avg_sales_complete
FROM order_lines GROUP BY ALL
""")
