"""Partial sums that several of the seventeen reports share, so that a run scans the orders six times.

Each entry of ``PARTIALS`` reduces the order lines to one row per combination of
the keys that a family of reports groups by.  ``FROM_PARTIALS`` turns such rows into the
report that the functions in ``operators`` compute from the lines themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import to_cents
from orderlens.functions.predicates import is_complete, shipped_early
from orderlens.operators import demand, kpis, shipping
from orderlens.operators.metrics import LINES


def _sums(**values: Column) -> list[Column]:
    """Sum and count of each value, from which means of any coarser grouping follow."""
    return [column for name, v in values.items() for column in (F.sum(v).alias(name), F.count(v).alias(f"{name}_n"))]


def _mean(name: str) -> Column:
    return F.try_divide(F.sum(name).cast("double"), F.sum(f"{name}_n"))


def _by_country_category(lines: DataFrame) -> DataFrame:
    scheduled, real = F.col("days_scheduled").cast("bigint"), F.col("days_real").cast("bigint")
    return lines.groupBy("order_country", "category").agg(
        F.count(F.lit(1)).alias(LINES), F.count_if(shipped_early()).alias("early"),
        *_sums(price=F.col("price"), scheduled=scheduled, real=real, delay=real - scheduled))


def _by_store_category(lines: DataFrame) -> DataFrame:
    return lines.groupBy("store_city", "category").agg(
        F.count(F.lit(1)).alias(LINES), F.count_if(is_complete()).alias("complete"), *_sums(benefit=F.when(is_complete(), F.col("benefit"))))


def _by_hour_of_month(lines: DataFrame) -> DataFrame:
    """The first day of the month stands for all its days; only hours, months and years are told apart."""
    t = "order_ts"
    hour = F.make_timestamp_ntz(F.year(t), F.month(t), F.lit(1), F.hour(t), F.lit(0), F.lit(0))
    return lines.groupBy("segment", "category", hour.alias(t)).agg(F.count(F.lit(1)).alias(LINES))


#: Rows shared by several reports, by name.
PARTIALS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "country_category": _by_country_category, "store_category": _by_store_category,
    "hour_of_month": _by_hour_of_month, "indicators": kpis.kpi_partials,
}


def _per_country(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_country").agg(F.sum("early").alias("late"), F.sum(LINES).alias("total"))


def _avg_price(rows: DataFrame) -> DataFrame:
    means = rows.groupBy(F.col("order_country").alias("country"), "category").agg(to_cents(_mean("price")).alias("avg_price"))
    return means.orderBy(F.asc_nulls_first("country"), F.asc_nulls_first("category"))


def _avg_benefit(rows: DataFrame, *keys: Column | str) -> DataFrame:
    return rows.where("complete > 0").groupBy(*keys).agg(to_cents(_mean("benefit")).alias("benefit"))


def _delay(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.col("order_country").alias("country")).agg(
        _mean("scheduled").alias("avg_scheduled"), _mean("real").alias("avg_real"),
        _mean("delay").alias("real_minus_scheduled")).where("avg_scheduled < avg_real")


#: Report: the rows it starts from, and a function of those and the country codes.
FROM_PARTIALS: dict[str, tuple[str, Callable[[DataFrame, DataFrame], DataFrame]]] = {
    "late_shipments_by_country": ("country_category", lambda rows, codes: shipping.late_counts_by_code(_per_country(rows), codes)),
    "late_percentage_by_country": ("country_category", lambda rows, codes: shipping.late_percentages_by_code(_per_country(rows), codes)),
    "shipping_delay_by_country": ("country_category", lambda rows, _: _delay(rows)),
    "orders_by_country_category": ("country_category", lambda rows, _: demand.orders_by_country_category(rows)),
    "avg_price_by_country_category": ("country_category", lambda rows, _: _avg_price(rows)),
    "avg_benefit_by_store_category": ("store_category", lambda rows, _: _avg_benefit(rows, F.col("store_city").alias("city"), "category").orderBy(
        F.asc_nulls_first("city"), F.asc_nulls_first("category"))),
    "avg_benefit_by_category": ("store_category", lambda rows, _: _avg_benefit(rows, "category")),
    "orders_by_store_city": ("store_category", lambda rows, _: demand.orders_by_store_city(rows)),
    "orders_by_segment_hour": ("hour_of_month", lambda rows, _: demand.orders_by_segment_hour(rows)),
    "orders_by_hour_category": ("hour_of_month", lambda rows, _: demand.orders_by_hour_category(rows)),
    "orders_by_month_category": ("hour_of_month", lambda rows, _: demand.orders_by_month_category(rows)),
    "orders_by_year_month": ("hour_of_month", lambda rows, _: demand.orders_by_year_month(rows)),
    "customer_order_cycle": ("indicators", lambda rows, _: kpis.finish_kpis(rows).select("customer_order_cycle")),
    "supplier_response_time": ("indicators", lambda rows, _: kpis.finish_kpis(rows).select("supplier_response_time")),
    "perfect_order_index": ("indicators", lambda rows, _: kpis.finish_kpis(rows).select("perfect_order_index")),
}
