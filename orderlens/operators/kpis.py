"""Headline indicators: customer order cycle, supplier response time, perfect order index.

Each indicator is split into additive partial sums (``kpi_partials``) and a
final ratio (``finish_kpis``).  The batch reports compute both in one pass; the
streaming reports keep the partial sums as state and apply the same finish, so
both paths share one definition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import calendar_days
from orderlens.functions.numeric import percentage
from orderlens.functions.predicates import is_bad, is_good, kpi_row_kept, shipped_early, shipped_late
from orderlens.sources.records import CURRENT_ORDER_ITEMS_SQL, with_order_lines

PARTIAL_COLUMNS = ["n_count", "cycle_sum", "cycle_n", "resp_sum", "resp_n", "good", "bad", "early", "late"]


def kpi_partials(order_lines: DataFrame, *keys: Column | str) -> DataFrame:
    """Additive sums per key from which every indicator is finished.

    ``good`` and ``bad`` stay NULL when no line qualifies, which is what makes
    the perfect order index NULL when one side is empty.
    """
    d = calendar_days("ship_ts", "order_ts")
    kept = kpi_row_kept()
    cycle = F.when(kept, d + F.col("days_real"))
    resp = F.when(kept, d)
    return order_lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_count"),
        F.sum(cycle.cast("long")).alias("cycle_sum"),
        F.count(cycle).alias("cycle_n"),
        F.sum(resp.cast("long")).alias("resp_sum"),
        F.count(resp).alias("resp_n"),
        F.sum(F.when(is_good(), F.lit(1))).cast("long").alias("good"),
        F.sum(F.when(is_bad(), F.lit(1))).cast("long").alias("bad"),
        F.count(F.when(shipped_early(), F.lit(1))).alias("early"),
        F.count(F.when(shipped_late(), F.lit(1))).alias("late"),
    )


def _mean(total: str, n: str) -> Column:
    return F.try_divide(F.col(total).cast("double"), F.col(n).cast("double"))


def perfect_order_index_of(empty_as_zero: bool = False) -> Column:
    good, bad = F.col("good"), F.col("bad")
    if empty_as_zero:
        good, bad = F.coalesce(good, F.lit(0)), F.coalesce(bad, F.lit(0))
    return percentage(good, good + bad).alias("perfect_order_index")


def finish_kpis(partials: DataFrame, *keys: str) -> DataFrame:
    """Key columns, the line count and the three indicators from ``kpi_partials`` rows."""
    return partials.select(
        *keys, "n_count",
        _mean("cycle_sum", "cycle_n").alias("customer_order_cycle"),
        _mean("resp_sum", "resp_n").alias("supplier_response_time"),
        perfect_order_index_of(),
    )


def customer_order_cycle(order_lines: DataFrame) -> DataFrame:
    """Mean of calendar days from order to shipment plus real shipping days, over lines
    not CANCELED with both dates and the ship date not before the order date.  One row."""
    return kpi_partials(order_lines).select(_mean("cycle_sum", "cycle_n").alias("customer_order_cycle"))


def supplier_response_time(order_lines: DataFrame) -> DataFrame:
    """Mean calendar days from order date to ship date over the same lines, whole table.  One row."""
    return kpi_partials(order_lines).select(_mean("resp_sum", "resp_n").alias("supplier_response_time"))


def perfect_order_index(order_lines: DataFrame, empty_as_zero: bool = False) -> DataFrame:
    """100 * good / (good + bad) by exact status; one row.

    NULL when either side is empty (the standard definition sums over no rows);
    with ``empty_as_zero=True`` an empty side counts as 0, so all-good gives 100.
    """
    return kpi_partials(order_lines).select(perfect_order_index_of(empty_as_zero))


def kpis_by_year_month(order_lines: DataFrame) -> DataFrame:
    """The three indicators per ``yyyy-MM`` of the order date (NULL dates are one group)."""
    p = kpi_partials(order_lines, F.date_format("order_ts", "yyyy-MM").alias("month_year"))
    return finish_kpis(p, "month_year")


def kpis_by_country(order_lines: DataFrame) -> DataFrame:
    """The three indicators per order country."""
    p = kpi_partials(order_lines, F.col("order_country").alias("country"))
    return finish_kpis(p, "country")


def kpis_by_shipping_mode(order_lines: DataFrame) -> DataFrame:
    """The three indicators and the early and late shares per shipping mode.

    NULL day counts count in ``n_count`` only.
    """
    p = kpi_partials(order_lines, "shipping_mode")
    return finish_kpis(p, "shipping_mode", "early", "late").select(
        "shipping_mode", "n_count", "customer_order_cycle", "supplier_response_time", "perfect_order_index",
        percentage(F.col("early"), F.col("n_count")).alias("early_pct"),
        percentage(F.col("late"), F.col("n_count")).alias("late_pct"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB formulations over a view ``order_records``.

_D = "date_diff('day', CAST(order_ts AS DATE), CAST(ship_ts AS DATE))"
_KEPT = f"(status IS NOT NULL AND status <> 'CANCELED' AND order_ts IS NOT NULL AND ship_ts IS NOT NULL AND {_D} >= 0)"
_CYCLE = f"avg(CASE WHEN {_KEPT} THEN {_D} + days_real END)"
_RESP = f"avg(CASE WHEN {_KEPT} THEN {_D} END)"
_GOOD = "sum(CASE WHEN status IN ('COMPLETE', 'CLOSED') THEN 1 END)"
_BAD = "sum(CASE WHEN status IN ('CANCELED', 'SUSPECTED_FRAUD') THEN 1 END)"
_POI = f"100.0 * {_GOOD} / ({_GOOD} + {_BAD})"
_GROUP_KPIS = (f"CAST(count(*) AS BIGINT) AS n_count, {_CYCLE} AS customer_order_cycle, "
               f"{_RESP} AS supplier_response_time, {_POI} AS perfect_order_index")

# Mean calendar days from order to shipment plus real days, over kept lines.
CUSTOMER_ORDER_CYCLE_SQL = with_order_lines(f"SELECT {_CYCLE} AS customer_order_cycle FROM order_lines")
# Mean calendar days from order to shipment, over kept lines.
SUPPLIER_RESPONSE_TIME_SQL = with_order_lines(f"SELECT {_RESP} AS supplier_response_time FROM order_lines")
# Percentage of good lines among good and bad ones.
PERFECT_ORDER_INDEX_SQL = with_order_lines(f"SELECT {_POI} AS perfect_order_index FROM order_lines")
# Perfect order index with an empty side counted as zero.
PERFECT_ORDER_INDEX_EMPTY_AS_ZERO_SQL = with_order_lines(
    "SELECT CASE WHEN g + b > 0 THEN 100.0 * g / (g + b) END AS perfect_order_index FROM ("
    "SELECT count_if(status IN ('COMPLETE', 'CLOSED')) AS g, "
    "count_if(status IN ('CANCELED', 'SUSPECTED_FRAUD')) AS b FROM order_lines)")
# Perfect order index over the latest version of each item.
PERFECT_ORDER_INDEX_CURRENT_SQL = with_order_lines(
    f"SELECT {_POI} AS perfect_order_index FROM order_lines", CURRENT_ORDER_ITEMS_SQL)
# The three indicators per year and month.
KPIS_BY_YEAR_MONTH_SQL = with_order_lines(
    f"SELECT strftime(order_ts, '%Y-%m') AS month_year, {_GROUP_KPIS} FROM order_lines GROUP BY 1")
# The three indicators per order country.
KPIS_BY_COUNTRY_SQL = with_order_lines(
    f"SELECT order_country AS country, {_GROUP_KPIS} FROM order_lines GROUP BY 1")
# The three indicators with early and late shares per shipping mode.
KPIS_BY_SHIPPING_MODE_SQL = with_order_lines(
    f"SELECT shipping_mode, {_GROUP_KPIS}, "
    "100.0 * count_if(days_real < days_scheduled) / count(*) AS early_pct, "
    "100.0 * count_if(days_real > days_scheduled) / count(*) AS late_pct FROM order_lines GROUP BY 1")
