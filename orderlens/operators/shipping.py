"""Schedule adherence: shipments faster or slower than scheduled, by country and city.

The standard reports call a line "late" when it ships in *fewer* real days
than scheduled.  Those reports keep that definition (``direction="early"``,
the default); ``direction="late"`` counts lines that really ship late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import percentage, to_cents
from orderlens.functions.predicates import shipped_early, shipped_late, shipped_on_time
from orderlens.operators.metrics import rollup_to_codes
from orderlens.sources.records import CURRENT_ORDER_ITEMS_SQL, ORDER_LINES_SQL, with_order_lines


def _direction(direction: str):
    if direction == "early":
        return shipped_early()
    if direction == "late":
        return shipped_late()
    raise ValueError("direction must be 'early' or 'late'")


def _flag(cond) -> F.Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def late_shipments_by_country(order_lines: DataFrame, codes: DataFrame, direction: str = "early") -> DataFrame:
    """Lines per country code that ship in fewer (``"early"``) or more (``"late"``) real days than scheduled.

    Columns ``ioc, n_count``; codes without such a line are absent.
    """
    per_country = (order_lines.where(_direction(direction))
                   .groupBy("order_country").agg(F.count(F.lit(1)).alias("late")))
    return late_counts_by_code(per_country, codes)


def late_counts_by_code(per_country: DataFrame, codes: DataFrame) -> DataFrame:
    """The report from its count ``late`` per order country."""
    late = per_country.where(F.col("late") > 0)
    return rollup_to_codes(late, codes, ["late"]).select("ioc", F.col("late").alias("n_count"))


def late_shipments_by_city(order_lines: DataFrame, direction: str = "early") -> DataFrame:
    """Lines per order city that ship in fewer (or, with ``"late"``, more) real days than scheduled."""
    return (order_lines.where(_direction(direction))
            .groupBy(F.col("order_city").alias("city"))
            .agg(F.count(F.lit(1)).alias("n_count")))


def late_percentage_by_country(order_lines: DataFrame, codes: DataFrame, direction: str = "early",
                               keep_zero: bool = False) -> DataFrame:
    """Percentage of lines per country code shipped early (or late), rounded to cents.

    ``total`` counts every paired line, NULL days included.  Codes with no
    qualifying line are absent unless ``keep_zero=True``, which lists them as 0.00.
    One pass over the lines: the count and the conditional count are computed
    together per country before the join to the lookup.
    """
    per_country = order_lines.groupBy("order_country").agg(
        F.sum(_flag(_direction(direction))).alias("late"),
        F.count(F.lit(1)).alias("total"),
    )
    return late_percentages_by_code(per_country, codes, keep_zero)


def late_percentages_by_code(per_country: DataFrame, codes: DataFrame, keep_zero: bool = False) -> DataFrame:
    """The report from its counts ``late`` and ``total`` per order country."""
    per_code = rollup_to_codes(per_country, codes, ["late", "total"])
    if not keep_zero:
        per_code = per_code.where(F.col("late") > 0)
    return per_code.select("ioc", to_cents(percentage(F.col("late"), F.col("total"))).alias("late_percentage"))


def shipping_delay_by_country(order_lines: DataFrame) -> DataFrame:
    """Mean scheduled days, mean real days and mean difference per order country.

    Each mean skips NULLs on its own; only countries whose mean real days exceed
    their mean scheduled days are kept.
    """
    agg = order_lines.groupBy(F.col("order_country").alias("country")).agg(
        F.avg("days_scheduled").alias("avg_scheduled"),
        F.avg("days_real").alias("avg_real"),
        F.avg(F.col("days_real") - F.col("days_scheduled")).alias("real_minus_scheduled"),
    )
    return agg.where(F.col("avg_scheduled") < F.col("avg_real"))


def shipping_scorecard_by_country(order_lines: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per country code: lines, early / on-time / late / unknown counts, shares and mean delay."""
    delay = F.col("days_real") - F.col("days_scheduled")
    per_country = order_lines.groupBy("order_country").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(_flag(shipped_early())).alias("early"),
        F.sum(_flag(shipped_on_time())).alias("on_time"),
        F.sum(_flag(shipped_late())).alias("late"),
        F.sum(_flag(delay.isNull())).alias("unknown"),
        F.sum(delay.cast("long")).alias("delay_sum"),
        F.count(delay).alias("delay_n"),
    )
    per_code = rollup_to_codes(per_country, codes,
                               ["n_lines", "early", "on_time", "late", "unknown", "delay_sum", "delay_n"])
    return per_code.select(
        "ioc", "n_lines", "early", "on_time", "late", "unknown",
        percentage(F.col("early"), F.col("n_lines")).alias("early_pct"),
        percentage(F.col("late"), F.col("n_lines")).alias("late_pct"),
        F.try_divide(F.col("delay_sum").cast("double"), F.col("delay_n").cast("double")).alias("avg_delay"),
    )


def delay_distribution_by_mode(order_lines: DataFrame) -> DataFrame:
    """Histogram of real minus scheduled days per shipping mode (NULL delay is a bin)."""
    return order_lines.groupBy(
        "shipping_mode", (F.col("days_real") - F.col("days_scheduled")).alias("delay")
    ).agg(F.count(F.lit(1)).alias("n_count"))


# ---------------------------------------------------------------- reference SQL
# DuckDB formulations over views ``order_records`` and ``country_codes``, written
# row by row (join first, then aggregate) as an independent check of the
# pre-aggregated DataFrame plans above.

_PAIRS = "FROM order_lines o JOIN country_codes c ON o.order_country = c.country"


def _count_by_code_sql(cmp: str) -> str:
    return with_order_lines(
        f"SELECT c.ioc, CAST(count(*) AS BIGINT) AS n_count {_PAIRS} "
        f"WHERE o.days_real {cmp} o.days_scheduled GROUP BY c.ioc")


def _percentage_by_code_sql(cmp: str, keep_zero: bool = False, source: str = ORDER_LINES_SQL) -> str:
    having = "" if keep_zero else f"HAVING count_if(o.days_real {cmp} o.days_scheduled) > 0"
    return with_order_lines(
        "SELECT c.ioc, CAST(CAST(100.0 * count_if(o.days_real " + cmp + " o.days_scheduled) / count(*) AS VARCHAR)"
        f" AS DECIMAL(10,2)) AS late_percentage {_PAIRS} GROUP BY c.ioc {having}", source)


# Lines per country code shipped in fewer real days than scheduled.
LATE_SHIPMENTS_BY_COUNTRY_SQL = _count_by_code_sql("<")
# Lines per country code shipped in more real days than scheduled.
TRULY_LATE_SHIPMENTS_BY_COUNTRY_SQL = _count_by_code_sql(">")
# Lines per order city shipped in fewer real days than scheduled.
LATE_SHIPMENTS_BY_CITY_SQL = with_order_lines(
    "SELECT order_city AS city, CAST(count(*) AS BIGINT) AS n_count FROM order_lines "
    "WHERE days_real < days_scheduled GROUP BY order_city")
# Lines per order city shipped in more real days than scheduled.
TRULY_LATE_SHIPMENTS_BY_CITY_SQL = with_order_lines(
    "SELECT order_city AS city, CAST(count(*) AS BIGINT) AS n_count FROM order_lines "
    "WHERE days_real > days_scheduled GROUP BY order_city")
# Early-shipment percentage per country code.
LATE_PERCENTAGE_BY_COUNTRY_SQL = _percentage_by_code_sql("<")
# Late-shipment percentage per country code.
TRULY_LATE_PERCENTAGE_BY_COUNTRY_SQL = _percentage_by_code_sql(">")
# Early-shipment percentage per country code, 0.00 kept.
LATE_PERCENTAGE_BY_COUNTRY_KEEP_ZERO_SQL = _percentage_by_code_sql("<", keep_zero=True)
# Early-shipment percentage per country code over the latest version of each item.
LATE_PERCENTAGE_BY_COUNTRY_CURRENT_SQL = _percentage_by_code_sql("<", source=CURRENT_ORDER_ITEMS_SQL)
# Mean scheduled, real and difference of days per order country, where real exceeds scheduled.
SHIPPING_DELAY_BY_COUNTRY_SQL = with_order_lines("""
SELECT * FROM (
  SELECT order_country AS country, avg(days_scheduled) AS avg_scheduled, avg(days_real) AS avg_real,
         avg(days_real - days_scheduled) AS real_minus_scheduled
  FROM order_lines GROUP BY order_country
) WHERE avg_scheduled < avg_real
""")
# Shipping scorecard per country code.
SHIPPING_SCORECARD_BY_COUNTRY_SQL = with_order_lines(f"""
SELECT c.ioc, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count_if(o.days_real < o.days_scheduled) AS BIGINT) AS early,
       CAST(count_if(o.days_real = o.days_scheduled) AS BIGINT) AS on_time,
       CAST(count_if(o.days_real > o.days_scheduled) AS BIGINT) AS late,
       CAST(count_if(o.days_real IS NULL OR o.days_scheduled IS NULL) AS BIGINT) AS unknown,
       100.0 * count_if(o.days_real < o.days_scheduled) / count(*) AS early_pct,
       100.0 * count_if(o.days_real > o.days_scheduled) / count(*) AS late_pct,
       avg(o.days_real - o.days_scheduled) AS avg_delay
{_PAIRS} GROUP BY c.ioc
""")
# Shipping scorecard per country code over the latest version of each item.
SHIPPING_SCORECARD_BY_COUNTRY_CURRENT_SQL = SHIPPING_SCORECARD_BY_COUNTRY_SQL.replace(
    ORDER_LINES_SQL, CURRENT_ORDER_ITEMS_SQL, 1)
# Histogram of real minus scheduled days per shipping mode.
DELAY_DISTRIBUTION_BY_MODE_SQL = with_order_lines(
    "SELECT shipping_mode, days_real - days_scheduled AS delay, CAST(count(*) AS BIGINT) AS n_count "
    "FROM order_lines GROUP BY ALL")
