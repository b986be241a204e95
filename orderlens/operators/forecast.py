"""Monthly demand of each product category in the coming months, by exponential smoothing.

A category's level is the mean of its monthly order lines in which each month
weighs a fixed part less than the next one.  That part is learned: of several, the
one is taken whose levels would have been nearest to demand over the last year, each
computed from the months before only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a month's weight is multiplied with for each month passed; 0 keeps the last month alone, 1 is the plain mean.
DECAYS = (1.0, 0.95, 0.9, 0.8, 0.7, 0.5, 0.25, 0.0)
#: Past months from which the candidates are tried.
TRIALS = 10


def _level() -> Column:
    """Smoothed monthly lines at the month ``origin``; months without lines count as zero from the category's first one on."""
    months = F.col("origin") - F.col("first") + 1
    weights = F.when(F.col("decay") == 1, months).otherwise((1 - F.pow("decay", months)) / (1 - F.col("decay")))
    return F.col("weighted") / weights


def category_demand_forecast(order_lines: DataFrame, start: dt.date = dt.date(2018, 10, 1), months: int = 3) -> DataFrame:
    """Expected order lines per category for each of the ``months`` months from ``start`` on.

    Learns from lines with an order time before ``start`` only.  Lines without a
    category are left out; every other category with such a line gets a forecast.
    The lines are reduced to one count per category and month in one pass, all
    later steps work on those.
    """
    last = start.year * 12 + start.month - 2
    known = order_lines.where(F.col("category").isNotNull() & (F.col("order_ts") < F.lit(f"{start} 00:00:00").cast("timestamp_ntz")))
    month = (F.year("order_ts") * 12 + F.month("order_ts") - 1).alias("month")
    demand = known.groupBy("category", month).agg(F.count(F.lit(1)).alias("lines"))
    origins = [last, *range(last - months, last - months - TRIALS, -1)]
    past = F.col("month") <= F.col("origin")
    error = lambda h: F.abs(_level() - F.coalesce(F.col(f"after_{h}"), F.lit(0)))
    smoothed = (demand.withColumn("origin", F.explode(F.array(*map(F.lit, origins))))
                .withColumn("decay", F.explode(F.array(*map(F.lit, DECAYS))))
                .groupBy("category", "origin", "decay").agg(
                    F.min(F.when(past, F.col("month"))).alias("first"),
                    F.sum(F.when(past, F.col("lines") * F.pow("decay", F.col("origin") - F.col("month")))).alias("weighted"),
                    *[F.max(F.when(F.col("month") == F.col("origin") + h, F.col("lines"))).alias(f"after_{h}") for h in range(1, months + 1)]))
    errors = smoothed.where(F.col("origin") < last).groupBy("decay").agg(F.sum(sum(error(h) for h in range(1, months + 1))).alias("error"))
    best = errors.agg(F.min_by("decay", F.struct(F.coalesce("error", F.lit(0.0)), -F.col("decay")))).scalar()
    ahead = [f"{(last + h) // 12}-{(last + h) % 12 + 1:02d}" for h in range(1, months + 1)]
    return (smoothed.where((F.col("origin") == last) & (F.col("decay") == F.coalesce(best, F.lit(1.0))))
            .select("category", F.explode(F.array(*map(F.lit, ahead))).alias("month_year"), _level().alias("forecast")))
