"""Approximate per-country statistics that stay cheap on the full export.

Both use mergeable sketches (HyperLogLog++ for distinct counts, a
Greenwald-Khanna style summary for quantiles) that Spark combines partially in
every task, so a country holding a large share of the rows never needs its
rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; a 1% standard error
# keeps estimates well inside a 5% error budget.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_country(raw: DataFrame) -> DataFrame:
    """Per order country: exact line count and estimated distinct non-null customers."""
    return raw.groupBy(F.col("order_country").alias("country")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct("customer_id", rsd=DISTINCT_RSD).alias("approx_customers"),
    )


def approx_delay_quantiles_by_country(raw: DataFrame) -> DataFrame:
    """Per order country with real-day values: their number and approximate median and 90th percentile."""
    agg = raw.groupBy(F.col("order_country").alias("country")).agg(
        F.count("days_real").alias("n"),
        F.percentile_approx("days_real", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.where(F.col("n") > 0).select(
        "country", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))
