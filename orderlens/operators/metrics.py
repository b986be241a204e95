"""Reusable shapes: per-code rollups and counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Column of combined order lines: how many lines a row stands for.
LINES = "_lines"


def count_by(df: DataFrame, *keys: Column | str, name: str = "n_count") -> DataFrame:
    """Order lines per key combination, single or combined ones; NULL keys form their own groups."""
    return df.groupBy(*keys).agg((F.sum(LINES) if LINES in df.columns else F.count(F.lit(1))).alias(name))


def rollup_to_codes(per_country: DataFrame, codes: DataFrame, sums: list[str],
                    country_col: str = "order_country") -> DataFrame:
    """Sum additive per-country measures onto country codes.

    ``per_country`` holds one row per order country with additive columns
    ``sums``.  Each country pairs with every lookup row of exactly the same text
    (NULL never matches), so a repeated lookup row counts the country again and
    countries sharing a code are added together; unmatched countries drop out.
    The big order table is aggregated to one row per country before the join,
    so the join and the per-code sum touch only a few rows whatever the data
    size and however skewed the countries are.
    """
    lookup = codes.select("country", "ioc").where(F.col("country").isNotNull())
    paired = per_country.join(lookup, per_country[country_col] == lookup["country"], "inner")
    return paired.groupBy("ioc").agg(*[F.sum(c).alias(c) for c in sums])
