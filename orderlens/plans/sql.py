"""Ad hoc SQL over stored result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans.reports import RESULT_TABLES
from orderlens.plans.tables import is_committed, read_table


def register_result_views(spark: SparkSession, root: str, tables: list[str] | None = None) -> list[str]:
    """Register every committed result table under ``root`` as a temporary view of its name."""
    names = []
    for name in tables or RESULT_TABLES:
        if is_committed(spark, root, name):
            read_table(spark, root, name).createOrReplaceTempView(name)
            names.append(name)
    return names


def sql_over_results(spark: SparkSession, root: str, query: str) -> DataFrame:
    """Run ``query`` with the result tables under ``root`` available by name."""
    register_result_views(spark, root)
    return spark.sql(query)


# Example question over the stored results: per country code, its early-shipment
# count next to its early-shipment percentage, largest counts first.
CODES_OVERVIEW_SQL = """
SELECT c.ioc, c.n_count, p.late_percentage
FROM late_ship_customer_country c
LEFT JOIN late_ship_customer_country_perc p ON c.ioc <=> p.ioc
ORDER BY c.n_count DESC, c.ioc
"""
