"""Where late shipments concentrate: late lines against the number expected, per attribute and pair of attributes."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import percentage
from orderlens.functions.predicates import shipped_late

ATTRIBUTES = ("shipping_mode", "order_country", "customer_city", "customer_segment", "category_name")


def late_shipment_drivers(raw: DataFrame, attributes: tuple[str, ...] = ATTRIBUTES) -> DataFrame:
    """One row per value of each attribute, and per combination of values of each two.

    Lines count if both day counts are known.  NULL is a value of its own:
    ``attribute_2`` tells whether a group has a second attribute, ``value_2`` is its
    value.  ``expected_late`` is what the group would have at the overall late share.

    One scan counts lines per combination of all attributes; the groupings are sums of
    those counts, so rows are multiplied only after they have been combined.
    """
    counted = raw.where("days_scheduled IS NOT NULL AND days_real IS NOT NULL")
    base = counted.groupBy(*attributes).agg(F.count(F.lit(1)).alias("n"), F.count_if(shipped_late()).alias("late"))
    one = lambda name: F.struct(F.lit(name).alias("attribute"), F.col(name).alias("value"))
    none = F.lit(None).cast("struct<attribute:string,value:string>")
    groupings = [F.struct(one(a).alias("a"), none.alias("b")) for a in attributes]
    groupings += [F.struct(one(a).alias("a"), one(b).alias("b")) for a, b in combinations(attributes, 2)]
    overall = base.agg(F.try_divide(F.sum("late").cast("double"), F.sum("n")).alias("share")).scalar()
    return (base.select(F.explode(F.array(*groupings)).alias("g"), "n", "late")
            .groupBy(F.col("g.a.attribute").alias("attribute_1"), F.col("g.a.value").alias("value_1"),
                     F.col("g.b.attribute").alias("attribute_2"), F.col("g.b.value").alias("value_2"))
            .agg(F.sum("n").alias("n_lines"), F.sum("late").alias("late_lines"))
            .withColumn("late_pct", percentage(F.col("late_lines"), F.col("n_lines")))
            .withColumn("expected_late", F.col("n_lines") * overall))


def _grouping_sql(a: str, b: str | None) -> str:
    second = f"'{b}' AS attribute_2, {b} AS value_2" if b else "NULL AS attribute_2, NULL AS value_2"
    return (f"SELECT '{a}' AS attribute_1, {a} AS value_1, {second}, count(*) AS n_lines, "
            f"count_if(days_real > days_scheduled) AS late_lines FROM r GROUP BY {a}" + (f", {b}" if b else ""))


# Reference SQL (DuckDB, view ``order_records``): one query per attribute and pair.
LATE_SHIPMENT_DRIVERS_SQL = f"""
WITH r AS (SELECT * FROM order_records WHERE days_scheduled IS NOT NULL AND days_real IS NOT NULL),
g AS ({" UNION ALL ".join(_grouping_sql(*p) for p in [(a, None) for a in ATTRIBUTES] + list(combinations(ATTRIBUTES, 2)))})
SELECT *, 100.0 * late_lines / n_lines AS late_pct,
       n_lines * (SELECT count_if(days_real > days_scheduled) / count(*) FROM r) AS expected_late
FROM g
"""
