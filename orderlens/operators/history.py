"""Every period in which an order item's record stayed the same, so that reports can be redone as of a past moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.schema import ORDER_LINE_NAMES
from orderlens.sources.records import with_order_lines

#: Columns whose change starts a new period.
RECORD = [c for c in ORDER_LINE_NAMES if c not in ("updated_at", "ingested_at")]


def order_item_history(order_lines: DataFrame) -> DataFrame:
    """One row per period: its values, ``valid_from`` and ``valid_to`` (NULL for the period that still holds).

    Neighbouring versions of an item that are equal in all other columns (NULL
    equals NULL) are one period; so are copies of a version.  A value that returns after a
    change starts a new one.  Both looks at an item's neighbours share one shuffle and one sort.
    """
    in_order = Window.partitionBy("order_item_id").orderBy("updated_at")
    record = F.struct(*RECORD)
    same = F.lag(record).over(in_order).eqNullSafe(record)
    starts = order_lines.withColumn("_same", same).where(~F.col("_same"))
    return starts.select(*RECORD, F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(in_order).alias("valid_to"))


def as_of(history: DataFrame, moment: str) -> DataFrame:
    """The items as they stood at a wall-clock moment such as ``2018-03-01 00:00:00``."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


# Reference SQL (DuckDB, view ``order_records``).
_RECORD = "{" + ", ".join(f"'{c}': {c}" for c in RECORD) + "}"
ORDER_ITEM_HISTORY_SQL = with_order_lines(f"""
, v AS (SELECT DISTINCT {", ".join(RECORD)}, updated_at, {_RECORD} AS record FROM order_lines),
p AS (SELECT *, lag(record) OVER (PARTITION BY order_item_id ORDER BY updated_at) AS before FROM v)
SELECT {", ".join(RECORD)}, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY order_item_id ORDER BY updated_at) AS valid_to
FROM p WHERE before IS DISTINCT FROM record
""")
