"""How order items move from status to status, and how long they wait before each move."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import hours_between
from orderlens.functions.text import stripped


def before(column: str) -> Column:
    """The column's value in the item's row before."""
    return F.lag(column).over(Window.partitionBy("order_item_id").orderBy("updated_at"))


def status_stays(raw: DataFrame) -> DataFrame:
    """Each stay of an item in a status: ``order_item_id``, ``status`` (upper case, stripped) and its start, ``updated_at``.

    Neighbouring versions with the same status are one stay; versions without a
    status are passed over.  Copies of a version are merged before the shuffle.
    """
    versions = raw.where(F.col("order_status").isNotNull()).select(
        "order_item_id", "updated_at", F.upper(stripped("order_status")).alias("status")).distinct()
    return (versions.withColumn("before", before("status")).where(F.col("before").isNull() | (F.col("before") != F.col("status")))
            .select("order_item_id", "status", "updated_at"))


def order_status_transitions(raw: DataFrame) -> DataFrame:
    """Per pair of statuses: moves from one to the other, and the mean and longest wait before them in hours.

    The wait is the time from the start of the stay before to the start of the
    new one.  Stays come sorted by item and time, so looking back at the stay
    before needs no further shuffle.
    """
    moves = status_stays(raw).select(before("status").alias("from_status"), F.col("status").alias("to_status"),
                                     hours_between(F.col("updated_at"), before("updated_at")).alias("hours"))
    return moves.where(F.col("from_status").isNotNull()).groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("n_transitions"), F.avg("hours").alias("avg_hours"), F.max("hours").alias("max_hours"))


# Reference SQL (DuckDB, view ``order_records``): moves between runs of equal statuses.
ORDER_STATUS_TRANSITIONS_SQL = r"""
WITH v AS (
  SELECT DISTINCT order_item_id, updated_at, upper(regexp_replace(order_status, '^\s+|\s+$', '', 'g')) AS status
  FROM order_records WHERE order_status IS NOT NULL
), s AS (
  SELECT *, lag(status) OVER (PARTITION BY order_item_id ORDER BY updated_at) AS before FROM v
), t AS (
  SELECT before, status, epoch_us(updated_at - lag(updated_at) OVER (PARTITION BY order_item_id ORDER BY updated_at)) / 3.6e9 AS hours
  FROM s WHERE before IS NULL OR before <> status
)
SELECT before AS from_status, status AS to_status, count(*) AS n_transitions, avg(hours) AS avg_hours, max(hours) AS max_hours
FROM t WHERE before IS NOT NULL GROUP BY ALL
"""
