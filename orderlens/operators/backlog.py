"""How many order items stand in each status at the end of every day, and for how long already."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import hours_between
from orderlens.operators.transitions import status_stays

#: Microseconds.
DAY = 86_400_000_000


def order_backlog_by_day(raw: DataFrame) -> DataFrame:
    """One row per day and status in which items stand at the day's end: ``n_items``, and their mean time in it so far.

    Days run from that of the earliest version to that of the latest.  An item enters a
    status on the day its stay starts and leaves it on the day the next one starts.  Only these
    changes are counted, per day and status, and added up from day to day; no
    item is repeated for every day that it waits.
    """
    stays = status_stays(raw).withColumn("until", F.lead("updated_at").over(Window.partitionBy("order_item_id").orderBy("updated_at")))
    # Whole microseconds, so that what enters a sum leaves it exactly.
    start = F.to_date("updated_at")
    into_day = F.round(hours_between(F.col("updated_at"), start.cast("timestamp_ntz")) * (DAY // 24)).cast("bigint")
    since = F.datediff(start, F.lit("1970-01-01").cast("date")) * F.lit(DAY) + into_day
    change = lambda day, sign: F.struct(day.alias("day"), F.lit(sign).alias("n"), (since * sign).cast("decimal(28,0)").alias("since"))
    changes = stays.select("status", F.explode(F.array(change(start, 1), change(F.to_date("until"), -1))).alias("c")).where("c.day IS NOT NULL")
    daily = changes.groupBy("status", "c.day").agg(*[F.sum(f"c.{c}").alias(c) for c in ("n", "since")])
    by_day = Window.partitionBy("status").orderBy("day")
    last = raw.where(F.col("order_status").isNotNull()).agg(F.to_date(F.max("updated_at"))).scalar()
    standing = daily.select("status", "day", *[F.sum(c).over(by_day).alias(c) for c in ("n", "since")],
                            F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last).alias("through"))
    midnight = (F.datediff("day", F.lit("1970-01-01").cast("date")) + 1) * F.lit(DAY)
    waited = F.col("n").cast("decimal(18,0)") * midnight.cast("decimal(18,0)") - F.col("since")
    return (standing.where("n > 0").select("status", "n", "since", F.explode(F.sequence("day", "through")).alias("day"))
            .select("day", "status", F.col("n").alias("n_items"), (waited.cast("double") / DAY / F.col("n")).alias("avg_days")))


# Reference SQL (DuckDB, view ``order_records``): every stay meets every day that it covers.
ORDER_BACKLOG_BY_DAY_SQL = r"""
WITH v AS (
  SELECT DISTINCT order_item_id, updated_at, upper(regexp_replace(order_status, '^\s+|\s+$', '', 'g')) AS status
  FROM order_records WHERE order_status IS NOT NULL
), s AS (
  SELECT *, lag(status) OVER (PARTITION BY order_item_id ORDER BY updated_at) AS before FROM v
), t AS (
  SELECT status, updated_at AS since, lead(updated_at) OVER (PARTITION BY order_item_id ORDER BY updated_at) AS until
  FROM s WHERE before IS NULL OR before <> status
), d AS (
  SELECT CAST(unnest(generate_series(date_trunc('day', min(updated_at)), date_trunc('day', max(updated_at)), INTERVAL 1 DAY)) AS DATE) AS day FROM v
)
SELECT day, status, count(*) AS n_items, CAST(sum(epoch_us(CAST(day + 1 AS TIMESTAMP) - since)) AS DOUBLE) / 8.64e10 / count(*) AS avg_days
FROM d JOIN t ON since < CAST(day + 1 AS TIMESTAMP) AND (until IS NULL OR until >= CAST(day + 1 AS TIMESTAMP))
GROUP BY ALL
"""
