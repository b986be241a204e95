"""Row predicates shared by the shipping, sales and indicator reports.

Statuses are matched exactly: ``"Complete"`` or ``" CLOSED"`` are not
``COMPLETE`` or ``CLOSED``.  Day comparisons are NULL (so false in a filter or a
conditional count) when either day count is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.dates import calendar_days
from orderlens.schema import BAD_STATUSES, CANCELED, COMPLETE, GOOD_STATUSES


def shipped_early() -> Column:
    """Fewer real than scheduled days: what the standard "late shipment" reports count."""
    return F.col("days_real") < F.col("days_scheduled")


def shipped_late() -> Column:
    """More real than scheduled days."""
    return F.col("days_real") > F.col("days_scheduled")


def shipped_on_time() -> Column:
    return F.col("days_real") == F.col("days_scheduled")


def is_complete() -> Column:
    return F.col("status") == F.lit(COMPLETE)


def is_good() -> Column:
    return F.col("status").isin(*GOOD_STATUSES)


def is_bad() -> Column:
    return F.col("status").isin(*BAD_STATUSES)


def kpi_row_kept() -> Column:
    """Rows the cycle-time indicators use: status not exactly CANCELED (and not NULL),
    both times present and the ship date not before the order date."""
    d = calendar_days("ship_ts", "order_ts")
    return (F.col("status").isNotNull() & (F.col("status") != F.lit(CANCELED))
            & F.col("order_ts").isNotNull() & F.col("ship_ts").isNotNull() & (d >= 0))
