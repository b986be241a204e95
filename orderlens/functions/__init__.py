"""Column functions shared by the reports: date parsing, bands, rounding, predicates.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation, and all use the ``try_`` forms so results do not depend on the
session's ANSI setting.
"""

from orderlens.functions.bands import discount_band, hour_band
from orderlens.functions.dates import calendar_days, parse_order_time, year_month
from orderlens.functions.numeric import percentage, to_cents
from orderlens.functions.predicates import (
    is_bad,
    is_complete,
    is_good,
    kpi_row_kept,
    shipped_early,
    shipped_late,
    shipped_on_time,
)

__all__ = [
    "calendar_days", "discount_band", "hour_band", "is_bad", "is_complete", "is_good",
    "kpi_row_kept", "parse_order_time", "percentage", "shipped_early", "shipped_late",
    "shipped_on_time", "to_cents", "year_month",
]
