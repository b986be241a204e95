"""Hour-of-day and discount-rate bands used by the demand and sales reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Discount bands of the sales report: (label, lower, lower inclusive, upper, upper inclusive).
# Edges are compared with the stored double.
DISCOUNT_BANDS = [
    ("0.00-0.05", 0.0, False, 0.05, False),
    ("0.05-0.10", 0.05, True, 0.10, False),
    ("0.10-0.15", 0.10, True, 0.15, False),
    ("0.15-0.20", 0.15, True, 0.20, False),
    ("0.20-0.25", 0.20, True, 0.25, True),
]
# Label of every rate outside the five bands in the standard report.
CATCH_ALL_BAND = "%0"


def hour_band(ts: Column | str, closed: str = "both") -> Column:
    """Two-hour band label such as ``"04-06"`` of a timestamp's hour; NULL gives NULL.

    ``closed="both"`` gives the standard report's bands, which are tested
    with an inclusive ``between`` in order: ``00-02`` holds hours 0, 1 and 2,
    ``02-04`` holds 3 and 4, ... ``20-22`` holds 21 and 22, and ``22-24`` only 23.
    ``closed="left"`` gives even bands: hours 0-1 are ``00-02`` ... 22-23 ``22-24``.
    """
    if closed not in ("both", "left"):
        raise ValueError("closed must be 'both' or 'left'")
    c = F.col(ts) if isinstance(ts, str) else ts
    labels = F.array(*[F.lit(label) for label in _hour_labels(closed)])
    return F.when(c.isNotNull(), F.element_at(labels, F.hour(c) + 1))


def _hour_labels(closed: str) -> list[str]:
    """Band label of each hour 0-23, generated from the band rule."""
    out = []
    for h in range(24):
        lo = (0 if h == 0 else 2 * ((h - 1) // 2)) if closed == "both" else 2 * (h // 2)
        out.append(f"{lo:02d}-{lo + 2:02d}")
    return out


def discount_band(rate: Column | str, split_other: bool = False) -> Column:
    """Label a discount rate with its five-cent band.

    By default every rate outside the bands (zero, negative, NULL and above 0.25)
    gets the catch-all label ``%0``, as in the standard report.  With
    ``split_other=True`` only an exact 0 gets ``%0``; NULL gives ``missing`` and
    negative or above-0.25 rates give ``out_of_range``.
    """
    r = F.col(rate) if isinstance(rate, str) else rate
    expr = None
    for label, lo, lo_inc, hi, hi_inc in DISCOUNT_BANDS:
        cond = (r >= F.lit(lo) if lo_inc else r > F.lit(lo)) & (r <= F.lit(hi) if hi_inc else r < F.lit(hi))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    if not split_other:
        return expr.otherwise(CATCH_ALL_BAND)
    return (expr.when(r == F.lit(0.0), CATCH_ALL_BAND)
                .when(r.isNull(), "missing")
                .otherwise("out_of_range"))
