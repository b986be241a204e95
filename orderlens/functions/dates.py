"""Date texts of the order export and the calendar arithmetic the reports use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted forms of an order or shipping date text: month-first with
# one- or two-digit month, day and hour and two-digit minutes, e.g.
# "1/31/2018 22:56", and ISO "2018-01-31 22:56:00".
US_PATTERN = "M/d/yyyy H:mm"
ISO_PATTERN = "yyyy-MM-dd HH:mm:ss"
# The parser itself takes more digits than the patterns show.
US_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"
ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# The epoch as a wall clock; cast from text so that no time zone is involved.
_EPOCH = "1970-01-01 00:00:00"


def parse_order_time(text: Column | str) -> Column:
    """Parse an order-export date text into a wall-clock ``timestamp_ntz``.

    Accepts ``M/d/yyyy H:mm`` and ``yyyy-MM-dd HH:mm:ss``.  Anything else,
    including blank text and impossible dates such as ``2/30/2017`` or hour 25,
    gives NULL and never an error.  The text is parsed as a UTC wall clock
    (the zone is appended to the text, so the session's time zone and its
    daylight-saving gaps play no part) and the instant is turned back into the
    same wall clock by whole-second arithmetic on ``timestamp_ntz``.
    """
    c = F.col(text) if isinstance(text, str) else text
    in_utc = F.concat(c, F.lit(" UTC"))
    instant = (F.when(c.rlike(US_SHAPE), F.try_to_timestamp(in_utc, F.lit(f"{US_PATTERN} VV")))
               .when(c.rlike(ISO_SHAPE), F.try_to_timestamp(in_utc, F.lit(f"{ISO_PATTERN} VV"))))
    return F.timestamp_add("SECOND", F.unix_seconds(instant), F.lit(_EPOCH).cast("timestamp_ntz"))


def calendar_days(end: Column | str, start: Column | str) -> Column:
    """Calendar days from ``start``'s date to ``end``'s date (23:00 to 01:00 the next day is 1)."""
    e = F.col(end) if isinstance(end, str) else end
    s = F.col(start) if isinstance(start, str) else start
    return F.datediff(F.to_date(e), F.to_date(s))


def hours_between(end: Column | str, start: Column | str) -> Column:
    """Hours from ``start`` to ``end`` with fractions, between wall-clock times (no time zone is involved)."""
    gap = (F.col(end) if isinstance(end, str) else end) - (F.col(start) if isinstance(start, str) else start)
    part = lambda unit: F.extract(F.lit(unit), gap).cast("double")
    return part("DAY") * 24 + part("HOUR") + part("MINUTE") / 60 + part("SECOND") / 3600


def year_month(ts: Column | str) -> Column:
    """``yyyy-MM`` label of a timestamp with a zero-padded month; NULL stays NULL."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM")


def hour_start(ts: Column | str) -> Column:
    """The whole hour a wall-clock time falls in, as ``timestamp_ntz``.

    Built from the time's own fields, so no session time zone is involved
    (``date_trunc`` would return a zoned timestamp).
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
