"""A ten-row order export small enough to check by hand.

The rows are made up for the tests.  They cover NULLs, band edges, rounding
ties, dates on either side of midnight and countries missing from the lookup.
"""

from __future__ import annotations

import datetime as dt

from orderlens.schema import COUNTRY_CODES_SCHEMA, RAW_SCHEMA

T0 = dt.datetime(2018, 6, 1, 0, 0)

# id, country, order city, customer (store) city, segment, category, status,
# scheduled, real, price, benefit, sales, discount, order date text, ship date text
ROWS = [
    (1, "Avalon", "Aston", "North", "Consumer", "Books", "COMPLETE", 4, 2, 10.00, 5.00, 100.0, 0.00,
     "1/5/2017 2:59", "1/7/2017 2:59"),
    (2, "Avalon", "Aston", "North", "Consumer", "Books", "COMPLETE", 2, 3, 10.25, -5.25, 80.0, 0.05,
     "1/31/2017 3:00", "2/3/2017 3:00"),
    (3, "Avalon", "Avon", "North", "Corporate", "Tools", "CLOSED", 2, 2, 40.00, 8.00, 60.0, 0.04,
     "10/1/2017 22:59", "10/3/2017 22:59"),
    (4, "Brill", "Bree", "South", "Corporate", "Tools", "COMPLETE", 1, 3, 50.00, 12.00, 90.0, 0.15,
     "12/31/2017 23:00", "2018-01-01 01:00:00"),
    (5, "Brill", "Bree", "South", "Consumer", "Tools", "CANCELED", 1, 4, 30.00, 3.00, 70.0, 0.10,
     "1/15/2018 0:00", "1/19/2018 0:00"),
    (6, "Corin", "Cole", "South", "Consumer", "Books", "SUSPECTED_FRAUD", 4, 1, 20.00, 2.00, 50.0, 0.20,
     "1/20/2018 12:30", "1/21/2018 12:30"),
    (7, "Corin Isles", "Cove", "South", "Consumer", "Books", "COMPLETE", 4, 4, 20.00, 4.00, 40.0, 0.26,
     "9/10/2017 12:00", "9/9/2017 12:00"),
    (8, "Nowhere", "Nook", "North", "Corporate", "Tools", "COMPLETE", 4, 3, 60.00, 6.00, 30.0, 0.25,
     "2017-09-10 18:00:00", "9/10/2017 6:00"),
    (9, None, None, None, None, None, None, 4, 1, None, None, None, None,
     "9/11/2017 4:00", "9/12/2017 4:00"),
    (10, "Avalon", "Avon", "North", "Consumer", "Books", "COMPLETE", None, 9, None, None, 10.0, None,
     "N/A", ""),
]

CODES = [("Avalon", "AVA"), ("Brill", "BRI"), ("Corin", "COR"), ("Corin Isles", "COR"), ("Unused", "UNU")]


def raw_rows(rows=ROWS):
    out = []
    for r in rows:
        (i, country, ocity, scity, seg, cat, status, sched, real, price, benefit, sales, disc, od, sd) = r
        out.append((i, 100 + i, 1000 + i, 5000 + i, T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(hours=i),
                    country, ocity, scity, seg, cat, f"product {i}", status, "Standard Class",
                    sched, real, price, benefit, sales, disc, od, sd))
    return out


def order_records(spark, rows=ROWS):
    return spark.createDataFrame(raw_rows(rows), RAW_SCHEMA)


def country_codes(spark, codes=CODES):
    return spark.createDataFrame(codes, COUNTRY_CODES_SCHEMA)
