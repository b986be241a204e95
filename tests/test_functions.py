import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.functions import discount_band, hour_band, parse_order_time, to_cents

TEXTS = [
    ("1/31/2018 22:56", dt.datetime(2018, 1, 31, 22, 56)),
    ("12/5/2017 9:05", dt.datetime(2017, 12, 5, 9, 5)),
    ("2017-03-26 02:30:00", dt.datetime(2017, 3, 26, 2, 30)),
    ("3/26/2017 2:30", dt.datetime(2017, 3, 26, 2, 30)),  # a daylight-saving gap in Europe
    ("2/30/2017 9:15", None),
    ("31/12/2017 25:61", None),
    ("2017-02-29 10:00:00", None),
    ("1/31/2018 22:5", None),
    ("", None),
    (" ", None),
    ("N/A", None),
    ("unknown", None),
    (None, None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "America/New_York"])
def test_parse_order_time_any_session(spark, ansi, zone):
    old = spark.conf.get("spark.sql.ansi.enabled"), spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in TEXTS], "t string")
        got = [r[0] for r in df.select(parse_order_time("t")).collect()]
        assert got == [want for _, want in TEXTS]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old[0])
        spark.conf.set("spark.sql.session.timeZone", old[1])


def test_hour_bands(spark):
    df = spark.createDataFrame([(dt.datetime(2017, 1, 1, h, 30),) for h in range(24)] + [(None,)],
                               "ts timestamp_ntz")
    uneven = [r[0] for r in df.select(hour_band("ts")).collect()]
    even = [r[0] for r in df.select(hour_band("ts", closed="left")).collect()]
    assert uneven[:4] == ["00-02", "00-02", "00-02", "02-04"]
    assert uneven[21:23] == ["20-22", "20-22"] and uneven[23] == "22-24"
    assert even[:4] == ["00-02", "00-02", "02-04", "02-04"] and even[22:24] == ["22-24", "22-24"]
    assert uneven[24] is None and even[24] is None


def test_discount_bands(spark):
    rates = [0.0, 0.01, 0.05, 0.0999, 0.10, 0.15, 0.1999, 0.20, 0.25, 0.2501, 0.30, -0.05, None]
    df = spark.createDataFrame([(r,) for r in rates], "r double")
    pooled = [x[0] for x in df.select(discount_band("r")).collect()]
    split = [x[0] for x in df.select(discount_band("r", split_other=True)).collect()]
    assert pooled == ["%0", "0.00-0.05", "0.05-0.10", "0.05-0.10", "0.10-0.15", "0.15-0.20", "0.15-0.20",
                      "0.20-0.25", "0.20-0.25", "%0", "%0", "%0", "%0"]
    assert split[0] == "%0" and split[-1] == "missing" and split[-2] == "out_of_range" and split[9] == "out_of_range"


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cents_round_half_away_and_overflow(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(10.125,), (-0.125,), (1e8,), (None,)], "x double")
        got = [r[0] for r in df.select(to_cents(F.col("x"))).collect()]
        assert got == [Decimal("10.13"), Decimal("-0.13"), None, None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_text_to_number(spark, ansi):
    from orderlens.functions.numeric import text_to_number
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        texts = ["4", " 4 ", "4.0", "4e0", "4.5", "-3", "abc", "", None, "1300000001035"]
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        ints = [r[0] for r in df.select(text_to_number(F.col("t"), "int")).collect()]
        longs = [r[0] for r in df.select(text_to_number(F.col("t"), "bigint")).collect()]
        doubles = [r[0] for r in df.select(text_to_number(F.col("t"), "double")).collect()]
        assert ints == [4, 4, 4, 4, None, -3, None, None, None, None]
        assert longs[-1] == 1300000001035
        assert doubles[:5] == [4.0, 4.0, 4.0, 4.0, 4.5] and doubles[6:9] == [None, None, None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
