"""Properties that hold on any export, checked on generated rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlens.operators import demand, kpis, shipping
from orderlens.operators.current import current_order_items, dedupe_rows
from orderlens.schema import RAW_SCHEMA
from orderlens.sources.records import normalize_order_records
from tests import fixture

# Generated values are made up; they mix valid, padded, mis-cased and broken texts.
TEXT = st.sampled_from(["Avalon", "Brill", "Corin", " Avalon", "AVALON", "Corin Isles", None])
STATUS = st.sampled_from(["COMPLETE", "CLOSED", "CANCELED", "SUSPECTED_FRAUD", "PENDING", "Complete",
                          " CLOSED", None])
DATE = st.one_of(
    st.builds(lambda m, d, h, mi: f"{m}/{d}/2017 {h}:{mi:02d}", st.integers(1, 13), st.integers(1, 31),
              st.integers(0, 25), st.integers(0, 59)),
    st.sampled_from(["", "N/A", "2017-02-28 23:59:00", "2018-01-01 00:00:00", None]),
)
DAYS = st.one_of(st.none(), st.integers(0, 6))
RATE = st.one_of(st.none(), st.sampled_from([0.0, 0.04, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, -0.05]))
ROW = st.tuples(st.integers(1, 30), TEXT, TEXT, STATUS, DAYS, DAYS, RATE, DATE, DATE, st.integers(0, 3))


def _raw(spark, rows):
    t0 = dt.datetime(2018, 1, 1)
    out = []
    for item, country, city, status, sched, real, rate, od, sd, version in rows:
        out.append((item, item // 3, item % 7, 5000 + item, t0 + dt.timedelta(days=version),
                    t0 + dt.timedelta(days=version, hours=1), country, city, city, "Consumer", "Books", "p",
                    status, "Standard Class", sched, real, 10.0, 1.0, 5.0, rate, od, sd))
    return spark.createDataFrame(out, RAW_SCHEMA)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(ROW, min_size=0, max_size=25))
def test_report_invariants(spark, rows):
    raw = _raw(spark, rows)
    ol = normalize_order_records(raw).cache()
    codes = fixture.country_codes(spark, fixture.CODES + [("Avalon", "AVA")])
    n = len(rows)
    for report in (demand.orders_by_country_category, demand.orders_by_store_city,
                   demand.orders_by_segment_hour, demand.orders_by_hour_category,
                   demand.orders_by_month_category, demand.orders_by_year_month):
        assert sum(r.n_count for r in report(ol).collect()) == n
    poi = kpis.perfect_order_index(ol).first()[0]
    assert poi is None or 0 < poi < 100
    early = {r.ioc for r in shipping.late_shipments_by_country(ol, codes).collect()}
    pct = {r.ioc: r.late_percentage for r in shipping.late_percentage_by_country(ol, codes).collect()}
    assert early == set(pct)
    assert all(0 < v <= 100 for v in pct.values())
    cur = current_order_items(ol)
    assert cur.count() == len({r[0] for r in rows})
    assert dedupe_rows(dedupe_rows(raw)).count() == dedupe_rows(raw).count() == len(set(map(tuple, raw.collect())))
    ol.unpersist()
