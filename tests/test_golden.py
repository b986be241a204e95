"""Every report on the ten-row fixture, checked against values worked out by hand."""

from decimal import Decimal

import pytest

from orderlens.operators import demand, kpis, sales, shipping
from orderlens.sources.records import normalize_order_records
from tests import fixture


@pytest.fixture(scope="module")
def ol(spark):
    return normalize_order_records(fixture.order_records(spark)).cache()


@pytest.fixture(scope="module")
def codes(spark):
    return fixture.country_codes(spark)


def rows(df, ndigits=4):
    out = []
    for r in df.collect():
        out.append(tuple(round(v, ndigits) if isinstance(v, float) else v for v in r))
    return sorted(out, key=repr)


def same(df, expected, ndigits=4):
    assert rows(df, ndigits) == sorted(expected, key=repr)


def test_late_shipments_by_country(ol, codes):
    same(shipping.late_shipments_by_country(ol, codes), [("AVA", 1), ("COR", 1)])


def test_late_shipments_by_country_direction_late(ol, codes):
    same(shipping.late_shipments_by_country(ol, codes, direction="late"), [("AVA", 1), ("BRI", 2)])


def test_repeated_lookup_row_counts_again(spark, ol):
    codes = fixture.country_codes(spark, fixture.CODES + [("Avalon", "AVA")])
    same(shipping.late_shipments_by_country(ol, codes), [("AVA", 2), ("COR", 1)])
    same(shipping.late_percentage_by_country(ol, codes), [("AVA", Decimal("25.00")), ("COR", Decimal("50.00"))])


def test_shipping_delay_by_country(ol):
    same(shipping.shipping_delay_by_country(ol),
         [("Avalon", 2.6667, 4.0, -0.3333), ("Brill", 1.0, 3.5, 2.5)])


def test_late_shipments_by_city(ol):
    same(shipping.late_shipments_by_city(ol), [("Aston", 1), ("Cole", 1), ("Nook", 1), (None, 1)])


def test_orders_by_country_category(ol):
    same(demand.orders_by_country_category(ol),
         [("Avalon", "Books", 3), ("Avalon", "Tools", 1), ("Brill", "Tools", 2), ("Corin", "Books", 1),
          ("Corin Isles", "Books", 1), ("Nowhere", "Tools", 1), (None, None, 1)])


def test_avg_price_by_country_category_sorted_null_first(ol):
    df = sales.avg_price_by_country_category(ol)
    got = [tuple(r) for r in df.collect()]
    assert got[0] == (None, None, None)
    assert [r[0] for r in got[1:]] == sorted(r[0] for r in got[1:])
    assert sorted(got[1:]) == sorted([
        ("Avalon", "Books", Decimal("10.13")), ("Avalon", "Tools", Decimal("40.00")),
        ("Brill", "Tools", Decimal("40.00")), ("Corin", "Books", Decimal("20.00")),
        ("Corin Isles", "Books", Decimal("20.00")), ("Nowhere", "Tools", Decimal("60.00"))])


def test_avg_benefit_by_store_category(ol):
    df = sales.avg_benefit_by_store_category(ol)
    got = [tuple(r) for r in df.collect()]
    assert [r[0] for r in got] == sorted(r[0] for r in got)
    assert sorted(got) == [("North", "Books", Decimal("-0.13")), ("North", "Tools", Decimal("6.00")),
                           ("South", "Books", Decimal("4.00")), ("South", "Tools", Decimal("12.00"))]


def test_orders_by_store_city(ol):
    same(demand.orders_by_store_city(ol), [("North", 5), ("South", 4), (None, 1)])


def test_avg_benefit_by_category(ol):
    same(sales.avg_benefit_by_category(ol), [("Books", Decimal("1.25")), ("Tools", Decimal("9.00"))])


def test_orders_by_segment_hour(ol):
    same(demand.orders_by_segment_hour(ol),
         [("Consumer", "00-02", 2), ("Consumer", "02-04", 1), ("Consumer", "10-12", 2), ("Consumer", None, 1),
          ("Corporate", "16-18", 1), ("Corporate", "20-22", 1), ("Corporate", "22-24", 1), (None, "02-04", 1)])


def test_orders_by_hour_category(ol):
    same(demand.orders_by_hour_category(ol),
         [("00-02", "Books", 1), ("00-02", "Tools", 1), ("02-04", "Books", 1), ("02-04", None, 1),
          ("10-12", "Books", 2), ("16-18", "Tools", 1), ("20-22", "Tools", 1), ("22-24", "Tools", 1),
          (None, "Books", 1)])


def test_orders_by_month_category(ol):
    same(demand.orders_by_month_category(ol),
         [(1, "Books", 3), (1, "Tools", 1), (9, "Books", 1), (9, "Tools", 1), (9, None, 1), (10, "Tools", 1),
          (12, "Tools", 1), (None, "Books", 1)])


def test_orders_by_year_month(ol):
    same(demand.orders_by_year_month(ol),
         [("2017-01", 2), ("2017-09", 3), ("2017-10", 1), ("2017-12", 1), ("2018-01", 2), (None, 1)])


def test_avg_sales_by_discount_band(ol):
    same(sales.avg_sales_by_discount_band(ol),
         [("Books", "%0", 50.0), ("Books", "0.05-0.10", 80.0), ("Tools", "0.15-0.20", 90.0),
          ("Tools", "0.20-0.25", 30.0)])


def test_avg_sales_by_discount_band_split_other(ol):
    same(sales.avg_sales_by_discount_band(ol, split_other=True),
         [("Books", "%0", 100.0), ("Books", "out_of_range", 40.0), ("Books", "missing", 10.0),
          ("Books", "0.05-0.10", 80.0), ("Tools", "0.15-0.20", 90.0), ("Tools", "0.20-0.25", 30.0)])


def test_headline_indicators(ol):
    assert rows(kpis.customer_order_cycle(ol)) == [(3.8333,)]
    assert rows(kpis.supplier_response_time(ol)) == [(1.5,)]
    assert rows(kpis.perfect_order_index(ol)) == [(77.7778,)]


def test_late_percentage_by_country(ol, codes):
    same(shipping.late_percentage_by_country(ol, codes), [("AVA", Decimal("25.00")), ("COR", Decimal("50.00"))])
    same(shipping.late_percentage_by_country(ol, codes, keep_zero=True),
         [("AVA", Decimal("25.00")), ("BRI", Decimal("0.00")), ("COR", Decimal("50.00"))])


def test_empty_input(spark, codes):
    empty = normalize_order_records(fixture.order_records(spark, []))
    assert rows(kpis.customer_order_cycle(empty)) == [(None,)]
    assert rows(kpis.supplier_response_time(empty)) == [(None,)]
    assert rows(kpis.perfect_order_index(empty)) == [(None,)]
    assert shipping.late_percentage_by_country(empty, codes).count() == 0
    assert demand.orders_by_year_month(empty).count() == 0


def test_perfect_order_index_one_sided(spark):
    only_good = [r for r in fixture.ROWS if r[0] not in (5, 6)]
    only_bad = [r for r in fixture.ROWS if r[0] in (5, 6)]
    for subset, as_zero in ((only_good, 100.0), (only_bad, 0.0)):
        ol = normalize_order_records(fixture.order_records(spark, subset))
        assert rows(kpis.perfect_order_index(ol)) == [(None,)]
        assert rows(kpis.perfect_order_index(ol, empty_as_zero=True)) == [(as_zero,)]


def test_shipping_scorecard(ol, codes):
    got = {r.ioc: r for r in shipping.shipping_scorecard_by_country(ol, codes).collect()}
    assert set(got) == {"AVA", "BRI", "COR"}
    ava = got["AVA"]
    assert (ava.n_lines, ava.early, ava.on_time, ava.late, ava.unknown) == (4, 1, 1, 1, 1)
    assert ava.early_pct == 25.0 and ava.late_pct == 25.0
    assert ava.avg_delay == pytest.approx(-1 / 3)


def test_year_month_change_fills_gaps(ol):
    got = {r.month_year: r for r in demand.orders_by_year_month_change(ol).collect()}
    assert len(got) == 13  # 2017-01 through 2018-01
    assert got["2017-01"].prev_count is None and got["2017-01"].change is None
    assert (got["2017-02"].n_count, got["2017-02"].prev_count, got["2017-02"].change) == (0, 2, -2)
    assert got["2017-02"].pct_change == -100.0
    assert got["2017-03"].pct_change is None  # previous month had no lines
    assert (got["2017-09"].n_count, got["2017-09"].change) == (3, 3)


def test_top_store_cities(ol):
    assert [tuple(r) for r in demand.top_store_cities_by_orders(ol, n=10).collect()] == [
        (1, "North", 5), (2, "South", 4)]
