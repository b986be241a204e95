"""Sessions, status moves, repeat orders, late-shipment drivers, forecasts, cleaning and suppliers on small made-up rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators import cleaning, drivers, forecast, history, loyalty, sessions, suppliers, transitions
from orderlens.schema import ACCESS_LOG_SCHEMA, ORDER_LINE_SCHEMA, RAW_SCHEMA

NOON = dt.datetime(2018, 3, 25, 1, 0)  # a night in which many zones change to summer time


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def table(spark, schema, records):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in records], schema)


def request(minutes, *, ip="10.0.0.1", agent="A", method="GET", url="/product/1", status=200, category="Shoes", micros=0, log=0):
    return {"log_id": log, "ts": NOON + dt.timedelta(minutes=minutes, microseconds=micros), "ip": ip, "user_agent": agent,
            "method": method, "url": url, "status_code": status, "category_name": category}


def test_a_pause_of_exactly_the_limit_continues_a_session(spark):
    logs = table(spark, ACCESS_LOG_SCHEMA, [
        request(0), request(0, log=1), request(0, micros=1), request(30, micros=1), request(60, micros=2),
        request(61, method="POST", url="/add_to_cart/1"), request(62, method="POST", url="/add_to_cart/1", status=404),
        request(5, agent=None), request(200, agent=None, category=None), request(7, ip="10.0.0.2")])
    at = lambda minutes, micros=0: NOON + dt.timedelta(minutes=minutes, microseconds=micros)
    assert rows(sessions.web_shop_sessions(logs)) == sorted([
        ("10.0.0.1", "A", at(0), at(30, 1), 3, 3, 0), ("10.0.0.1", "A", at(60, 2), at(62), 3, 1, 1),
        ("10.0.0.1", None, at(5), at(5), 1, 1, 0), ("10.0.0.1", None, at(200), at(200), 1, 0, 0),
        ("10.0.0.2", "A", at(7), at(7), 1, 1, 0)], key=repr)
    assert rows(sessions.web_shop_sessions(logs.limit(0))) == []


def test_a_client_that_is_always_there_has_one_session(spark):
    day = [request(m / 20, micros=1) for m in range(20 * 60 * 6)]
    found = sessions.web_shop_sessions(table(spark, ACCESS_LOG_SCHEMA, day))
    assert [r.n_requests for r in found.collect()] == [len(day)]


def version(item, day, status, **more):
    return {"order_item_id": item, "order_id": item, "product_id": 1, "updated_at": NOON + dt.timedelta(days=day),
            "ingested_at": NOON + dt.timedelta(days=9 * item - day), "order_status": status} | more


def test_neighbouring_equal_statuses_are_one_stay(spark):
    versions = [version(1, 0, "PENDING"), version(1, 1, " pending "), version(1, 2, None), version(1, 3, "Complete"),
                version(1, 4, "PENDING"), version(1, 4.5, "COMPLETE"), version(2, 0, "ON_HOLD"), version(3, 0, None)]
    expected = [("COMPLETE", "PENDING", 1, 24.0, 24.0), ("PENDING", "COMPLETE", 2, 42.0, 72.0)]
    raw = table(spark, RAW_SCHEMA, versions)
    assert rows(transitions.order_status_transitions(raw)) == expected
    again = table(spark, RAW_SCHEMA, [v | {"ingested_at": NOON} for v in reversed(versions)]).union(raw)
    assert rows(transitions.order_status_transitions(again)) == expected


def test_history_holds_one_record_at_any_moment(spark):
    line = lambda day, status, city=None: {"order_item_id": 1, "updated_at": NOON + dt.timedelta(days=day), "ingested_at": NOON, "status": status,
                                           "order_city": city}
    lines = table(spark, ORDER_LINE_SCHEMA, [line(0, "A"), line(0, "A"), line(1, "A"), line(2, None), line(3, None), line(4, "A"), line(5, "A", "x")])
    periods = history.order_item_history(lines)
    at = lambda day: NOON + dt.timedelta(days=day)
    assert [(r.status, r.order_city, r.valid_from, r.valid_to) for r in periods.orderBy("valid_from").collect()] == [
        ("A", None, at(0), at(2)), (None, None, at(2), at(4)), ("A", None, at(4), at(5)), ("A", "x", at(5), None)]
    assert [r.status for r in history.as_of(periods, str(at(2))).collect()] == [None]
    assert history.as_of(periods, str(at(-1))).count() == 0


def item(customer, order, days, delay, n=0):
    return {"order_item_id": order * 10 + n, "customer_id": customer, "order_id": order, "order_ts": NOON + dt.timedelta(days=days),
            "days_scheduled": 2, "days_real": None if delay is None else 2 + delay}


def test_repeat_orders_look_ahead_within_the_time_range(spark):
    items = [item(1, 1, 0, 3), item(1, 1, 0, -1, 1), item(1, 2, 90, 0), item(1, 3, 180 + 1e-9, -1), item(1, 4, 180.5, None),
             item(2, 5, 10, 1), item(2, 6, 10, 1),           # at the same time: none repeats the other
             item(3, 7, 20, 0), item(3, 8, 20.3, 0), item(3, 9, 20.3, 0), item(4, 10, 400, 0),
             item(None, 11, 500, 0), {"order_item_id": 1, "order_id": 12, "customer_id": 5}]
    orders = loyalty.customer_orders(table(spark, ORDER_LINE_SCHEMA, items))
    found = {r.delivery: (r.n_orders, r.n_repeated) for r in loyalty.repeat_orders_after_delivery(orders).collect()}
    assert found == {"late": (3, 1), "on_time": (4, 1), "early": (1, 1), "unknown": (1, 0)}
    assert rows(loyalty.repeat_orders_after_delivery(orders.limit(0))) == []


def test_a_missing_value_is_not_a_missing_attribute(spark):
    late = {"days_scheduled": 1, "days_real": 2}
    lines = [version(1, 0, "A", shipping_mode="x", order_country=None) | late, version(2, 0, "A", shipping_mode=None) | late,
             version(3, 0, "A", shipping_mode="x", days_scheduled=2, days_real=1), version(4, 0, "A", shipping_mode="x")]
    found = drivers.late_shipment_drivers(table(spark, RAW_SCHEMA, lines), ("shipping_mode", "order_country"))
    assert rows(found) == sorted([
        ("shipping_mode", "x", None, None, 2, 1, 50.0, 4 / 3), ("shipping_mode", None, None, None, 1, 1, 100.0, 2 / 3),
        ("order_country", None, None, None, 3, 2, 200 / 3, 2.0),
        ("shipping_mode", "x", "order_country", None, 2, 1, 50.0, 4 / 3),
        ("shipping_mode", None, "order_country", None, 1, 1, 100.0, 2 / 3)], key=repr)
    assert rows(drivers.late_shipment_drivers(table(spark, RAW_SCHEMA, lines[3:]))) == []


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_forecast_beats_last_month_and_ignores_later_rows(spark, data_dir, scale):
    lines = jobs.order_lines(spark, os.path.join(data_dir, scale)).select("category", "order_ts")
    found = {(r.category, r.month_year): r.forecast for r in forecast.category_demand_forecast(lines).collect()}
    months = ["2018-10", "2018-11", "2018-12"]
    real = {(r.category, r.month): r["count"] for r in lines.where("category IS NOT NULL").groupBy(
        "category", F.date_format("order_ts", "yyyy-MM").alias("month")).count().collect()}
    assert set(found) == {(c, m) for c, known in real if known and known < "2018-10" for m in months}
    assert all(f is not None and f >= 0 for f in found.values())
    error = sum(abs(f - real.get(k, 0)) for k, f in found.items())
    assert error < sum(abs(real.get((c, "2018-09"), 0) - real.get((c, m), 0)) for c, m in found)
    later = F.when(F.col("order_ts") >= "2018-10-01", F.lit("Other")).otherwise(F.col("category"))
    again = forecast.category_demand_forecast(lines.withColumn("category", later))
    assert {(r.category, r.month_year): r.forecast for r in again.collect()} == pytest.approx(found)


def test_forecast_follows_a_steady_category_and_one_with_a_single_month(spark):
    lines = [("steady", dt.datetime(2017, m, 5)) for m in range(1, 13) for _ in range(4)]
    lines += [("steady", dt.datetime(2018, m, 5)) for m in range(1, 10) for _ in range(4)]
    lines += [("new", dt.datetime(2018, 9, 30, 23, 59)), ("later", dt.datetime(2018, 10, 1)), (None, dt.datetime(2018, 1, 1)), ("none", None)]
    df = spark.createDataFrame(lines, "category string, order_ts timestamp_ntz")
    found = {(r.category, r.month_year): r.forecast for r in forecast.category_demand_forecast(df).collect()}
    assert found == pytest.approx({(c, m): n for c, n in (("steady", 4), ("new", 1)) for m in ("2018-10", "2018-11", "2018-12")})


def test_cleaning_matches_by_unicode_form_case_and_spaces_and_changes_nothing_the_second_time(spark):
    codes = spark.createDataFrame([("Perú", "PER"), ("PERÚ ", "PEX"), ("Perú", None), ("Chile", None)], "country string, ioc string")
    line = lambda n, country, segment, status: {"order_item_id": n, "order_country": country, "segment": segment, "status": status}
    items = table(spark, ORDER_LINE_SCHEMA, [
        line(1, "perú ", " home OFFICE", " Complete"), line(2, " Chile", "home", "LOST "), line(3, " Coté ", None, None),
        line(4, None, "Consumer", "CLOSED"), line(5, "", "", "")])
    once = cleaning.clean_order_items(items, codes)
    got = [(r.order_item_id, r.order_country, r.segment, r.status, r.ioc) for r in once.orderBy("order_item_id").collect()]
    assert got == [(1, "PERÚ", "Home Office", "COMPLETE", "PER"), (2, "Chile", "home", "LOST ", None),
                   (3, "Coté", None, None, None), (4, None, "Consumer", "CLOSED", None), (5, "", "", "", None)]
    assert rows(cleaning.clean_order_items(once, codes)) == rows(once)


def test_suppliers_without_lines_stay(spark):
    day = lambda d: dt.datetime(2018, 1, d, 23)
    lines = spark.createDataFrame([(1, 1, day(3)), (1, 1, day(3)), (2, 1, day(1)), (2, 2, day(1)), (9, 1, day(9)), (1, 7, day(9)),
                                   (1, None, day(2)), (1, 1, None)], "l_orderkey long, l_suppkey long, l_shipdate timestamp_ntz")
    orders = spark.createDataFrame([(1, day(1)), (2, day(2)), (3, None)], "o_orderkey long, o_orderdate timestamp_ntz")
    names = spark.createDataFrame([(1, "One"), (2, "Two"), (3, None)], "s_suppkey long, s_name string")
    found = suppliers.supplier_response_time_by_supplier(lines, orders, names)
    assert rows(found) == [(1, "One", 2, 2.0), (2, "Two", 0, None), (3, None, 0, None)]


def test_large_tables_are_shuffled_once_for_suppliers(spark, data_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        plan = jobs.supplier_response_time_by_supplier(spark, os.path.join(data_dir, "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    # One for each of the three tables, and one for the sums of each task.
    assert plan.count("Exchange hashpartitioning") == 4
