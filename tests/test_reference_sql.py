"""Each query against its reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from orderlens import jobs
from orderlens.operators import (
    backlog,
    baskets,
    cleaning,
    customer_groups,
    demand,
    document_fields,
    drivers,
    history,
    kpis,
    lines,
    loyalty,
    quality,
    sales,
    sessions,
    shipping,
    suppliers,
    traffic,
    transitions,
)
from orderlens.sources import documents, lookups, records
from orderlens.streaming import jobs as streaming_jobs

PAIRS = [
    (jobs.ingest_order_records, records.INGEST_ORDER_RECORDS_SQL),
    (jobs.ingest_order_documents, documents.INGEST_ORDER_DOCUMENTS_SQL),
    (jobs.quarantine_order_documents, documents.QUARANTINE_ORDER_DOCUMENTS_SQL),
    (jobs.scan_country_codes, lookups.SCAN_COUNTRY_CODES_SQL),
    (jobs.scan_access_logs, lookups.SCAN_ACCESS_LOGS_SQL),
    (jobs.current_order_items, records.CURRENT_ORDER_ITEMS_SQL),
    (jobs.dedupe_order_records, records.DEDUPE_ORDER_RECORDS_SQL),
    (jobs.sink_overwrite_report, demand.ORDERS_BY_STORE_CITY_SQL),
    (jobs.order_record_quality_report, quality.ORDER_RECORD_QUALITY_REPORT_SQL),
    (jobs.late_shipments_by_country, shipping.LATE_SHIPMENTS_BY_COUNTRY_SQL),
    (jobs.shipping_delay_by_country, shipping.SHIPPING_DELAY_BY_COUNTRY_SQL),
    (jobs.late_shipments_by_city, shipping.LATE_SHIPMENTS_BY_CITY_SQL),
    (jobs.orders_by_country_category, demand.ORDERS_BY_COUNTRY_CATEGORY_SQL),
    (jobs.avg_price_by_country_category, sales.AVG_PRICE_BY_COUNTRY_CATEGORY_SQL),
    (jobs.avg_benefit_by_store_category, sales.AVG_BENEFIT_BY_STORE_CATEGORY_SQL),
    (jobs.orders_by_store_city, demand.ORDERS_BY_STORE_CITY_SQL),
    (jobs.avg_benefit_by_category, sales.AVG_BENEFIT_BY_CATEGORY_SQL),
    (jobs.orders_by_segment_hour, demand.ORDERS_BY_SEGMENT_HOUR_SQL),
    (jobs.orders_by_hour_category, demand.ORDERS_BY_HOUR_CATEGORY_SQL),
    (jobs.orders_by_month_category, demand.ORDERS_BY_MONTH_CATEGORY_SQL),
    (jobs.orders_by_year_month, demand.ORDERS_BY_YEAR_MONTH_SQL),
    (jobs.avg_sales_by_discount_band, sales.AVG_SALES_BY_DISCOUNT_BAND_SQL),
    (jobs.customer_order_cycle, kpis.CUSTOMER_ORDER_CYCLE_SQL),
    (jobs.supplier_response_time, kpis.SUPPLIER_RESPONSE_TIME_SQL),
    (jobs.perfect_order_index, kpis.PERFECT_ORDER_INDEX_SQL),
    (jobs.late_percentage_by_country, shipping.LATE_PERCENTAGE_BY_COUNTRY_SQL),
    (jobs.truly_late_shipments_by_country, shipping.TRULY_LATE_SHIPMENTS_BY_COUNTRY_SQL),
    (jobs.truly_late_shipments_by_city, shipping.TRULY_LATE_SHIPMENTS_BY_CITY_SQL),
    (jobs.truly_late_percentage_by_country, shipping.TRULY_LATE_PERCENTAGE_BY_COUNTRY_SQL),
    (jobs.late_percentage_by_country_keep_zero, shipping.LATE_PERCENTAGE_BY_COUNTRY_KEEP_ZERO_SQL),
    (jobs.orders_by_segment_even_hour_band, demand.ORDERS_BY_SEGMENT_EVEN_HOUR_BAND_SQL),
    (jobs.orders_by_hour_category_even_band, demand.ORDERS_BY_HOUR_CATEGORY_EVEN_BAND_SQL),
    (jobs.avg_sales_by_discount_band_split_other, sales.AVG_SALES_BY_DISCOUNT_BAND_SPLIT_OTHER_SQL),
    (jobs.perfect_order_index_empty_as_zero, kpis.PERFECT_ORDER_INDEX_EMPTY_AS_ZERO_SQL),
    (jobs.orders_by_year_month_change, demand.ORDERS_BY_YEAR_MONTH_CHANGE_SQL),
    (jobs.top_store_cities_by_orders, demand.TOP_STORE_CITIES_BY_ORDERS_SQL),
    (jobs.top_customers_by_orders, demand.TOP_CUSTOMERS_BY_ORDERS_SQL),
    (jobs.shipping_scorecard_by_country, shipping.SHIPPING_SCORECARD_BY_COUNTRY_SQL),
    (jobs.kpis_by_year_month, kpis.KPIS_BY_YEAR_MONTH_SQL),
    (jobs.kpis_by_country, kpis.KPIS_BY_COUNTRY_SQL),
    (jobs.kpis_by_shipping_mode, kpis.KPIS_BY_SHIPPING_MODE_SQL),
    (jobs.category_scorecard, sales.CATEGORY_SCORECARD_SQL),
    (jobs.perfect_order_index_current, kpis.PERFECT_ORDER_INDEX_CURRENT_SQL),
    (jobs.late_percentage_by_country_current, shipping.LATE_PERCENTAGE_BY_COUNTRY_CURRENT_SQL),
    (jobs.delay_distribution_by_mode, shipping.DELAY_DISTRIBUTION_BY_MODE_SQL),
    (jobs.category_views_and_orders, traffic.CATEGORY_VIEWS_AND_ORDERS_SQL),
    (jobs.web_shop_sessions, sessions.WEB_SHOP_SESSIONS_SQL),
    (jobs.order_status_transitions, transitions.ORDER_STATUS_TRANSITIONS_SQL),
    (jobs.repeat_orders_after_delivery, loyalty.REPEAT_ORDERS_AFTER_DELIVERY_SQL),
    (jobs.late_shipment_drivers, drivers.LATE_SHIPMENT_DRIVERS_SQL),
    (jobs.order_item_history, history.ORDER_ITEM_HISTORY_SQL),
    (jobs.order_backlog_by_day, backlog.ORDER_BACKLOG_BY_DAY_SQL),
    (jobs.products_ordered_together, baskets.PRODUCTS_ORDERED_TOGETHER_SQL),
    (jobs.document_field_profile, document_fields.DOCUMENT_FIELD_PROFILE_SQL),
    (jobs.customer_measures, customer_groups.CUSTOMER_MEASURES_SQL),
    (jobs.cleaned_order_items, cleaning.CLEANED_ORDER_ITEMS_SQL),
    (jobs.supplier_response_time_by_supplier, suppliers.SUPPLIER_RESPONSE_TIME_BY_SUPPLIER_SQL),
    (jobs.document_quality_by_source, quality.DOCUMENT_QUALITY_BY_SOURCE_SQL),
    (jobs.shipping_scorecard_by_country_current, shipping.SHIPPING_SCORECARD_BY_COUNTRY_CURRENT_SQL),
    (jobs.order_lines, records.ORDER_LINES_SQL),
    (jobs.parsed_order_times, lines.PARSED_ORDER_TIMES_SQL),
    (jobs.derived_columns, lines.DERIVED_COLUMNS_SQL),
    (jobs.early_lines, lines.EARLY_LINES_SQL),
    (jobs.complete_lines, lines.COMPLETE_LINES_SQL),
    (jobs.not_canceled_lines, lines.NOT_CANCELED_LINES_SQL),
    (jobs.shipped_not_before_order, lines.SHIPPED_NOT_BEFORE_ORDER_SQL),
    (jobs.good_or_bad_lines, lines.GOOD_OR_BAD_LINES_SQL),
    (jobs.lines_with_country_code, lines.LINES_WITH_COUNTRY_CODE_SQL),
    (jobs.early_and_total_by_code, lines.EARLY_AND_TOTAL_BY_CODE_SQL),
    (jobs.good_and_bad_counts, lines.GOOD_AND_BAD_COUNTS_SQL),
]
TABLES = ["order_records", "order_documents", "country_codes", "access_logs", "lineitem", "orders", "supplier"]


def normalise(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    return v


def as_set(rows):
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


@pytest.mark.parametrize("job, sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_matches_reference_sql(spark, tables_dir, duck, job, sql):
    df = job(spark, tables_dir)
    rel = duck.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert as_set(df.collect()) == as_set(rel.fetchall())


def test_stream_hour_windows_sql_matches_batch_shape(duck):
    assert duck.sql(streaming_jobs.ORDER_LINES_PER_HOUR_SQL).columns == ["window_start", "window_end", "n_count"]


ZONED = [
    (jobs.parsed_order_times, lines.PARSED_ORDER_TIMES_SQL),
    (jobs.derived_columns, lines.DERIVED_COLUMNS_SQL),
    (jobs.orders_by_year_month_change, demand.ORDERS_BY_YEAR_MONTH_CHANGE_SQL),
    (jobs.orders_by_hour_category, demand.ORDERS_BY_HOUR_CATEGORY_SQL),
    (jobs.kpis_by_year_month, kpis.KPIS_BY_YEAR_MONTH_SQL),
    (jobs.ingest_order_documents, documents.INGEST_ORDER_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("job, sql", ZONED, ids=[j.__name__ for j, _ in ZONED])
def test_results_do_not_depend_on_session_zone_or_ansi(spark, data_dir, job, sql):
    tables_dir = os.path.join(data_dir, "odd")
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    old = spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = as_set(job(spark, tables_dir).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old[0])
        spark.conf.set("spark.sql.ansi.enabled", old[1])
    assert got == as_set(con.sql(sql).fetchall())
