"""Physical plans: one scan per report, pruned columns, pushed filters, a broadcast
lookup, partial aggregation before every shuffle, and no Python in the hot path."""

import contextlib
import io

import pytest

from orderlens import jobs
from orderlens.plans import reports
from orderlens.sources import documents


def plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def rows_of(spark, folder, name):
    """The lazy result of a job; the seventeen reports are planned without writing their tables."""
    if name in {report for report, _, _ in reports.REPORTS}:
        return jobs.report_rows(spark, folder, name)
    return getattr(jobs, name)(spark, folder)


def scans_of(text: str, table: str) -> int:
    return text.count(f"{table}.parquet")


@pytest.mark.parametrize("name", [
    "late_shipments_by_country", "late_percentage_by_country", "perfect_order_index", "customer_order_cycle",
    "kpis_by_year_month", "shipping_scorecard_by_country", "orders_by_segment_hour", "top_customers_by_orders",
])
def test_single_scan_of_orders(spark, sf001, name):
    assert scans_of(plan(rows_of(spark, sf001, name)), "order_records") == 1


@pytest.mark.parametrize("name", ["late_shipments_by_country", "late_percentage_by_country",
                                  "shipping_scorecard_by_country"])
def test_lookup_broadcast_after_country_aggregate(spark, sf001, name):
    text = plan(rows_of(spark, sf001, name))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    join_at = text.index("BroadcastHashJoin")
    assert "HashAggregate" in text[join_at:]  # lines are aggregated below the join


def test_columns_pruned_and_filters_pushed(spark, sf001):
    text = plan(rows_of(spark, sf001, "avg_benefit_by_category"))
    assert "ReadSchema: struct<category_name:string,order_status:string,benefit_per_order:double>" in text
    assert "EqualTo(order_status,COMPLETE)" in text
    assert "product_name" not in plan(rows_of(spark, sf001, "orders_by_store_city"))


def test_partial_aggregation_before_shuffle(spark, sf001):
    text = plan(rows_of(spark, sf001, "orders_by_country_category"))
    assert "partial_count" in text


def test_latest_version_limits_before_shuffle(spark, sf001):
    from orderlens.operators.current import current_order_items
    text = plan(current_order_items(jobs.order_lines(spark, sf001)))
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("name", ["late_percentage_by_country", "orders_by_hour_category", "kpis_by_country",
                                  "avg_sales_by_discount_band", "ingest_order_documents", "current_order_items",
                                  "order_record_quality_report", "approx_delay_quantiles_by_country"])
def test_no_python_evaluation(spark, sf001, name):
    text = plan(rows_of(spark, sf001, name))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_only_latest_versions_have_their_dates_parsed(spark, sf001):
    text = plan(jobs.current_lines(spark, sf001))
    below = text[text.index("Window ["):]
    assert "order_date" in below and "to_timestamp" not in below and "gettimestamp" not in below
    assert "product_name" not in text


def test_documents_are_read_once_for_both_tables(spark, sf001):
    text = plan(documents.labelled_documents(jobs.order_documents(spark, sf001), "good", "bad"))
    assert scans_of(text, "order_documents") == 1 and "Exchange" not in text
