"""The run of all reports from shared partial sums, and texts and times that were once read wrongly (made up here)."""

import datetime as dt

import pytest

from orderlens import jobs
from orderlens.operators.traffic import views_per_category
from orderlens.plans import reports, shared, tables
from orderlens.schema import ACCESS_LOG_SCHEMA, RAW_COLUMNS
from orderlens.sources.documents import parse_order_documents, quarantined_documents
from orderlens.sources.records import export_field_name, read_order_csv


def test_reports_from_partial_sums_equal_those_from_the_lines(spark, sf001):
    lines, codes = jobs.order_lines(spark, sf001), jobs.country_codes(spark, sf001)
    partials = {name: reduce(lines).cache() for name, reduce in shared.PARTIALS.items()}
    exact = lambda df: sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)
    for name, _, compute in reports.REPORTS:
        if name in shared.FROM_PARTIALS:
            source, finish = shared.FROM_PARTIALS[name]
            found, wanted = finish(partials[source], codes), compute(lines, codes)
            assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in wanted.schema], name
            assert exact(found) == exact(wanted), name


def test_a_run_scans_the_orders_at_most_seven_times():
    alone = [name for name, _, _ in reports.REPORTS if name not in shared.FROM_PARTIALS]
    assert len(shared.PARTIALS) + len(alone) <= 7


def test_written_rows_are_counted_during_the_write(spark, scratch):
    assert tables.write_table(spark.range(7), scratch, "t") == 7
    assert tables.write_table(spark.range(7).where("id > 9"), scratch, "t") == 0
    assert tables.committed_rows(spark, scratch, "t") == 7


@pytest.mark.parametrize("body, kept", [
    ('{"Order Item Id": 7}', True), (' {"Order Item Id": 7} ', True), ('{"Order Item Id": 7}, "x": 1', False), ('{"Order Item Id": 7} x', False),
    ('{"Order Item Id": 7}, {"Order Item Id": 8}', False), ('[{"Order Item Id": 7}]', False), ("7", False), ("", False), (None, False)])
def test_only_a_single_json_object_is_a_document(spark, body, kept):
    docs = spark.createDataFrame([(1, dt.datetime(2018, 1, 1), "web", body)], "doc_id long, received_at timestamp_ntz, source string, body string")
    assert (parse_order_documents(docs).count(), quarantined_documents(docs).count()) == ((1, 0) if kept else (0, 1))


def test_quoted_csv_fields_may_hold_line_breaks(spark, tmp_path):
    names = [export_field_name(n) for n, _ in RAW_COLUMNS]
    row = {"Order Item Id": "5", "Order City": '"Two\nlines, ""quoted"""', "Category Name": "Shoes"}
    (tmp_path / "export.csv").write_text(",".join(names) + "\n" + ",".join(row.get(n, "") for n in names) + "\n")
    assert [(r.order_item_id, r.order_city, r.category) for r in read_order_csv(spark, str(tmp_path)).collect()] == [(5, 'Two\nlines, "quoted"', "Shoes")]


def test_requests_a_microsecond_apart_are_two_views(spark):
    at = dt.datetime(2018, 1, 1, 12, 0, 0, 1)
    log = lambda i, ts: (i, ts, "10.0.0.1", "GET", "/p", 200, 1, "a", 1, "Shoes", "sport")
    logs = spark.createDataFrame([log(1, at), log(2, at), log(3, at + dt.timedelta(microseconds=800))], ACCESS_LOG_SCHEMA)
    assert [tuple(r) for r in views_per_category(logs).collect()] == [("Shoes", 2)]
