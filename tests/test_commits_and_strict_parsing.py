"""Writes that overlap, runs that stop, streams that start anew, and feeds with broken values."""

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.functions.dates import parse_order_time
from orderlens.functions.numeric import text_to_number
from orderlens.plans import reports, tables
from orderlens.sources.documents import split_order_documents
from orderlens.sources.records import read_order_csv
from orderlens.streaming.jobs import read_current_order_items, start_current_order_items


def test_append_that_commits_after_an_overwrite_is_kept(spark, scratch):
    path, n = tables.stage_version(spark.range(3), scratch, "t")
    tables.write_table(spark.range(10), scratch, "t", "overwrite")
    tables.commit_version(spark, scratch, "t", path, n)
    assert tables.read_table(spark, scratch, "t").count() == 13


def test_resume_rewrites_what_the_stopped_run_left_old(spark, sf001, scratch, monkeypatch):
    lines, codes = jobs.order_lines(spark, sf001).limit(500), jobs.country_codes(spark, sf001)
    few = reports.REPORTS[5:9]
    monkeypatch.setattr(reports, "REPORTS", few)
    reports.run_all_reports(lines, codes, scratch, "overwrite")
    run = tables.start_run(spark, scratch, "overwrite")
    reports._write_reports(lines, codes, scratch, "overwrite", few[:1], 1, run)
    resumed = reports.resume_all_reports(lines, codes, scratch).collect()
    assert [r.rewritten for r in resumed] == [False, True, True, True]
    assert not any(r.rewritten for r in reports.resume_all_reports(lines, codes, scratch).collect())


def test_each_report_job_appends_to_its_table(spark, sf001, scratch):
    for _ in range(2):
        rows = jobs.orders_by_store_city(spark, sf001, out_root=scratch).count()
    assert tables.read_table(spark, scratch, "most_given_order_store_city").count() == 2 * rows


def test_stream_with_a_new_checkpoint_keeps_its_rows(spark, sf001, scratch):
    raw = jobs.order_records(spark, sf001)
    for half in range(2):
        raw.where(F.pmod("order_item_id", F.lit(2)) == half).limit(300).write.parquet(f"{scratch}/in{half}")
        stream = spark.readStream.schema(raw.schema).parquet(f"{scratch}/in{half}")
        start_current_order_items(stream, scratch, f"{scratch}/checkpoint{half}").awaitTermination()
    items = spark.read.parquet(f"{scratch}/in0", f"{scratch}/in1").select("order_item_id").distinct().count()
    assert read_current_order_items(spark, scratch).count() == items


# Made-up bodies, most of them broken on purpose.
BODIES = {'{"Order Item Id": 1}': True, ' {"Order Item Id": "1"} ': True, "{}": True, '{"Order Item Id": 1} trailing': False,
          '{"Order Item Id": 1}{"Order Item Id": 2}': False, "{'Order Item Id': 5}": False, '{"Product Price": NaN}': False,
          "[1]": False, "null": False, "": False, '{"Order Item Id": 1': False, "7": False}


def test_only_whole_json_objects_are_accepted(spark):
    docs = spark.createDataFrame([(i, b) for i, b in enumerate([*BODIES, None])], "doc_id long, body string").select(
        "doc_id", F.lit("2018-01-01").cast("timestamp_ntz").alias("received_at"), F.lit("web").alias("source"), "body")
    good, bad = split_order_documents(docs)
    assert {r.doc_id for r in good.collect()} == {i for i, ok in enumerate(BODIES.values()) if ok}
    assert bad.count() == 1 + sum(not ok for ok in BODIES.values())


@pytest.mark.parametrize(("text", "value"), [("12.5", 12.5), (" -3e2 ", -300.0), (".5", 0.5), ("12.5d", None), ("NaN", None),
                                             ("Infinity", None), ("1f", None), ("", None)])
def test_number_texts(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(text_to_number(F.col("t"), "double")).first()[0] == value


@pytest.mark.parametrize(("text", "parses"), [("1/31/2018 22:56", True), ("2018-01-31 22:56:00", True), ("001/31/2018 22:56", False),
                                              ("1/031/2018 022:56", False), ("1/31/2018 22:5", False)])
def test_date_texts(spark, text, parses):
    parsed = spark.createDataFrame([(text,)], "t string").select(parse_order_time("t")).first()[0]
    assert (parsed is not None) == parses


def test_csv_fields_with_quotes_keep_their_columns(spark, sf001, scratch):
    from orderlens.schema import RAW_COLUMNS
    from orderlens.sources.records import export_field_name
    names = [export_field_name(n) for n, _ in RAW_COLUMNS]
    field = '10" pan, "steel", big'
    values = ['"' + field.replace('"', '""') + '"' if n == "Order City" else "" for n in names]
    spark.createDataFrame([(",".join(names),), (",".join(values),)], "line string").coalesce(1).write.text(f"{scratch}/csv")
    assert [r.order_city for r in read_order_csv(spark, f"{scratch}/csv").collect()] == [field]
