"""CSV and JSON Lines deliveries of the export: exact round trips, quarantine and
errors that name missing columns."""

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.plans import reports, tables
from orderlens.schema import RAW_COLUMNS
from orderlens.sources.records import (
    export_field_name,
    lines_of_files,
    normalize_order_records,
    read_order_csv,
    read_order_json_lines,
)
from tests import fixture

# Made-up awkward rows: padded and mixed-case text, separators and quotes inside
# fields, non-ASCII names and an empty string.
ODD = [
    (11, " Avalon", "Ast,on", 'No"rth', "consumer", "Books", " CLOSED", 2, 2, 1.5, -0.5, 3.0, 0.3,
     "1/1/2018 0:05", "1/2/2018 0:05"),
    (12, "Élesh", "Cöve ", "", "Home Office", "Tools", "Complete", 3, 1, 2.0, 1.0, 2.0, -0.05,
     "2/30/2017 9:15", "2017-13-01 00:00:00"),
]


def _export(spark):
    raw = fixture.order_records(spark, fixture.ROWS + ODD)
    return raw, raw.select(*[F.col(n).alias(export_field_name(n)) for n, _ in RAW_COLUMNS])


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_csv_round_trip(spark, scratch):
    raw, export = _export(spark)
    (export.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("escape", '"').csv(f"{scratch}/csv"))
    got = read_order_csv(spark, f"{scratch}/csv")
    want = normalize_order_records(raw)
    # An empty text field and a missing one are the same in CSV.
    want = want.withColumn("store_city", F.when(F.col("store_city") != "", F.col("store_city")))
    got = got.withColumn("store_city", F.when(F.col("store_city") != "", F.col("store_city")))
    assert _rows(got) == _rows(want)


def test_csv_missing_header_column_is_named(spark, scratch):
    _, export = _export(spark)
    export.drop("Order Status").write.option("header", True).csv(f"{scratch}/csv")
    with pytest.raises(ValueError, match="Order Status"):
        read_order_csv(spark, f"{scratch}/csv")


def test_csv_file_with_another_header_is_named(spark, scratch):
    _, export = _export(spark)
    turned = export.select(*reversed(export.columns))
    for part, frame in (("a", export), ("b", turned)):
        frame.coalesce(1).write.option("header", True).option("escape", '"').csv(f"{scratch}/csv/{part}")
    with pytest.raises(Exception, match=r"(?s)header.*csv/[ab]/part"):
        read_order_csv(spark, f"{scratch}/csv/*").collect()


def test_reports_from_orc_and_catalog_equal_those_from_parquet(spark, scratch):
    raw, codes = fixture.order_records(spark, fixture.ROWS + ODD), fixture.country_codes(spark)
    raw.write.orc(f"{scratch}/orders")
    codes.write.option("path", f"{scratch}/codes").saveAsTable("codes_of_formats_test")
    orders, lookup = jobs.Source(f"{scratch}/orders", "orc"), jobs.Source("codes_of_formats_test", "catalog")
    jobs.run_all_reports_from(spark, orders, lookup, f"{scratch}/orc", fmt="orc", options={"compression": "zlib"})
    written = jobs.run_all_reports_from(spark, orders, lookup, f"{scratch}/csv", fmt="csv", options={"header": "true"})
    reports.run_all_reports(normalize_order_records(raw), codes, f"{scratch}/parquet")
    counts = {r.report: r.n_rows for r in written.collect()}
    for table in reports.RESULT_TABLES:
        want = _rows(tables.read_table(spark, f"{scratch}/parquet", table))
        assert _rows(tables.read_table(spark, f"{scratch}/orc", table)) == want
        assert counts[table] == len(want)


def test_json_lines_round_trip_and_quarantine(spark, scratch):
    raw, export = _export(spark)
    export.write.json(f"{scratch}/json/records")
    # Made-up broken lines a faulty feed might send.
    bad = ["[1, 2]", "null", '{"Order Item Id": 3, "Ord', "7"]
    spark.createDataFrame([(b,) for b in bad], "value string").write.text(f"{scratch}/json/broken")
    good, quarantine = read_order_json_lines(spark, f"{scratch}/json/*")
    assert _rows(good) == _rows(normalize_order_records(raw))
    assert sorted(r.line for r in quarantine.collect()) == sorted(bad)


def test_json_ingest_reads_again_only_files_with_broken_lines(spark, scratch):
    raw, export = _export(spark)
    # Made-up deliveries: one sound, one with broken lines only, one with both and a blank line; a space in the path.
    sound = export.select(F.to_json(F.struct("*")).alias("value"))
    files = {"sound": sound, "broken": ["null", "[1, 2]"], "both": ["", '{"Order Item Id": 3, "Ord', "{}"]}
    for name, lines in files.items():
        frame = lines if name == "sound" else spark.createDataFrame([(x,) for x in lines], "value string")
        frame.coalesce(1).write.text(f"{scratch}/day 1/{name}")
    broken = Observation()
    good, quarantine = read_order_json_lines(spark, f"{scratch}/day 1/*", broken)
    assert good.count() == raw.count() + 1
    assert sorted(f.split("/")[-2] for f in broken.get["files"]) == ["both", "broken"]
    for name in ("both", "broken"):
        part = lines_of_files(quarantine, [f for f in broken.get["files"] if f"/{name}/" in f])
        assert sorted(r.line for r in part.collect()) == sorted(x for x in files[name] if x != "{}")
        assert part._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numFiles").value() == 1

    got = jobs.ingest_order_json_lines(spark, f"{scratch}/day 1/*", f"{scratch}/out")
    assert _rows(got) == _rows(good)
    stored = tables.read_table(spark, f"{scratch}/out", "order_json_quarantine")
    assert _rows(stored) == _rows(quarantine) and stored.count() == 4


def test_json_ingest_without_broken_lines_stores_an_empty_quarantine(spark, scratch):
    raw, export = _export(spark)
    export.write.json(f"{scratch}/json")
    assert _rows(jobs.ingest_order_json_lines(spark, f"{scratch}/json", f"{scratch}/out")) == _rows(normalize_order_records(raw))
    stored = tables.read_table(spark, f"{scratch}/out", "order_json_quarantine")
    assert stored.columns == ["line"] and stored.isEmpty()


def test_missing_source_column_is_named(spark):
    raw = fixture.order_records(spark).drop("shipping_date")
    with pytest.raises(ValueError, match="shipping_date"):
        normalize_order_records(raw)
