"""Result tables: append, overwrite, idempotent tagged writes, partial writes, resume."""

import pytest

from orderlens import jobs
from orderlens.plans import reports, sql, tables
from orderlens.sources.records import normalize_order_records
from tests import fixture


def test_append_keeps_rows_and_overwrite_replaces(spark, scratch):
    df = spark.range(5).withColumnRenamed("id", "x")
    assert not tables.is_committed(spark, scratch, "t")
    with pytest.raises(FileNotFoundError):
        tables.read_table(spark, scratch, "t")
    assert tables.write_table(df, scratch, "t", "append") == 5
    tables.write_table(df, scratch, "t", "append")
    assert tables.read_table(spark, scratch, "t").count() == 10
    tables.write_table(df.limit(2), scratch, "t", "overwrite")
    assert tables.read_table(spark, scratch, "t").count() == 2
    tables.write_table(df, scratch, "t", "append")
    assert tables.read_table(spark, scratch, "t").count() == 7
    assert tables.committed_rows(spark, scratch, "t") == 7


def test_tagged_write_is_written_once(spark, scratch):
    df = spark.range(3)
    tables.write_table(df, scratch, "t", "append", tag="batch-0")
    tables.write_table(df, scratch, "t", "append", tag="batch-0")
    tables.write_table(df, scratch, "t", "append", tag="batch-1")
    assert tables.read_table(spark, scratch, "t").count() == 6


def test_uncommitted_data_is_invisible(spark, scratch):
    tables.write_table(spark.range(3), scratch, "t", "overwrite")
    spark.range(100).write.parquet(f"{scratch}/t/v-stopped-before-commit")
    assert tables.read_table(spark, scratch, "t").count() == 3


def test_sink_jobs(spark, sf001, scratch):
    once = jobs.orders_by_store_city(spark, sf001)
    appended = jobs.sink_append_report(spark, sf001, out_root=f"{scratch}/append")
    overwritten = jobs.sink_overwrite_report(spark, sf001, out_root=f"{scratch}/overwrite")
    assert appended.count() == 2 * once.count()
    assert appended.exceptAll(once.unionAll(once)).count() == 0
    assert overwritten.exceptAll(once).count() == 0 and overwritten.count() == once.count()


def test_run_all_reports_writes_every_table(spark, scratch):
    ol = normalize_order_records(fixture.order_records(spark))
    codes = fixture.country_codes(spark)
    out = {r.report: r.n_rows for r in reports.run_all_reports(ol, codes, scratch, "overwrite").collect()}
    assert list(out) == reports.RESULT_TABLES
    for name, fn in [(t, f) for _, t, f in reports.REPORTS]:
        stored = tables.read_table(spark, scratch, name)
        want = fn(ol, codes)
        assert stored.columns == want.columns
        assert stored.count() == out[name] == want.count()
        assert stored.exceptAll(want).count() == 0
    staged = {r.report: r.n_rows for r in reports.run_all_reports(ol, codes, scratch, "append", stage=True).collect()}
    assert staged == out
    assert tables.read_table(spark, scratch, "late_ship_customer_country").count() == 2 * out[
        "late_ship_customer_country"]


def test_run_stops_at_first_failure(spark, scratch):
    ol = normalize_order_records(fixture.order_records(spark))
    broken = fixture.country_codes(spark).withColumnRenamed("country", "name")
    with pytest.raises(Exception):
        reports.run_all_reports(ol, broken, scratch, "overwrite")
    assert not tables.is_committed(spark, scratch, reports.RESULT_TABLES[0])


def test_resume_rewrites_only_missing_tables(spark, scratch):
    ol = normalize_order_records(fixture.order_records(spark))
    codes = fixture.country_codes(spark)
    done = reports.REPORTS[:3]
    for _, table, fn in done:
        tables.write_table(fn(ol, codes), scratch, table, "overwrite")
    _, half, fn = reports.REPORTS[3]
    fn(ol, codes).write.parquet(f"{scratch}/{half}/v-stopped-before-commit")
    out = {r.report: r for r in reports.resume_all_reports(ol, codes, scratch).collect()}
    assert [out[t].rewritten for t in reports.RESULT_TABLES] == [False] * 3 + [True] * 14
    for _, table, fn in reports.REPORTS:
        stored = tables.read_table(spark, scratch, table)
        assert stored.count() == out[table].n_rows == fn(ol, codes).count()
    again = reports.resume_all_reports(ol, codes, scratch).collect()
    assert not any(r.rewritten for r in again)


def test_sql_over_results(spark, scratch):
    ol = normalize_order_records(fixture.order_records(spark))
    reports.run_all_reports(ol, fixture.country_codes(spark), scratch, "overwrite")
    got = sql.sql_over_results(spark, scratch, "SELECT sum(n_count) AS n FROM most_given_order_store_city")
    assert got.first().n == 10
    overview = [tuple(r) for r in sql.sql_over_results(spark, scratch, sql.CODES_OVERVIEW_SQL).collect()]
    assert [r[:2] for r in overview] == [("AVA", 1), ("COR", 1)]


def test_reports_on_current_items_equal_plain_run_without_versions(spark, scratch):
    ol = normalize_order_records(fixture.order_records(spark))
    codes = fixture.country_codes(spark)
    plain = {r.report: r.n_rows for r in
             reports.run_all_reports(ol, codes, f"{scratch}/plain", "overwrite").collect()}
    current = {r.report: r.n_rows for r in
               reports.run_all_reports_on_current_items(ol, codes, f"{scratch}/current", "overwrite").collect()}
    assert plain == current
    assert tables.is_committed(spark, f"{scratch}/current", "current_order_items")
    for table in reports.RESULT_TABLES:
        a = tables.read_table(spark, f"{scratch}/plain", table)
        b = tables.read_table(spark, f"{scratch}/current", table)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json", "csv"])
def test_formats_and_writer_options(spark, scratch, fmt):
    df = spark.range(4).selectExpr("cast(id as string) AS city", "id AS n_count")
    options = {"header": "true"} if fmt == "csv" else {"compression": "gzip"} if fmt == "json" else {}
    tables.write_table(df, scratch, "t", "append", fmt=fmt, options=options)
    tables.write_table(df, scratch, "t", "append", fmt=fmt, options=options)
    back = tables.read_table(spark, scratch, "t")
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in df.schema]
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.union(df).collect()))


def test_job_runs_share_a_given_root(spark, sf001, scratch):
    first = {r.report: r.n_rows for r in jobs.run_all_reports(spark, sf001, out_root=scratch).collect()}
    jobs.run_all_reports(spark, sf001, out_root=scratch, mode="append")
    assert tables.read_table(spark, scratch, "order_count_by_date").count() == 2 * first["order_count_by_date"]
    jobs.run_all_reports(spark, sf001, out_root=scratch, mode="overwrite")
    assert tables.read_table(spark, scratch, "order_count_by_date").count() == first["order_count_by_date"]


def test_rows_go_to_the_tables_they_name(spark, scratch):
    made = spark.createDataFrame([("a", 1, None, "x"), ("b", 2, 2.5, None), ("a", 3, None, "y")], "table string, id int, size double, name string")
    columns = {"a": ["name", "id"], "b": ["id", "size"], "none": ["id"]}
    tables.write_tables(made, scratch, columns, "overwrite")
    tables.write_tables(made.where("id = 3"), scratch, columns)
    read = lambda name: sorted(tuple(r) for r in tables.read_table(spark, scratch, name).collect())
    assert (read("a"), read("b"), read("none")) == ([("x", 1), ("y", 3), ("y", 3)], [(2, 2.5)], [])
    assert tables.committed_rows(spark, scratch, "a") == 3
