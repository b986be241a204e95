"""Streaming jobs: files arrive in two waves with a restart in between, and the
final result equals the batch report over the same rows."""

import datetime as dt
import pathlib

import pytest
from pyspark.sql import functions as F

from orderlens.functions.dates import hour_start
from orderlens.operators import demand, kpis, shipping
from orderlens.operators.current import current_order_items
from orderlens.plans.tables import live_versions, read_stream_table, read_table, write_table
from orderlens.sources.documents import parse_order_documents, quarantined_documents
from orderlens.sources.records import normalize_order_records
from orderlens.streaming import jobs as sjobs
from orderlens.streaming import sources
from tests import fixture


def _same(a, b):
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def _two_waves(spark, df, src, start, reader, root, checkpoint):
    """Deliver ``df`` in two waves with a restart between; the second wave repeats
    three rows of the first.  Returns everything delivered."""
    rows = df.collect()
    first, second = rows[: len(rows) // 2], rows[len(rows) // 2:] + rows[:3]
    for wave in (first, second):
        spark.createDataFrame(wave, df.schema).repartition(3).write.mode("append").parquet(src)
        started = start(reader(spark, src, max_files_per_trigger=1), root, checkpoint)
        for query in started if isinstance(started, list) else [started]:
            query.awaitTermination()
    return spark.createDataFrame(first + second, df.schema)


@pytest.fixture()
def raw(spark):
    rows = fixture.raw_rows()
    # Older versions of items 1 and 2 arriving late; they must never replace the newer ones.
    stale = [(r[0],) + r[1:4] + (r[4].replace(year=2017),) + r[5:12] + ("PENDING",) + r[13:] for r in rows[:2]]
    return spark.createDataFrame(rows + stale, fixture.RAW_SCHEMA)


def test_stream_aggregates_match_batch(spark, scratch, raw):
    codes = fixture.country_codes(spark)
    delivered = raw.unionByName(spark.createDataFrame(raw.collect()[:3], raw.schema))
    ol = normalize_order_records(delivered)
    cases = [
        (sjobs.start_orders_by_year_month, "order_count_by_date", demand.orders_by_year_month(ol)),
        (lambda s, r, c: sjobs.start_late_percentage_by_country(s, codes, r, c), "late_ship_customer_country_perc",
         shipping.late_percentage_by_country(ol, codes)),
        (sjobs.start_perfect_order_index, "perfect_order_index", kpis.perfect_order_index(ol)),
        (sjobs.start_kpis_by_year_month, "kpis_by_year_month", kpis.kpis_by_year_month(ol)),
    ]
    for i, (start, table, want) in enumerate(cases):
        root, src = f"{scratch}/{i}/out", f"{scratch}/{i}/in"
        _two_waves(spark, raw, src, start, sources.order_records_stream, root, f"{scratch}/{i}/cp")
        _same(read_table(spark, root, table), want)


def test_stream_current_items_and_dedupe(spark, scratch, raw):
    root = f"{scratch}/out"
    _two_waves(spark, raw, f"{scratch}/in", sjobs.start_current_order_items, sources.order_records_stream,
               root, f"{scratch}/cp1")
    _same(sjobs.read_current_order_items(spark, root), current_order_items(normalize_order_records(raw)))
    live = live_versions(spark, root, "current_order_items")
    assert live[0].mode == "overwrite"  # compacted at least once
    assert sum(r.n_rows for r in live[1:]) <= 0.5 * live[0].n_rows
    _two_waves(spark, raw, f"{scratch}/in2", sjobs.start_dedupe_order_records, sources.order_records_stream,
               root, f"{scratch}/cp2")
    _same(read_stream_table(spark, root, "order_records_deduped"), raw.distinct())


def test_current_items_stream_writes_once_for_each_batch(spark, scratch, raw):
    root, checkpoint = f"{scratch}/out", f"{scratch}/cp"
    versions, windows = [], []
    rows = raw.collect()
    # Made-up odd rows: an item that comes twice, and one with an empty and a missing text.
    odd = [rows[0], rows[0], (99, *rows[1][1:6], "", None, *rows[1][8:])]
    deliveries = [rows[:6], rows[6:] + odd, rows[:2], rows[2:4]]
    for i, delivery in enumerate(deliveries):
        spark.createDataFrame(delivery, raw.schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        if i == 2:  # as after a stop before the batch was noted as done: it comes again
            for name in ("1", ".1.crc"):
                pathlib.Path(checkpoint, "commits", name).unlink(missing_ok=True)
        sjobs.start_current_order_items(sources.order_records_stream(spark, f"{scratch}/in"), root, checkpoint).awaitTermination()
        got = sjobs.read_current_order_items(spark, root)
        arrived = spark.createDataFrame([r for d in deliveries[:i + 1] for r in d], raw.schema)
        _same(got, current_order_items(normalize_order_records(arrived)))
        versions.append([r.mode for r in live_versions(spark, root, "current_order_items")])
        windows.append("Window" in got._jdf.queryExecution().optimizedPlan().toString())
    assert versions == [["append"], ["overwrite"], ["overwrite", "append"], ["overwrite", "append", "append"]]
    assert windows == [False, False, True, True]
    assert spark.read.json(f"{root}/current_order_items/_manifest").count() == len(deliveries)


def test_current_items_of_another_writer_are_reduced(spark, scratch, raw):
    lines = normalize_order_records(raw.union(raw))
    write_table(lines, scratch, "current_order_items")
    _same(sjobs.read_current_order_items(spark, scratch), current_order_items(lines))
    with pytest.raises(FileNotFoundError):
        sjobs.read_current_order_items(spark, f"{scratch}/none")


def test_stream_hour_windows(spark, scratch, raw):
    root = f"{scratch}/out"
    _two_waves(spark, raw, f"{scratch}/in", sjobs.start_order_lines_per_hour, sources.order_records_stream,
               root, f"{scratch}/cp")
    got = read_table(spark, root, "order_lines_per_hour")
    all_rows = raw.unionByName(spark.createDataFrame(raw.collect()[:3], raw.schema))
    ol = normalize_order_records(all_rows).where(F.col("order_ts").isNotNull())
    want = ol.groupBy(hour_start("order_ts").alias("window_start")).agg(F.count(F.lit(1)).alias("n"))
    assert got.agg(F.sum("n_count")).first()[0] == ol.count()
    assert {r.window_start: r.n_count for r in got.collect()} == {r.window_start: r.n for r in want.collect()}
    assert got.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 1 HOUR")).count() == 0


def test_stream_watermarked_windows_drop_only_late_rows(spark, scratch, raw):
    root = f"{scratch}/out"
    _two_waves(spark, raw, f"{scratch}/in", sjobs.start_order_lines_per_hour_watermarked,
               sources.order_records_stream, root, f"{scratch}/cp")
    got = read_stream_table(spark, root, "order_lines_per_hour_closed")
    assert got.columns == ["window_start", "window_end", "n_count"]
    assert got.select("window_start").distinct().count() == got.count()
    delivered = raw.unionByName(spark.createDataFrame(raw.collect()[:3], raw.schema))
    ol = normalize_order_records(delivered).where(F.col("order_ts").isNotNull())
    full = {r.w: r.n for r in ol.groupBy(hour_start("order_ts").alias("w"))
            .agg(F.count(F.lit(1)).alias("n")).collect()}
    # A closed window never counts more than all its rows; only rows arriving too late are missing.
    for r in got.collect():
        assert r.window_start in full and 0 < r.n_count <= full[r.window_start]
        assert r.window_end == r.window_start + dt.timedelta(hours=1)


def test_stream_document_ingest(spark, scratch):
    from tests.test_documents_and_current import _docs
    docs = _docs(spark)
    root = f"{scratch}/out"
    _two_waves(spark, docs, f"{scratch}/in", sjobs.start_ingest_order_documents, sources.order_documents_stream,
               root, f"{scratch}/cp")
    parsed = read_stream_table(spark, root, "order_documents_parsed")
    bad = read_stream_table(spark, root, "order_documents_quarantine")
    # The second wave delivers three documents again; each delivered row is written.
    delivered = docs.unionByName(spark.createDataFrame(docs.collect()[:3], docs.schema))
    _same(parsed, parse_order_documents(delivered))
    _same(bad, quarantined_documents(delivered))
