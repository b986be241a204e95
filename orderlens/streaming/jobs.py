"""Streaming jobs.  Each ``start_*`` function takes a streaming DataFrame, a
result root and a checkpoint folder, starts the query (or queries) and returns
it.  Results of append-only streams are read with
``orderlens.plans.tables.read_stream_table``, running results with
``read_table``, and the current items with :func:`read_current_order_items`.

Restarting a job with the same checkpoint folder resumes after the last
committed micro-batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.dates import hour_start, year_month
from orderlens.functions.numeric import percentage, to_cents
from orderlens.functions.predicates import shipped_early
from orderlens.operators.current import latest_versions
from orderlens.operators.kpis import finish_kpis, kpi_partials, perfect_order_index_of
from orderlens.operators.metrics import rollup_to_codes
from orderlens.plans.tables import live_versions, read_table, table_path, write_table
from orderlens.schema import ORDER_LINE_NAMES
from orderlens.sources.documents import parse_order_documents, quarantined_documents
from orderlens.sources.records import normalize_order_records, with_order_lines


def _start(df: DataFrame, name: str, checkpoint: str, handler, output_mode: str = "append",
           trigger: dict | None = None) -> StreamingQuery:
    writer = (df.writeStream.queryName(name).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(handler))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _start_file_sink(df: DataFrame, name: str, path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Append the stream to Parquet files under ``path`` through Spark's file sink.

    The sink's own log (``_spark_metadata``, compacted by Spark) records each
    committed micro-batch, so rows are written exactly once across restarts and
    readers of ``path`` see only committed files.
    """
    writer = (df.writeStream.queryName(name).outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", path))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# ---------------------------------------------------------------- ingest

def start_ingest_order_documents(docs: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
                                 table: str = "order_documents_parsed",
                                 quarantine: str = "order_documents_quarantine") -> list[StreamingQuery]:
    """Parse arriving documents into ``table``; bodies that are not JSON objects go to ``quarantine``.

    Two queries over the same source, each with its own file sink and
    progress, so each output is exactly-once on its own.
    """
    return [
        _start_file_sink(parse_order_documents(docs), "ingest_order_documents", table_path(root, table),
                         f"{checkpoint}/parsed", trigger),
        _start_file_sink(quarantined_documents(docs), "quarantine_order_documents",
                         table_path(root, quarantine), f"{checkpoint}/quarantine", trigger),
    ]


def start_ingest_access_logs(logs: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
                             table: str = "access_logs") -> StreamingQuery:
    """Load arriving access-log rows, as they are, into ``table`` exactly once."""
    return _start_file_sink(logs, "ingest_access_logs", table_path(root, table), checkpoint, trigger)


# ---------------------------------------------------------------- current items and dedupe

def start_current_order_items(records: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
                              table: str = "current_order_items", compact_ratio: float = 0.5) -> StreamingQuery:
    """Keep a current order-item table from the arriving export.

    Each micro-batch reduces its rows to the newest version per item and
    appends them (tagged with the query and batch id, so a replayed batch is not added
    twice); the table's readers (:func:`read_current_order_items`) keep the
    greatest ``updated_at`` per item, so a late, older version never replaces
    a newer one and repeats change nothing.  Once the rows appended since the
    last compaction exceed ``compact_ratio`` times the compacted table, the next
    batch is not appended but merged with the table, which is rewritten with one row per item;
    the rewrites therefore cost a bounded multiple of the data however long the stream runs.
    """
    lines = normalize_order_records(records)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A new checkpoint starts a new query, whose batches are numbered from zero again.
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        live = live_versions(spark, root, table)
        compacted = live[0].n_rows if live and live[0].mode == "overwrite" else 0
        appended = sum(r.n_rows for r in live if r.mode == "append")
        mode = "append"
        if appended > compact_ratio * compacted:
            batch, mode = batch.unionByName(read_table(spark, root, table, live).select(*ORDER_LINE_NAMES)), "overwrite"
        write_table(latest_versions(batch), root, table, mode, tag=f"{query}-batch-{batch_id}")
    return _start(lines, "current_order_items", checkpoint, handle, trigger=trigger)


def read_current_order_items(spark: SparkSession, root: str, table: str = "current_order_items") -> DataFrame:
    """The newest version of each item.

    The stream never writes an item twice in one write (its writes have a tag), so a table
    that it has just rewritten is read as it is.
    """
    live = live_versions(spark, root, table)
    items = read_table(spark, root, table, live).select(*ORDER_LINE_NAMES)
    return items if len(live) == 1 and live[0].tag else latest_versions(items)


def start_dedupe_order_records(records: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
                               table: str = "order_records_deduped") -> StreamingQuery:
    """Write each arriving export row unless an equal row was written before, however long ago.

    Rows equal in ``(order_item_id, updated_at)`` are copies, so the state
    store keeps only that pair per written row.
    """
    deduped = records.dropDuplicates(["order_item_id", "updated_at"])
    return _start_file_sink(deduped, "dedupe_order_records", table_path(root, table), checkpoint, trigger)


# ---------------------------------------------------------------- running aggregates

def _replace(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    """Replace a small running result as a whole; a replayed batch rewrites the same rows."""
    write_table(df, root, table, "overwrite")


def start_orders_by_year_month(records: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
                               table: str = "order_count_by_date") -> StreamingQuery:
    """Running line counts per ``yyyy-MM`` of the order date; late rows update old months."""
    counts = (normalize_order_records(records)
              .groupBy(year_month("order_ts").alias("month_year"))
              .agg(F.count(F.lit(1)).alias("n_count")))
    return _start(counts, "orders_by_year_month", checkpoint,
                  lambda b, i: _replace(b, root, table, i), output_mode="complete", trigger=trigger)


def start_late_percentage_by_country(records: DataFrame, codes: DataFrame, root: str, checkpoint: str,
                                     trigger: dict | None = None,
                                     table: str = "late_ship_customer_country_perc") -> StreamingQuery:
    """Running early-shipment percentage per country code.

    The state holds two counts per order country; each batch pairs them with
    the fixed lookup and replaces the result table.
    """
    per_country = normalize_order_records(records).groupBy("order_country").agg(
        F.count(F.when(shipped_early(), F.lit(1))).alias("late"), F.count(F.lit(1)).alias("total"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        per_code = rollup_to_codes(batch, codes, ["late", "total"]).where(F.col("late") > 0)
        _replace(per_code.select("ioc", to_cents(percentage(F.col("late"), F.col("total"))).alias("late_percentage")),
                 root, table, batch_id)
    return _start(per_country, "late_percentage_by_country", checkpoint, handle, output_mode="complete",
                  trigger=trigger)


def start_perfect_order_index(records: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
                              table: str = "perfect_order_index") -> StreamingQuery:
    """Running good and bad counts and the perfect order index from them."""
    partial = kpi_partials(normalize_order_records(records)).select("good", "bad")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _replace(batch.select(perfect_order_index_of()), root, table, batch_id)
    return _start(partial, "perfect_order_index", checkpoint, handle, output_mode="complete", trigger=trigger)


def start_kpis_by_year_month(records: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
                             table: str = "kpis_by_year_month") -> StreamingQuery:
    """Running sums per order month from which the three indicators are finished each batch."""
    partial = kpi_partials(normalize_order_records(records), year_month("order_ts").alias("month_year"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _replace(finish_kpis(batch, "month_year"), root, table, batch_id)
    return _start(partial, "kpis_by_year_month", checkpoint, handle, output_mode="complete", trigger=trigger)


def start_order_lines_per_hour(records: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
                               table: str = "order_lines_per_hour") -> StreamingQuery:
    """Running line counts per one-hour window of the order time; late rows update old windows."""
    lines = normalize_order_records(records).where(F.col("order_ts").isNotNull())
    counts = lines.groupBy(hour_start("order_ts").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_count"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("window_start", F.timestamp_add("HOUR", F.lit(1), "window_start").alias("window_end"),
                           "n_count")
        _replace(out, root, table, batch_id)
    return _start(counts, "order_lines_per_hour", checkpoint, handle, output_mode="complete", trigger=trigger)


_EPOCH = "1970-01-01 00:00:00"


def _as_event_time(ts: F.Column) -> F.Column:
    """A wall-clock ``timestamp_ntz`` as the instant of the same UTC wall clock (for watermarks)."""
    secs = (F.datediff(F.to_date(ts), F.lit(dt.date(1970, 1, 1))).cast("long") * 86400
            + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts))
    return F.timestamp_seconds(secs)


def _as_wall_clock(instant: F.Column) -> F.Column:
    return F.timestamp_add("SECOND", F.unix_seconds(instant), F.lit(_EPOCH).cast("timestamp_ntz"))


def start_order_lines_per_hour_watermarked(records: DataFrame, root: str, checkpoint: str,
                                           lateness: str = "6 hours", trigger: dict | None = None,
                                           table: str = "order_lines_per_hour_closed") -> StreamingQuery:
    """Hourly line counts emitted once a window closes; rows later than ``lateness``
    behind the latest order time seen are dropped.  State stays bounded by the
    lateness, unlike the version that keeps every window open."""
    lines = normalize_order_records(records).where(F.col("order_ts").isNotNull())
    counts = (lines.withColumn("event_time", _as_event_time(F.col("order_ts")))
              .withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "1 hour"))
              .agg(F.count(F.lit(1)).alias("n_count")))

    out = counts.select(_as_wall_clock(F.col("window.start")).alias("window_start"),
                        _as_wall_clock(F.col("window.end")).alias("window_end"), "n_count")
    return _start_file_sink(out, "order_lines_per_hour_watermarked", table_path(root, table), checkpoint, trigger)


# Reference SQL (DuckDB, view ``order_records``): line counts per hour of the order time.
ORDER_LINES_PER_HOUR_SQL = with_order_lines(
    "SELECT date_trunc('hour', order_ts) AS window_start, "
    "date_trunc('hour', order_ts) + INTERVAL 1 HOUR AS window_end, CAST(count(*) AS BIGINT) AS n_count "
    "FROM order_lines WHERE order_ts IS NOT NULL GROUP BY 1, 2")
