"""Runnable jobs: each reads the tables it needs from a folder of Parquet tables
(``order_records``, ``order_documents``, ``country_codes``, ``access_logs``) and
returns a lazy DataFrame of its result.

Jobs that write take ``out_root``, a folder every executor can reach, and
write their tables directly under it.  When it is omitted they write under the
session's checkpoint folder (``spark.checkpoint.dir``), in a fresh sub-folder
per call so that repeated calls never see each other's output.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import (
    approx,
    backlog,
    baskets,
    cleaning,
    current,
    customer_groups,
    demand,
    document_fields,
    drivers,
    forecast,
    history,
    kpis,
    lines,
    loyalty,
    quality,
    risk,
    sales,
    sessions,
    shipping,
    suppliers,
    traffic,
    transitions,
)
from orderlens.plans import reports, sql, tables
from orderlens.sources import documents, lookups, records


def _table(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.read_order_records(spark, _table(tables_dir, "order_records"))


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical order lines of the raw export (lazy; pruned per report)."""
    return records.normalize_order_records(order_records(spark, tables_dir))


def current_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines of each item's latest version; the dates of other versions are never parsed."""
    return records.normalize_order_records(current.latest_versions(order_records(spark, tables_dir)))


def country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.read_country_codes(spark, _table(tables_dir, "country_codes"))


def order_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(_table(tables_dir, "order_documents"))


def output_root(spark: SparkSession, job: str, out_root: str | None = None) -> str:
    """Where ``job`` writes its tables.

    ``out_root`` when given, used as it is, so repeated runs append to or
    overwrite the same tables.  Otherwise a fresh sub-folder of the session's
    checkpoint folder, so ad hoc calls never see each other's output; only a
    local-mode session without one gets a temporary folder, set as its
    checkpoint folder.  On a cluster the setting is required.
    """
    if out_root is not None:
        return out_root.rstrip("/")
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder or pass out_root")
        base = tempfile.mkdtemp(prefix="orderlens-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


# ---------------------------------------------------------------- ingest and scans

def ingest_order_records(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Type the raw export into canonical order lines and write them as a Parquet table."""
    root = output_root(spark, "ingest_order_records", out_root)
    tables.write_table(order_lines(spark, tables_dir), root, "order_lines", "overwrite")
    return tables.read_table(spark, root, "order_lines")


def ingest_order_documents(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Parse order documents into order lines; bodies that are not JSON objects go to quarantine."""
    root = output_root(spark, "ingest_order_documents", out_root)
    _write_documents(order_documents(spark, tables_dir), root)
    return tables.read_table(spark, root, "order_documents_parsed")


def _write_documents(docs: DataFrame, root: str) -> None:
    """Parse documents once into the tables ``order_documents_parsed`` and ``order_documents_quarantine``."""
    good, bad = "order_documents_parsed", "order_documents_quarantine"
    tables.write_tables(documents.labelled_documents(docs, good, bad), root,
                        {good: documents.DOCUMENT_LINE_NAMES, bad: ["doc_id", "received_at", "source", "body"]}, "overwrite")


def quarantine_order_documents(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the documents whose body is not a JSON object, unchanged, to their own table."""
    root = output_root(spark, "quarantine_order_documents", out_root)
    tables.write_table(documents.quarantined_documents(order_documents(spark, tables_dir)),
                       root, "order_documents_quarantine", "overwrite")
    return tables.read_table(spark, root, "order_documents_quarantine")


def scan_country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_codes(spark, tables_dir)


def scan_access_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.read_access_logs(spark, _table(tables_dir, "access_logs"))


def current_order_items(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Latest version of each order item, written as a table keyed by order_item_id."""
    root = output_root(spark, "current_order_items", out_root)
    tables.write_table(current_lines(spark, tables_dir), root, "current_order_items", "overwrite")
    return tables.read_table(spark, root, "current_order_items")


def merge_documents_into_current_items(spark: SparkSession, tables_dir: str,
                                       out_root: str | None = None) -> DataFrame:
    """Build the current items table, then merge the order documents into it as a new version."""
    root = output_root(spark, "merge_documents", out_root)
    _write_documents(order_documents(spark, tables_dir), root)
    tables.write_table(current_lines(spark, tables_dir), root, "current_order_items", "overwrite")
    stored, parsed = [tables.read_table(spark, root, name) for name in ("current_order_items", "order_documents_parsed")]
    tables.write_table(current.merge_parsed_documents(stored, parsed), root, "current_order_items", "overwrite")
    return tables.read_table(spark, root, "current_order_items")


def dedupe_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current.dedupe_rows(order_records(spark, tables_dir))


def document_quality_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.document_quality_by_source(order_documents(spark, tables_dir))


def order_record_quality_report(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    root = output_root(spark, "order_record_quality_report", out_root)
    tables.write_table(quality.order_record_quality_report(order_records(spark, tables_dir),
                                                           country_codes(spark, tables_dir)),
                       root, "order_record_quality", "overwrite")
    return tables.read_table(spark, root, "order_record_quality")


# ---------------------------------------------------------------- sinks and runs

def sink_append_report(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Append the store-city report to a fresh result table twice and read it back."""
    root = output_root(spark, "sink_append_report", out_root)
    result = demand.orders_by_store_city(order_lines(spark, tables_dir))
    for _ in range(2):
        tables.write_table(result, root, "most_given_order_store_city", "append")
    return tables.read_table(spark, root, "most_given_order_store_city")


def sink_overwrite_report(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Overwrite the store-city result table twice and read it back: one copy remains."""
    root = output_root(spark, "sink_overwrite_report", out_root)
    result = demand.orders_by_store_city(order_lines(spark, tables_dir))
    for _ in range(2):
        tables.write_table(result, root, "most_given_order_store_city", "overwrite")
    return tables.read_table(spark, root, "most_given_order_store_city")


def run_all_reports(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                    mode: str = "append") -> DataFrame:
    """Write all seventeen reports under a fresh root; returns (report, n_rows)."""
    root = output_root(spark, "run_all_reports", out_root)
    return reports.run_all_reports(order_lines(spark, tables_dir), country_codes(spark, tables_dir), root, mode)


@dataclass(frozen=True)
class Source:
    """An input by location, format and reader options, or by its name in the catalog (``fmt="catalog"``)."""

    location: str
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.fmt == "catalog":
            return spark.table(self.location)
        return spark.read.format(self.fmt).options(**self.options).load(self.location)


def run_all_reports_from(spark: SparkSession, orders: Source, codes: Source, root: str, mode: str = "append",
                         fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Write all seventeen reports on inputs of any format, as tables of the format ``fmt``."""
    return reports.run_all_reports(records.normalize_order_records(orders.read(spark)), codes.read(spark), root, mode,
                                   fmt=fmt, options=options)


def run_all_reports_on_current_items(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                                     mode: str = "append") -> DataFrame:
    root = output_root(spark, "run_all_reports_on_current_items", out_root)
    return reports.run_all_reports_on_current_items(order_lines(spark, tables_dir),
                                                    country_codes(spark, tables_dir), root, mode)


def sql_over_results(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                     query: str = sql.CODES_OVERVIEW_SQL) -> DataFrame:
    """Write the seventeen reports, then answer an ad hoc SQL question over them."""
    root = output_root(spark, "sql_over_results", out_root)
    reports.run_all_reports(order_lines(spark, tables_dir), country_codes(spark, tables_dir), root, "overwrite")
    return sql.sql_over_results(spark, root, query)


# ---------------------------------------------------------------- the seventeen reports

def report_rows(spark: SparkSession, tables_dir: str, report: str) -> DataFrame:
    """The rows of one of the seventeen reports, by its name in ``plans.reports.REPORTS`` (lazy, nothing is written)."""
    compute = next(f for name, _, f in reports.REPORTS if name == report)
    return compute(order_lines(spark, tables_dir), country_codes(spark, tables_dir))


def append_report(spark: SparkSession, tables_dir: str, report: str, out_root: str | None) -> DataFrame:
    """Append one report to its result table and return the rows of this run."""
    table = next(t for name, t, _ in reports.REPORTS if name == report)
    return tables.append_and_read(report_rows(spark, tables_dir, report), output_root(spark, report, out_root), table)


def late_shipments_by_country(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    return append_report(spark, tables_dir, "late_shipments_by_country", out_root)


def shipping_delay_by_country(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    return append_report(spark, tables_dir, "shipping_delay_by_country", out_root)


def late_shipments_by_city(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    return append_report(spark, tables_dir, "late_shipments_by_city", out_root)


def orders_by_country_category(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    return append_report(spark, tables_dir, "orders_by_country_category", out_root)


def avg_price_by_country_category(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    rows = append_report(spark, tables_dir, "avg_price_by_country_category", out_root)
    return rows.orderBy(F.asc_nulls_first("country"), F.asc_nulls_first("category"))


def avg_benefit_by_store_category(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    rows = append_report(spark, tables_dir, "avg_benefit_by_store_category", out_root)
    return rows.orderBy(F.asc_nulls_first("city"), F.asc_nulls_first("category"))


def orders_by_store_city(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    return append_report(spark, tables_dir, "orders_by_store_city", out_root)


def avg_benefit_by_category(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    return append_report(spark, tables_dir, "avg_benefit_by_category", out_root)


def orders_by_segment_hour(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    return append_report(spark, tables_dir, "orders_by_segment_hour", out_root)


def orders_by_hour_category(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    return append_report(spark, tables_dir, "orders_by_hour_category", out_root)


def orders_by_month_category(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    return append_report(spark, tables_dir, "orders_by_month_category", out_root)


def orders_by_year_month(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    return append_report(spark, tables_dir, "orders_by_year_month", out_root)


def avg_sales_by_discount_band(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    return append_report(spark, tables_dir, "avg_sales_by_discount_band", out_root)


def customer_order_cycle(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    return append_report(spark, tables_dir, "customer_order_cycle", out_root)


def supplier_response_time(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    return append_report(spark, tables_dir, "supplier_response_time", out_root)


def perfect_order_index(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    return append_report(spark, tables_dir, "perfect_order_index", out_root)


def late_percentage_by_country(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    return append_report(spark, tables_dir, "late_percentage_by_country", out_root)


# ---------------------------------------------------------------- variants and further reports

def truly_late_shipments_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shipping.late_shipments_by_country(order_lines(spark, tables_dir), country_codes(spark, tables_dir),
                                              direction="late")


def truly_late_shipments_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shipping.late_shipments_by_city(order_lines(spark, tables_dir), direction="late")


def truly_late_percentage_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shipping.late_percentage_by_country(order_lines(spark, tables_dir), country_codes(spark, tables_dir),
                                               direction="late")


def late_percentage_by_country_keep_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shipping.late_percentage_by_country(order_lines(spark, tables_dir), country_codes(spark, tables_dir),
                                               keep_zero=True)


def orders_by_segment_even_hour_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.orders_by_segment_hour(order_lines(spark, tables_dir), closed="left")


def orders_by_hour_category_even_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.orders_by_hour_category(order_lines(spark, tables_dir), closed="left")


def avg_sales_by_discount_band_split_other(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.avg_sales_by_discount_band(order_lines(spark, tables_dir), split_other=True)


def perfect_order_index_empty_as_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.perfect_order_index(order_lines(spark, tables_dir), empty_as_zero=True)


def orders_by_year_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.orders_by_year_month_change(order_lines(spark, tables_dir))


def top_store_cities_by_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.top_store_cities_by_orders(order_lines(spark, tables_dir))


def top_customers_by_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.top_customers_by_orders(order_lines(spark, tables_dir))


def shipping_scorecard_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shipping.shipping_scorecard_by_country(order_lines(spark, tables_dir), country_codes(spark, tables_dir))


def kpis_by_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpis_by_year_month(order_lines(spark, tables_dir))


def kpis_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpis_by_country(order_lines(spark, tables_dir))


def kpis_by_shipping_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpis_by_shipping_mode(order_lines(spark, tables_dir))


def category_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.category_scorecard(order_lines(spark, tables_dir))


def perfect_order_index_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.perfect_order_index(current_lines(spark, tables_dir))


def late_percentage_by_country_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shipping.late_percentage_by_country(current_lines(spark, tables_dir), country_codes(spark, tables_dir))


def shipping_scorecard_by_country_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shipping scorecard over each order item's latest version only."""
    return shipping.shipping_scorecard_by_country(current_lines(spark, tables_dir), country_codes(spark, tables_dir))


def delay_distribution_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shipping.delay_distribution_by_mode(order_lines(spark, tables_dir))


def approx_distinct_customers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_by_country(order_records(spark, tables_dir))


def approx_delay_quantiles_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_delay_quantiles_by_country(order_records(spark, tables_dir))


def category_views_and_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.category_views_and_orders(scan_access_logs(spark, tables_dir), order_lines(spark, tables_dir))


def web_shop_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.web_shop_sessions(scan_access_logs(spark, tables_dir))


def order_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transitions.order_status_transitions(order_records(spark, tables_dir))


def order_backlog_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backlog.order_backlog_by_day(order_records(spark, tables_dir))


def products_ordered_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.products_ordered_together(order_records(spark, tables_dir))


def document_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return document_fields.document_field_profile(order_documents(spark, tables_dir))


def customer_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_groups.customer_measures(current_lines(spark, tables_dir))


def customer_order_groups(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write what is known of each customer as table ``customer_measures``, then group the customers by it."""
    root = output_root(spark, "customer_order_groups", out_root)
    tables.write_table(customer_measures(spark, tables_dir), root, "customer_measures", "overwrite")
    return customer_groups.customer_order_groups(tables.read_table(spark, root, "customer_measures"))


def repeat_orders_after_delivery(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the customers' orders as table ``customer_orders``, then see which of them were followed by another."""
    root = output_root(spark, "repeat_orders_after_delivery", out_root)
    tables.write_table(loyalty.customer_orders(current_lines(spark, tables_dir)), root, "customer_orders", "overwrite")
    return loyalty.repeat_orders_after_delivery(tables.read_table(spark, root, "customer_orders"))


def late_shipment_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drivers.late_shipment_drivers(order_records(spark, tables_dir))


def category_demand_forecast(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Forecast each category's demand and write it as a table."""
    root = output_root(spark, "category_demand_forecast", out_root)
    tables.write_table(forecast.category_demand_forecast(order_lines(spark, tables_dir)), root,
                       "category_demand_forecast", "overwrite")
    return tables.read_table(spark, root, "category_demand_forecast")


def cleaned_order_items(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Clean the current order items and write them as a table."""
    root = output_root(spark, "cleaned_order_items", out_root)
    lines = order_lines(spark, tables_dir)
    tables.write_table(cleaning.clean_order_items(current_lines(spark, tables_dir), country_codes(spark, tables_dir), lines),
                       root, "cleaned_order_items", "overwrite")
    return tables.read_table(spark, root, "cleaned_order_items")


def order_item_history(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write all periods of all order items as a table; a further run replaces it."""
    root = output_root(spark, "order_item_history", out_root)
    tables.write_table(history.order_item_history(order_lines(spark, tables_dir)), root, "order_item_history", "overwrite")
    return tables.read_table(spark, root, "order_item_history")


def supplier_response_time_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suppliers.supplier_response_time_by_supplier(
        *[spark.read.parquet(_table(tables_dir, name)) for name in ("lineitem", "orders", "supplier")])


def late_shipment_risk_model(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Train on lines ordered before the cut-off, save the model, write and return the scores."""
    root = output_root(spark, "late_shipment_risk_model", out_root)
    raw = order_records(spark, tables_dir)
    risk.train_late_risk_model(raw).write().overwrite().save(f"{root}/model")
    model = PipelineModel.load(f"{root}/model")
    tables.write_table(risk.score_late_risk(model, raw), root, "late_risk_scores", "overwrite")
    return tables.read_table(spark, root, "late_risk_scores")


def ingest_order_csv_export(spark: SparkSession, export_path: str, out_root: str | None = None) -> DataFrame:
    """Type an export delivered as CSV under the source field names and write it as table ``order_lines``."""
    root = output_root(spark, "ingest_order_csv_export", out_root)
    tables.write_table(records.read_order_csv(spark, export_path), root, "order_lines", "overwrite")
    return tables.read_table(spark, root, "order_lines")


def ingest_order_json_lines(spark: SparkSession, export_path: str, out_root: str | None = None) -> DataFrame:
    """Type an export delivered as JSON Lines and write it as table ``order_lines``; other lines are quarantined."""
    broken = Observation()
    good, bad = records.read_order_json_lines(spark, export_path, broken)
    root = output_root(spark, "ingest_order_json_lines", out_root)
    tables.write_table(good, root, "order_lines", "overwrite")
    bad = records.lines_of_files(bad, broken.get.get("files", []))
    tables.write_table(bad, root, "order_json_quarantine", "overwrite")
    return tables.read_table(spark, root, "order_lines")


# ---------------------------------------------------------------- report steps, line by line

def parsed_order_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.parsed_order_times(order_records(spark, tables_dir))


def derived_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.derived_columns(order_lines(spark, tables_dir))


def early_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.early_lines(order_lines(spark, tables_dir))


def complete_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.complete_lines(order_lines(spark, tables_dir))


def not_canceled_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.not_canceled_lines(order_lines(spark, tables_dir))


def shipped_not_before_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.shipped_not_before_order(order_lines(spark, tables_dir))


def good_or_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.good_or_bad_lines(order_lines(spark, tables_dir))


def lines_with_country_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.lines_with_country_code(order_lines(spark, tables_dir), country_codes(spark, tables_dir))


def early_and_total_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.early_and_total_by_code(order_lines(spark, tables_dir), country_codes(spark, tables_dir))


def good_and_bad_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.good_and_bad_counts(order_lines(spark, tables_dir))
