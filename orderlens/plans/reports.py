"""The seventeen reports and the batch run that writes them.

Each report is a function of the canonical order lines and the country-code
lookup.  ``REPORTS`` lists them in run order with the result table each one
writes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlens.operators import demand, kpis, sales, shipping
from orderlens.operators.current import current_order_items
from orderlens.plans.shared import FROM_PARTIALS, PARTIALS
from orderlens.plans.tables import (
    commit_version,
    committed_rows,
    is_committed,
    last_run,
    read_table,
    stage_version,
    start_run,
    write_table,
)

Report = Callable[[DataFrame, DataFrame], DataFrame]

# (report, result table, function of (order_lines, country_codes)), in run order.
REPORTS: list[tuple[str, str, Report]] = [
    ("late_shipments_by_country", "late_ship_customer_country",
     lambda ol, codes: shipping.late_shipments_by_country(ol, codes)),
    ("late_shipments_by_city", "late_ship_customer_city",
     lambda ol, codes: shipping.late_shipments_by_city(ol)),
    ("orders_by_country_category", "prod_category_customer_country",
     lambda ol, codes: demand.orders_by_country_category(ol)),
    ("avg_price_by_country_category", "avg_price_customer_country",
     lambda ol, codes: sales.avg_price_by_country_category(ol)),
    ("avg_benefit_by_store_category", "benefit_store_city",
     lambda ol, codes: sales.avg_benefit_by_store_category(ol)),
    ("orders_by_store_city", "most_given_order_store_city",
     lambda ol, codes: demand.orders_by_store_city(ol)),
    ("avg_sales_by_discount_band", "sales_per_customer_change_by_discount",
     lambda ol, codes: sales.avg_sales_by_discount_band(ol)),
    ("avg_benefit_by_category", "benefit_category",
     lambda ol, codes: sales.avg_benefit_by_category(ol)),
    ("orders_by_segment_hour", "time_segment",
     lambda ol, codes: demand.orders_by_segment_hour(ol)),
    ("orders_by_hour_category", "time_category",
     lambda ol, codes: demand.orders_by_hour_category(ol)),
    ("orders_by_month_category", "month_category",
     lambda ol, codes: demand.orders_by_month_category(ol)),
    ("shipping_delay_by_country", "avg_shipment_customer_country",
     lambda ol, codes: shipping.shipping_delay_by_country(ol)),
    ("orders_by_year_month", "order_count_by_date",
     lambda ol, codes: demand.orders_by_year_month(ol)),
    ("customer_order_cycle", "customer_order_cycle",
     lambda ol, codes: kpis.customer_order_cycle(ol)),
    ("supplier_response_time", "supplier_response_time",
     lambda ol, codes: kpis.supplier_response_time(ol)),
    ("perfect_order_index", "perfect_order_index",
     lambda ol, codes: kpis.perfect_order_index(ol)),
    ("late_percentage_by_country", "late_ship_customer_country_perc",
     lambda ol, codes: shipping.late_percentage_by_country(ol, codes)),
]
RESULT_TABLES = [t for _, t, _ in REPORTS]

RUN_SCHEMA = T.StructType([T.StructField("report", T.StringType()), T.StructField("n_rows", T.LongType())])
RESUME_SCHEMA = T.StructType([T.StructField("report", T.StringType()), T.StructField("n_rows", T.LongType()),
                              T.StructField("rewritten", T.BooleanType())])


# Canonical columns the seventeen reports read.
REPORT_COLUMNS = ["order_country", "order_city", "store_city", "segment", "category", "status",
                  "shipping_mode", "days_scheduled", "days_real", "price", "benefit", "sales",
                  "discount_rate", "order_ts", "ship_ts"]
# Reports computed at the same time; each is a small aggregate, so several
# jobs share the executors well.
DEFAULT_PARALLEL = 8


def stage_report_input(order_lines: DataFrame, root: str, table: str = "_report_input") -> DataFrame:
    """Write the columns the reports read, dates already parsed, once; return the written table.

    Seventeen reports then scan this narrow table instead of re-reading and
    re-parsing the export, and a lost executor recomputes from it rather than
    from the export.
    """
    write_table(order_lines.select(*REPORT_COLUMNS), root, table, "overwrite")
    return read_table(order_lines.sparkSession, root, table)


def write_partials(order_lines: DataFrame, root: str, names: list[str], pool: ThreadPoolExecutor) -> dict[str, DataFrame]:
    """Reduce the order lines to the rows that reports share, each in one scan, and read them back."""
    folder = f"{root.rstrip('/')}/_partials-{uuid.uuid4().hex[:12]}"
    frames = {name: PARTIALS[name](order_lines) for name in names}
    for written in [pool.submit(frame.write.parquet, f"{folder}/{name}") for name, frame in frames.items()]:
        written.result()
    return {name: order_lines.sparkSession.read.schema(frame.schema).parquet(f"{folder}/{name}") for name, frame in frames.items()}


def _write_reports(order_lines: DataFrame, codes: DataFrame, root: str, mode: str,
                   chosen: list[tuple[str, str, Report]], parallel: int, run: str | None,
                   fmt: str = "parquet", options: dict | None = None) -> list[tuple[str, int]]:
    """Compute the chosen reports concurrently, from shared partial sums where they have any, then commit them in order.

    Data folders are written in parallel but become visible one by one in
    report order; at the first failure nothing more is committed, so the
    tables of earlier reports stay in place and no later one appears.
    """
    spark = order_lines.sparkSession
    written = []
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures, failure, frames = [], None, {}
        needed = {FROM_PARTIALS[name][0]: None for name, _, _ in chosen if name in FROM_PARTIALS}
        partials = write_partials(order_lines, root, list(needed), pool)
        for name, table, fn in chosen:
            try:
                if name in FROM_PARTIALS:
                    source, finish = FROM_PARTIALS[name]
                    frames[table] = finish(partials[source], codes)
                else:
                    frames[table] = fn(order_lines, codes)
                futures.append((table, pool.submit(stage_version, frames[table], root, table, fmt, options)))
            except Exception as exc:  # a report that cannot even be planned ends the run here
                failure = exc
                break
        try:
            for table, fut in futures:
                path, n_rows = fut.result()
                written.append((table, commit_version(spark, root, table, path, n_rows, mode, fmt, run, options,
                                                      frames[table].schema)))
        except BaseException:
            for _, fut in futures:
                fut.cancel()
            raise
        if failure is not None:
            raise failure
    return written


def run_all_reports(order_lines: DataFrame, codes: DataFrame, root: str, mode: str = "append",
                    stage: bool = False, parallel: int = DEFAULT_PARALLEL, fmt: str = "parquet",
                    options: dict | None = None) -> DataFrame:
    """Compute the seventeen reports and write each to its result table under ``root``.

    Reports that group by the same columns share partial sums (see ``plans.shared``), written
    under ``root``, so the export is scanned six times, each time for a few columns.  With ``stage=True`` (worth it for row
    formats such as CSV or JSON, or a costly source) the report columns are
    first written once as table ``_report_input`` under ``root`` (see
    :func:`stage_report_input`); the leading underscore keeps it out of
    Spark's listings of the root.  Result tables are written in any file format
    ``fmt`` of Spark, with its ``options``.  An error stops the run and leaves the
    tables already committed in place.
    Returns one ``(report, n_rows)`` row per table, the rows written by this run.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    spark = order_lines.sparkSession
    lines = stage_report_input(order_lines, root) if stage else order_lines
    written = _write_reports(lines, codes, root, mode, REPORTS, parallel, start_run(spark, root, mode), fmt, options)
    return spark.createDataFrame(written, RUN_SCHEMA)


def resume_all_reports(order_lines: DataFrame, codes: DataFrame, root: str, stage: bool = False,
                       parallel: int = DEFAULT_PARALLEL) -> DataFrame:
    """Finish the run that started last under ``root``: write only the tables that it did not commit.

    Commits of earlier runs do not count.  A table whose write was cut short has
    no commit and is written again; tables that the run committed are left
    untouched.  Where no start of a run is recorded, any commit counts and
    missing tables are overwritten.  Returns ``(report, n_rows, rewritten)``.
    """
    spark: SparkSession = order_lines.sparkSession
    run, mode = last_run(spark, root) or (None, "overwrite")
    missing = [r for r in REPORTS if not is_committed(spark, root, r[1], run)]
    rewritten = {}
    if missing:
        lines = stage_report_input(order_lines, root) if stage else order_lines
        rewritten = dict(_write_reports(lines, codes, root, mode, missing, parallel, run))
    out = [(t, rewritten[t], True) if t in rewritten else (t, committed_rows(spark, root, t), False)
           for _, t, _ in REPORTS]
    return spark.createDataFrame(out, RESUME_SCHEMA)


def run_all_reports_on_current_items(order_lines: DataFrame, codes: DataFrame, root: str,
                                     mode: str = "append", current_table: str = "current_order_items",
                                     parallel: int = DEFAULT_PARALLEL) -> DataFrame:
    """Refresh the current-items table (latest version of each item), then run the
    seventeen reports over it instead of over every stored row."""
    spark = order_lines.sparkSession
    write_table(current_order_items(order_lines), root, current_table, "overwrite")
    current = read_table(spark, root, current_table)
    return run_all_reports(current, codes, root, mode, parallel=parallel)
