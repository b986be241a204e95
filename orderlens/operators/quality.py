"""Data-quality checks on the raw order export, counted in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import calendar_days, parse_order_time
from orderlens.schema import KNOWN_STATUSES
from orderlens.sources.documents import DUCK_IS_OBJECT, document_flags, duck_document_value
from orderlens.sources.records import duckdb_parse_time

CHECKS = [
    "order_date_unparseable",
    "shipping_date_unparseable",
    "ship_before_order",
    "status_unknown",
    "country_unmatched",
    "discount_out_of_range",
    "days_missing",
    "repeated_row",
]


def _n(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def order_record_quality_report(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows failing each of eight checks; always eight rows ``(check, n_rows)``.

    One aggregation per order country computes every per-row check as a
    conditional count (partial aggregation absorbs skewed countries); the few
    country rows are then matched against the lookup's distinct countries and
    summed.  ``repeated_row`` counts the copies beyond the first of each row,
    identified by item and version time; nothing is collected.
    """
    order_ts = parse_order_time("order_date")
    ship_ts = parse_order_time("shipping_date")
    row_checks = CHECKS[:3] + ["status_unknown", "discount_out_of_range", "days_missing"]
    per_country = raw.groupBy("order_country").agg(
        _n(F.col("order_date").isNotNull() & order_ts.isNull()).alias("order_date_unparseable"),
        _n(F.col("shipping_date").isNotNull() & ship_ts.isNull()).alias("shipping_date_unparseable"),
        _n(calendar_days(ship_ts, order_ts) < 0).alias("ship_before_order"),
        _n(F.col("order_status").isNotNull() & ~F.col("order_status").isin(*KNOWN_STATUSES)).alias("status_unknown"),
        _n((F.col("discount_rate") < 0) | (F.col("discount_rate") > F.lit(0.25))).alias("discount_out_of_range"),
        _n(F.col("days_scheduled").isNull() | F.col("days_real").isNull()).alias("days_missing"),
        F.count(F.lit(1)).alias("_rows"),
    )
    known = codes.select(F.col("country").alias("_known")).where(F.col("_known").isNotNull()).distinct()
    matched = per_country.join(known, per_country["order_country"] == known["_known"], "left")
    unmatched = F.when(F.col("order_country").isNotNull() & F.col("_known").isNull(), F.col("_rows"))
    totals = matched.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in row_checks],
        F.coalesce(F.sum(unmatched), F.lit(0)).alias("country_unmatched"),
    )
    per_row = totals.selectExpr(
        f"stack({len(CHECKS) - 1}, " + ", ".join(f"'{c}', cast({c} as bigint)" for c in CHECKS[:-1])
        + ") as (check, n_rows)")
    # Rows equal in (order_item_id, updated_at) are copies of each other, so the
    # copies beyond the first are counted per pair: a two-column shuffle instead
    # of one over every column, including the long product names.
    repeated = (raw.groupBy("order_item_id", "updated_at").agg(F.count(F.lit(1)).alias("n"))
                .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("n_rows"))
                .select(F.lit("repeated_row").alias("check"), "n_rows"))
    return per_row.unionByName(repeated)


# ---------------------------------------------------------------- reference SQL
# DuckDB formulation over views ``order_records`` and ``country_codes``.

_STATUSES = ", ".join(f"'{s}'" for s in KNOWN_STATUSES)
ORDER_RECORD_QUALITY_REPORT_SQL = f"""
WITH r AS (
  SELECT *, {duckdb_parse_time('order_date')} AS ots, {duckdb_parse_time('shipping_date')} AS sts
  FROM order_records
), c AS (
  SELECT
    count_if(order_date IS NOT NULL AND ots IS NULL) AS order_date_unparseable,
    count_if(shipping_date IS NOT NULL AND sts IS NULL) AS shipping_date_unparseable,
    count_if(CAST(sts AS DATE) < CAST(ots AS DATE)) AS ship_before_order,
    count_if(order_status IS NOT NULL AND order_status NOT IN ({_STATUSES})) AS status_unknown,
    count_if(order_country IS NOT NULL AND order_country NOT IN
             (SELECT country FROM country_codes WHERE country IS NOT NULL)) AS country_unmatched,
    count_if(discount_rate < 0 OR discount_rate > 0.25) AS discount_out_of_range,
    count_if(days_scheduled IS NULL OR days_real IS NULL) AS days_missing,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_records)) AS repeated_row
  FROM r
)
SELECT "check", CAST(n_rows AS BIGINT) AS n_rows FROM c
UNPIVOT (n_rows FOR "check" IN ({", ".join(CHECKS)}))
"""


def document_quality_by_source(order_documents: DataFrame) -> DataFrame:
    """Per sending system: documents, quarantined bodies, re-sends, and parsed
    documents lacking an item id or with an order date that does not parse.

    A re-send is a document that parses as a JSON object and whose body repeats
    an earlier such body from the same source.  Bodies are parsed once and
    compared through their SHA-256 digest, so the shuffle carries a digest per
    document rather than the body, and every count comes from two aggregations
    with no join.
    """
    flags = document_flags(order_documents)
    per_body = flags.groupBy("source", "digest", "is_object").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("is_object") & F.col("order_item_id").isNull(), F.lit(1))).alias("no_item"),
        F.count(F.when(F.col("is_object") & F.col("order_ts").isNull(), F.lit(1))).alias("no_date"),
    )
    return per_body.groupBy("source").agg(
        F.sum("n").alias("n_documents"),
        F.sum(F.when(~F.col("is_object"), F.col("n")).otherwise(F.lit(0))).alias("n_quarantined"),
        F.sum(F.when(F.col("is_object"), F.col("n") - 1).otherwise(F.lit(0))).alias("n_resent"),
        F.sum("no_item").alias("n_without_item_id"),
        F.sum("no_date").alias("n_order_date_unparseable"),
    )


# Reference SQL (DuckDB, view ``order_documents``): the same counts per source.
DOCUMENT_QUALITY_BY_SOURCE_SQL = f"""
WITH d AS (
  SELECT source, body, {DUCK_IS_OBJECT} AS is_object,
         CASE WHEN {DUCK_IS_OBJECT} THEN {duck_document_value("Order Item Id", "order_item_id")} END AS item,
         CASE WHEN {DUCK_IS_OBJECT} THEN {duck_document_value("order date (DateOrders)", "order_ts")} END AS ots
  FROM order_documents
), b AS (
  SELECT source, body, is_object, count(*) AS n,
         count_if(is_object AND item IS NULL) AS no_item, count_if(is_object AND ots IS NULL) AS no_date
  FROM d GROUP BY ALL
)
SELECT source, CAST(sum(n) AS BIGINT) AS n_documents,
       CAST(sum(CASE WHEN NOT is_object THEN n ELSE 0 END) AS BIGINT) AS n_quarantined,
       CAST(sum(CASE WHEN is_object THEN n - 1 ELSE 0 END) AS BIGINT) AS n_resent,
       CAST(sum(no_item) AS BIGINT) AS n_without_item_id,
       CAST(sum(no_date) AS BIGINT) AS n_order_date_unparseable
FROM b GROUP BY source
"""
