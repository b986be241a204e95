"""Canonical order-line schema and the source field names it comes from.

The raw export (``order_records``) keeps the source system's column names; the
canonical ``order lines`` schema renames and types them once, at ingest, and every
report reads the canonical names.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the raw order export, in stored order.
RAW_COLUMNS: list[tuple[str, T.DataType]] = [
    ("order_item_id", T.LongType()),
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("product_id", T.LongType()),
    ("updated_at", T.TimestampNTZType()),
    ("ingested_at", T.TimestampNTZType()),
    ("order_country", T.StringType()),
    ("order_city", T.StringType()),
    ("customer_city", T.StringType()),
    ("customer_segment", T.StringType()),
    ("category_name", T.StringType()),
    ("product_name", T.StringType()),
    ("order_status", T.StringType()),
    ("shipping_mode", T.StringType()),
    ("days_scheduled", T.IntegerType()),
    ("days_real", T.IntegerType()),
    ("product_price", T.DoubleType()),
    ("benefit_per_order", T.DoubleType()),
    ("sales_per_customer", T.DoubleType()),
    ("discount_rate", T.DoubleType()),
    ("order_date", T.StringType()),
    ("shipping_date", T.StringType()),
]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])

# Canonical order-line columns: name, type, and the raw export column it comes from.
# order_ts and ship_ts are parsed from the date texts.
ORDER_LINE_COLUMNS: list[tuple[str, T.DataType, str]] = [
    ("order_item_id", T.LongType(), "order_item_id"),
    ("order_id", T.LongType(), "order_id"),
    ("customer_id", T.LongType(), "customer_id"),
    ("product_id", T.LongType(), "product_id"),
    ("updated_at", T.TimestampNTZType(), "updated_at"),
    ("ingested_at", T.TimestampNTZType(), "ingested_at"),
    ("order_country", T.StringType(), "order_country"),
    ("order_city", T.StringType(), "order_city"),
    ("store_city", T.StringType(), "customer_city"),
    ("segment", T.StringType(), "customer_segment"),
    ("category", T.StringType(), "category_name"),
    ("status", T.StringType(), "order_status"),
    ("shipping_mode", T.StringType(), "shipping_mode"),
    ("days_scheduled", T.IntegerType(), "days_scheduled"),
    ("days_real", T.IntegerType(), "days_real"),
    ("price", T.DoubleType(), "product_price"),
    ("benefit", T.DoubleType(), "benefit_per_order"),
    ("sales", T.DoubleType(), "sales_per_customer"),
    ("discount_rate", T.DoubleType(), "discount_rate"),
    ("order_ts", T.TimestampNTZType(), "order_date"),
    ("ship_ts", T.TimestampNTZType(), "shipping_date"),
]
ORDER_LINE_NAMES = [n for n, _, _ in ORDER_LINE_COLUMNS]
ORDER_LINE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t, _ in ORDER_LINE_COLUMNS])

# Source-system field names (as in documents, CSV and JSON exports) and the
# canonical column each one feeds.
SOURCE_FIELDS: list[tuple[str, str]] = [
    ("Order Item Id", "order_item_id"),
    ("Order Id", "order_id"),
    ("Order Customer Id", "customer_id"),
    ("Product Card Id", "product_id"),
    ("Order Country", "order_country"),
    ("Order City", "order_city"),
    ("Customer City", "store_city"),
    ("Customer Segment", "segment"),
    ("Category Name", "category"),
    ("Order Status", "status"),
    ("Shipping Mode", "shipping_mode"),
    ("Days for shipment (scheduled)", "days_scheduled"),
    ("Days for shipping (real)", "days_real"),
    ("Product Price", "price"),
    ("Benefit per order", "benefit"),
    ("Sales per customer", "sales"),
    ("Order Item Discount Rate", "discount_rate"),
    ("order date (DateOrders)", "order_ts"),
    ("shipping date (DateOrders)", "ship_ts"),
]

# Order statuses the source system uses, matched exactly (case and spaces matter).
KNOWN_STATUSES = (
    "COMPLETE", "CLOSED", "PENDING", "PENDING_PAYMENT", "PROCESSING",
    "ON_HOLD", "PAYMENT_REVIEW", "CANCELED", "SUSPECTED_FRAUD",
)
COMPLETE = "COMPLETE"
CANCELED = "CANCELED"
# Statuses that make an order line good or bad for the perfect order index.
GOOD_STATUSES = ("COMPLETE", "CLOSED")
BAD_STATUSES = ("CANCELED", "SUSPECTED_FRAUD")

COUNTRY_CODES_SCHEMA = T.StructType([
    T.StructField("country", T.StringType(), True),
    T.StructField("ioc", T.StringType(), True),
])

ACCESS_LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType(), True),
    T.StructField("ts", T.TimestampNTZType(), True),
    T.StructField("ip", T.StringType(), True),
    T.StructField("method", T.StringType(), True),
    T.StructField("url", T.StringType(), True),
    T.StructField("status_code", T.IntegerType(), True),
    T.StructField("bytes_sent", T.LongType(), True),
    T.StructField("user_agent", T.StringType(), True),
    T.StructField("product_id", T.LongType(), True),
    T.StructField("category_name", T.StringType(), True),
    T.StructField("department", T.StringType(), True),
])


def require_columns(df_columns, required, what: str) -> None:
    """Fail with the names of any required columns the source lacks."""
    present = set(df_columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
