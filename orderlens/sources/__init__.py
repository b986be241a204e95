"""Readers: the raw order export (Parquet, CSV, JSON Lines), order documents,
the country-code lookup and the web access log."""

from orderlens.sources.documents import parse_order_documents, quarantined_documents
from orderlens.sources.lookups import read_access_logs, read_country_codes
from orderlens.sources.records import (
    normalize_order_records,
    read_order_csv,
    read_order_json_lines,
    read_order_records,
)

__all__ = [
    "normalize_order_records", "parse_order_documents", "quarantined_documents",
    "read_access_logs", "read_country_codes", "read_order_csv", "read_order_json_lines",
    "read_order_records",
]
