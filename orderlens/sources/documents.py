"""Order documents: JSON bodies keyed by source field names.

A body is parsed once with ``from_json`` against a declared all-text schema, so a
number sent as text (``"4"``) and a JSON number (``4``) both arrive as text and
are typed by ``text_to_number``; text that is no number gives NULL.  Bodies that are
not a JSON object are kept apart, unchanged, for inspection and re-sending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.dates import parse_order_time
from orderlens.functions.numeric import text_to_number
from orderlens.schema import ORDER_LINE_COLUMNS, SOURCE_FIELDS, require_columns
from orderlens.sources.records import duckdb_parse_time, parse_json_object

_BODY_SCHEMA = T.StructType([T.StructField(src, T.StringType(), True) for src, _ in SOURCE_FIELDS])
_TYPES = {name: dtype for name, dtype, _ in ORDER_LINE_COLUMNS}

# Columns of a parsed document: the document id and arrival time, then the order line.
DOCUMENT_LINE_NAMES = ["doc_id", "received_at"] + [
    n for n, _, _ in ORDER_LINE_COLUMNS if n not in ("updated_at", "ingested_at")
]


def _with_parsed_body(docs: DataFrame) -> DataFrame:
    require_columns(docs.columns, ["doc_id", "received_at", "body"], "order documents")
    return (docs.withColumn("_doc", parse_json_object(F.col("body"), _BODY_SCHEMA))
            .withColumn("_is_object", F.col("_doc").isNotNull()))


def _typed_fields() -> list[F.Column]:
    out = []
    for src, name in SOURCE_FIELDS:
        raw = F.col("_doc").getField(src)
        if name in ("order_ts", "ship_ts"):
            out.append((name, parse_order_time(raw)))
        else:
            out.append((name, text_to_number(raw, _TYPES[name])))
    by_name = dict(out)
    return [by_name[n].alias(n) for n in DOCUMENT_LINE_NAMES[2:]]


def parse_order_documents(docs: DataFrame) -> DataFrame:
    """One order line per document whose body is a JSON object (re-sends included).

    Columns: ``doc_id``, ``received_at`` and the canonical order-line columns
    except ``updated_at`` and ``ingested_at``.
    """
    df = _with_parsed_body(docs).where(F.col("_is_object"))
    return df.select(F.col("doc_id").cast("bigint"), F.col("received_at").cast("timestamp_ntz"), *_typed_fields())


def quarantined_documents(docs: DataFrame) -> DataFrame:
    """Documents whose body is NULL, blank, broken JSON or JSON that is not an object, unchanged."""
    df = _with_parsed_body(docs).where(~F.col("_is_object"))
    return df.select("doc_id", "received_at", "source", "body")


def document_flags(docs: DataFrame) -> DataFrame:
    """Per document, in one parse: ``source``, the SHA-256 ``digest`` of its body,
    ``is_object``, and the parsed ``order_item_id`` and ``order_ts`` (NULL when
    the body is not an object)."""
    df = _with_parsed_body(docs)
    item = text_to_number(F.col("_doc").getField("Order Item Id"), T.LongType())
    order_ts = parse_order_time(F.col("_doc").getField("order date (DateOrders)"))
    return df.select(
        "doc_id", "source", F.sha2(F.coalesce("body", F.lit("")), 256).alias("digest"),
        F.col("_is_object").alias("is_object"),
        F.when(F.col("_is_object"), item).alias("order_item_id"),
        F.when(F.col("_is_object"), order_ts).alias("order_ts"),
    )


def labelled_documents(docs: DataFrame, parsed: str, quarantined: str) -> DataFrame:
    """All documents in one parse, for writing them to two tables in one pass.

    ``table`` is ``parsed`` for a JSON object, whose row has the columns of
    :func:`parse_order_documents`, and ``quarantined`` for any other body, whose row has its ``source`` and ``body``.
    """
    bad = ~F.col("_is_object")
    return _with_parsed_body(docs).select(
        F.when(bad, quarantined).otherwise(parsed).alias("table"), F.col("doc_id").cast("bigint"), F.col("received_at").cast("timestamp_ntz"),
        *[F.when(bad, F.col(c)).alias(c) for c in ("source", "body")], *_typed_fields())


def split_order_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(parsed, quarantined)``; together they hold every document exactly once."""
    return parse_order_documents(docs), quarantined_documents(docs)


# ---------------------------------------------------------------- reference SQL

def duck_document_value(src: str, name: str) -> str:
    """DuckDB expression for document key ``src`` typed as canonical column ``name``."""
    raw = f"json_extract_string(body, '$.\"{src}\"')"
    if name in ("order_ts", "ship_ts"):
        return duckdb_parse_time(raw)
    duck_type = {"LongType()": "BIGINT", "IntegerType()": "INTEGER", "DoubleType()": "DOUBLE",
                 "StringType()": "VARCHAR"}[repr(_TYPES[name])]
    if duck_type == "VARCHAR":
        return raw
    if duck_type == "DOUBLE":
        return f"TRY_CAST({raw} AS DOUBLE)"
    dec = f"TRY_CAST(trim({raw}) AS DECIMAL(38,9))"
    return f"CASE WHEN {dec} = floor({dec}) THEN TRY_CAST({dec} AS {duck_type}) END"


def _duck_field(src: str, name: str) -> str:
    return f"{duck_document_value(src, name)} AS {name}"


DUCK_IS_OBJECT = "(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)"

# Documents whose body is a JSON object, as order lines.
INGEST_ORDER_DOCUMENTS_SQL = (
    "SELECT doc_id, received_at, "
    + ", ".join(_duck_field(src, name) for src, name in SOURCE_FIELDS)
    + f" FROM order_documents WHERE {DUCK_IS_OBJECT}"
)

# Documents whose body is not a JSON object, unchanged.
QUARANTINE_ORDER_DOCUMENTS_SQL = (
    f"SELECT doc_id, received_at, source, body FROM order_documents WHERE NOT coalesce({DUCK_IS_OBJECT}, false)"
)
