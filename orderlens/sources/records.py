"""The raw order export and its normalisation into canonical order lines.

``normalize_order_records`` is a single projection: Catalyst prunes it, so a
report that needs two columns still reads only those columns (plus the date
text it parses) from a columnar source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.dates import parse_order_time
from orderlens.functions.numeric import text_to_number
from orderlens.schema import (
    ORDER_LINE_COLUMNS,
    RAW_COLUMNS,
    SOURCE_FIELDS,
    require_columns,
)

_DATE_COLUMNS = {"order_ts", "ship_ts"}


def read_order_records(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read the raw order export from any Spark file source (Parquet by default)."""
    return spark.read.format(fmt).options(**options).load(path)


def normalize_order_records(raw: DataFrame) -> DataFrame:
    """Rename and type the raw export into the canonical order-line schema.

    One output row per input row; text is never trimmed or re-cased; the two date
    texts become ``order_ts`` and ``ship_ts`` (NULL when unparseable).  A missing
    source column raises ``ValueError`` naming it.
    """
    needed = [src for _, _, src in ORDER_LINE_COLUMNS]
    require_columns(raw.columns, needed, "order export")
    cols = []
    for name, dtype, src in ORDER_LINE_COLUMNS:
        if name in _DATE_COLUMNS:
            cols.append(parse_order_time(F.col(src).cast("string")).alias(name))
        else:
            cols.append(F.col(src).try_cast(dtype).alias(name))
    return raw.select(*cols)


def _source_name(canonical: str) -> str:
    return next(s for s, c in SOURCE_FIELDS if c == canonical)


# Column names of a delivered export file (CSV or JSON Lines): source field names,
# except the three columns that have none.
_OWN_NAME = {"updated_at", "ingested_at", "product_name"}
_RAW_TO_CANONICAL = {src: name for name, _, src in ORDER_LINE_COLUMNS}


def export_field_name(raw_name: str) -> str:
    if raw_name in _OWN_NAME:
        return raw_name
    return _source_name(_RAW_TO_CANONICAL[raw_name])


def export_schema(timestamps_as_text: bool = False) -> T.StructType:
    """Declared schema of an order export file under the source field names."""
    fields = []
    for name, dtype in RAW_COLUMNS:
        if timestamps_as_text and isinstance(dtype, T.TimestampNTZType):
            dtype = T.StringType()
        fields.append(T.StructField(export_field_name(name), dtype, True))
    return T.StructType(fields)


def _from_export(df: DataFrame) -> DataFrame:
    """Map an export read under source field names back to raw names, then normalise."""
    renamed = df.select(*[F.col(f"`{export_field_name(n)}`").alias(n) for n, _ in RAW_COLUMNS])
    typed = renamed.select(*[
        (F.col(n).try_cast(t) if isinstance(t, (T.TimestampNTZType, T.StringType)) else text_to_number(F.col(n), t))
        .alias(n) for n, t in RAW_COLUMNS])
    return normalize_order_records(typed)


def read_order_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read the order export delivered as CSV with a header, under the source field names.

    Fields are read as declared text columns (never inferred) and typed by name
    with ``try_cast``, so a field that does not fit its type becomes NULL and
    surrounding spaces are kept.  Quotes inside a field are doubled, and a quoted field may
    hold line breaks; where none does, ``multiLine=False`` lets Spark split large files.  A missing header column raises ``ValueError``
    naming it.  Columns may come in any order, but in the same one in all files of
    a delivery: a file with another header fails the read, which names the file.
    """
    base = (spark.read.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("escape", '"')
            .option("multiLine", True)
            .options(**options))
    header = base.csv(path).columns  # reads the header line only
    expected = [export_field_name(n) for n, _ in RAW_COLUMNS]
    require_columns(header, expected, "order CSV export")
    declared = T.StructType([T.StructField(c, T.StringType(), True) for c in header])
    return _from_export(base.schema(declared).option("enforceSchema", False).csv(path))


def read_order_json_lines(spark: SparkSession, path: str,
                          broken: Observation | None = None) -> tuple[DataFrame, DataFrame]:
    """Read the order export delivered as JSON Lines under the source field names.

    Returns ``(order_lines, quarantine)``.  Lines are read as text and parsed with
    a declared schema, so unknown keys are ignored and a missing key gives NULL.
    A line that is not a JSON object goes to ``quarantine`` (column ``line``)
    and yields no order line.

    With ``broken``, the first action on ``order_lines`` also notes the ``files``
    that hold such lines; :func:`lines_of_files` then spares ``quarantine`` the others.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    schema = export_schema(timestamps_as_text=True)
    parse_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    doc = parse_json_object(F.col("line"), parse_schema).alias("_doc")
    parsed = lines.select("line", doc)
    seen = parsed
    if broken is not None:
        # Observed between parsing and filtering, so that the filter takes the parsed object and does not parse again.
        seen = lines.select(doc, F.col("_metadata.file_path").alias("_file")).observe(
            broken, F.collect_set(F.when(F.col("_doc").isNull(), F.col("_file"))).alias("files"))
    good = seen.where("_doc IS NOT NULL").select(
        *[F.col("_doc").getField(f.name).alias(f.name) for f in schema.fields]
    )
    return _from_export(good), parsed.where("_doc IS NULL").select("line")


def lines_of_files(lines: DataFrame, files: list[str]) -> DataFrame:
    """The rows of ``lines``, read from files, that come from ``files``; Spark opens no other file."""
    return lines.where(F.col("_metadata.file_path").isin(files))


def parse_json_object(text: F.Column, schema: T.StructType) -> F.Column:
    """The fields of a text that is exactly one JSON object; NULL for anything else.

    The parser stops at the end of the first value, so the text is wrapped with a
    field after it: text behind the object, or a second one, breaks the whole.
    """
    wrapped = T.StructType([T.StructField("doc", schema), T.StructField("doc_end", T.IntegerType()),
                            T.StructField("_corrupt", T.StringType())])
    options = {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE",
               "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(F.concat(F.lit('{"doc": '), text, F.lit(', "doc_end": 1}')), wrapped, options)
    # Further keys after the object would pass as keys of the wrapping one, but not as one element of a list.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    whole = text.rlike(r"^\s*\{") & parsed["_corrupt"].isNull() & (parsed["doc_end"] == 1) & alone
    return F.when(whole, parsed["doc"])


# ---------------------------------------------------------------- reference SQL
# The same normalisation in DuckDB SQL over a view ``order_records``; the
# report SQL below and in the operator modules builds on it to test the
# DataFrame code against an independent formulation.


def duckdb_parse_time(col: str) -> str:
    """DuckDB expression parsing a date text as ``parse_order_time`` does."""
    return (
        f"CASE WHEN regexp_full_match({col}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}') "
        f"THEN try_strptime({col}, '%m/%d/%Y %H:%M') "
        f"WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END"
    )


ORDER_LINES_SQL = f"""
SELECT order_item_id, order_id, customer_id, product_id, updated_at, ingested_at,
       order_country, order_city, customer_city AS store_city, customer_segment AS segment,
       category_name AS category, order_status AS status, shipping_mode,
       days_scheduled, days_real, product_price AS price, benefit_per_order AS benefit,
       sales_per_customer AS sales, discount_rate,
       {duckdb_parse_time('order_date')} AS order_ts,
       {duckdb_parse_time('shipping_date')} AS ship_ts
FROM order_records
"""

# Canonical order lines of the export.
INGEST_ORDER_RECORDS_SQL = ORDER_LINES_SQL

# Rows of the export with exact copies removed.
DEDUPE_ORDER_RECORDS_SQL = "SELECT DISTINCT * FROM order_records"

# Latest version of each order item.
CURRENT_ORDER_ITEMS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY updated_at DESC) AS rn
  FROM ({ORDER_LINES_SQL})
) WHERE rn = 1
"""


def with_order_lines(body: str, source: str = ORDER_LINES_SQL) -> str:
    """Reference SQL ``body`` with ``order_lines`` defined from the raw export."""
    return f"WITH order_lines AS ({source}) {body}"
