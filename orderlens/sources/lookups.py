"""The country-code lookup and the web access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.schema import ACCESS_LOG_SCHEMA, require_columns


def read_country_codes(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read the lookup from order country to code exactly as stored (no dedupe or trim)."""
    df = spark.read.format(fmt).options(**options).load(path)
    require_columns(df.columns, ["country", "ioc"], "country-code lookup")
    return df.select(F.col("country").cast("string"), F.col("ioc").cast("string"))


def read_access_logs(spark: SparkSession, path: str, schema: T.StructType = ACCESS_LOG_SCHEMA,
                     fmt: str = "parquet", **options) -> DataFrame:
    """Read the web access log with a caller-supplied schema; no type inference.

    For self-describing formats the stored columns are selected and typed to the
    schema, and a schema column the source lacks comes back as NULL.  Text
    formats (CSV, JSON) are read with the schema directly.
    """
    reader = spark.read.format(fmt).options(**options)
    if fmt in ("csv", "json"):
        return reader.schema(schema).load(path)
    df = reader.load(path)
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name).try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


# Reference SQL: the lookup and the access log exactly as stored.
SCAN_COUNTRY_CODES_SQL = "SELECT country, ioc FROM country_codes"
SCAN_ACCESS_LOGS_SQL = """
SELECT log_id, ts, ip, method, url, status_code, bytes_sent, user_agent, product_id,
       category_name, department
FROM access_logs
"""
