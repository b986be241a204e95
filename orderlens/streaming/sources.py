"""Streaming readers: new files landing in a folder, read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlens.schema import ACCESS_LOG_SCHEMA, RAW_SCHEMA

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("body", T.StringType()),
])


def stream_files(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of files arriving under ``path``, typed by ``schema``."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def order_records_stream(spark: SparkSession, path: str, **kw) -> DataFrame:
    return stream_files(spark, path, RAW_SCHEMA, **kw)


def order_documents_stream(spark: SparkSession, path: str, **kw) -> DataFrame:
    return stream_files(spark, path, DOCUMENT_SCHEMA, **kw)


def access_logs_stream(spark: SparkSession, path: str, **kw) -> DataFrame:
    return stream_files(spark, path, ACCESS_LOG_SCHEMA, **kw)
