"""Which fields the order documents of each sender carry, in which JSON types and since when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.sources.documents import DUCK_IS_OBJECT
from orderlens.sources.records import parse_json_object

#: JSON types by the first character of a value; every other value is a number.
TYPE_OF = {"s": "string", "{": "object", "[": "array", "t": "boolean", "f": "boolean"}


def _fields(body: Column) -> Column:
    """Top-level (field, json_type) pairs of a JSON object in order of their names; NULL for any other text.

    A parsed value no longer tells the text "4" from the number 4.  So the letter s is put
    before the content of every string, keys included, and taken off the keys again.
    """
    marked = F.regexp_replace(body, r'(?s)"((?:[^"\\]|\\.)*+)"', '"s$1"')
    json_type = lambda value: F.when(value.isNull(), "null").otherwise(F.coalesce(
        F.create_map(*[F.lit(x) for pair in TYPE_OF.items() for x in pair])[F.substring(value, 1, 1)], F.lit("number")))
    values = F.map_entries(parse_json_object(marked, T.MapType(T.StringType(), T.StringType())))
    return F.array_sort(F.transform(values, lambda e: F.struct(
        F.substring(e["key"], F.lit(2), F.length(e["key"])).alias("field"), json_type(e["value"]).alias("json_type"))))


def document_field_profile(order_documents: DataFrame) -> DataFrame:
    """One row per source, field and JSON type: ``n_documents`` with them, and the first and last arrival of those.

    Documents that are no JSON object are left out.  Names count as sent, with
    JSON escapes resolved.  A body that repeats a key counts once for it.
    """
    fields = F.col("fields")
    new = lambda f, i: ~f["field"].eqNullSafe(F.get(fields, i - 1)["field"])
    sent = (order_documents.select("source", F.col("received_at").cast("timestamp_ntz").alias("received_at"), _fields(F.col("body")).alias("fields"))
            .select("source", "received_at", F.explode(F.filter(fields, new)).alias("f")))
    return sent.groupBy("source", "f.field", "f.json_type").agg(
        F.count(F.lit(1)).alias("n_documents"), F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))


# Reference SQL (DuckDB, view ``order_documents``): the same, from bodies that repeat no key.
DOCUMENT_FIELD_PROFILE_SQL = f"""
WITH d AS (SELECT source, received_at, CASE WHEN {DUCK_IS_OBJECT} THEN body ELSE '{{}}' END AS body FROM order_documents)
SELECT source, e.key AS field,
       CASE WHEN e.type = 'VARCHAR' THEN 'string' WHEN e.type IN ('NULL', 'OBJECT', 'ARRAY', 'BOOLEAN') THEN lower(e.type)
            ELSE 'number' END AS json_type,
       count(*) AS n_documents, min(received_at) AS first_received, max(received_at) AS last_received
FROM d, json_each(d.body) e GROUP BY ALL
"""
