"""Current order items: one row per item, its latest version; exact-duplicate removal;
merging order documents into the current items.

The latest version is chosen with ``row_number() = 1`` over a window per item,
which Spark plans with a partial group limit before the shuffle: every task
keeps only the newest version of each item it saw, so superseded versions and
repeats are dropped before they cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.schema import ORDER_LINE_NAMES
from orderlens.sources.documents import parse_order_documents


def latest_versions(order_lines: DataFrame, key: str = "order_item_id", version: str = "updated_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows tied on both are required to be copies, so the choice does not depend
    on input order.  Re-running on the output (or the output unioned with any
    part of the input) gives the same rows.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (order_lines.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def current_order_items(order_lines: DataFrame) -> DataFrame:
    """The current table: each order item's latest version, in the canonical columns."""
    return latest_versions(order_lines.select(*ORDER_LINE_NAMES))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Drop rows that repeat another row in every column (NULL equals NULL).

    A plain ``distinct`` is a hash aggregate keyed on all columns, so copies
    are removed map-side before the shuffle.
    """
    return df.distinct()


def documents_as_order_lines(parsed_docs: DataFrame) -> DataFrame:
    """Parsed documents as canonical order lines whose version time is the arrival time."""
    cols = []
    for name in ORDER_LINE_NAMES:
        if name in ("updated_at", "ingested_at"):
            cols.append(F.col("received_at").alias(name))
        else:
            cols.append(F.col(name))
    return parsed_docs.where(F.col("order_item_id").isNotNull()).select(*cols, "doc_id")


def merge_documents(current: DataFrame, order_documents: DataFrame) -> DataFrame:
    """Upsert order documents into current items.

    Per item the newest document wins (latest ``received_at``, then the larger
    ``doc_id``); it replaces the stored row only if it arrived after the stored
    ``updated_at``, and items known only from documents are inserted.  A winning
    document supplies every column, so a key it lacks becomes NULL.

    The documents are reduced to one per item first, then stored rows and
    documents meet in one full join on the item.
    """
    return merge_parsed_documents(current, parse_order_documents(order_documents))


def merge_parsed_documents(current: DataFrame, parsed_docs: DataFrame) -> DataFrame:
    """:func:`merge_documents` for documents that are parsed already."""
    docs = documents_as_order_lines(parsed_docs)
    line = lambda: F.struct(*ORDER_LINE_NAMES)
    newest = latest_doc_per_item(docs).select("order_item_id", line().alias("sent"))
    stored = current.select("order_item_id", line().alias("stored"))
    sent_wins = F.col("stored").isNull() | (F.col("sent.updated_at") > F.col("stored.updated_at"))
    return stored.join(newest, "order_item_id", "full").select(
        F.when(sent_wins, F.col("sent")).otherwise(F.col("stored")).alias("line")).select("line.*")


def latest_doc_per_item(docs: DataFrame) -> DataFrame:
    """The newest document of each item: latest arrival, then the larger document id."""
    w = Window.partitionBy("order_item_id").orderBy(F.col("updated_at").desc(), F.col("doc_id").desc())
    return docs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
