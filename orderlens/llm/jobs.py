"""One runnable job per operator over a folder of Parquet tables.

Each job calls its operator on the whole table and adds digests of what comes
out, so that results can be compared without shipping texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.jobs import output_root
from orderlens.llm import decontaminate, embeddings, filter_audit, quality, sentencepieces, sharding, simhash, substrings, suffixes, warc
from orderlens.llm.token_files import ids_crc32, read_token_ids, write_token_ids


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, score and verdict of every document; the labels of good quality are the trusted ones."""
    trusted = table(spark, tables, "labels").where("quality = 1")
    docs = table(spark, tables, "documents").select("doc_id", "text")
    return quality.assess_quality(docs, trusted).select("doc_id", "quality.*")


def remove_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Words per document, how many of them repeat an earlier 20-word window, and a digest of the rest."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    return substrings.remove_repeats(docs).select(
        "row.doc_id", "n_words", "n_removed", F.sha2(substrings.one_spaced(F.col("text")), 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and group of every document."""
    groups = simhash.group_near_duplicates(table(spark, tables, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def find_benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that benchmark items cover, and a digest of those items' ids."""
    found = decontaminate.find_contamination(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def piece_ids(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Number of SentencePiece ids per document, and digests of the ids and of the decoded text."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = table(spark, tables, "documents").select("doc_id", "text")
    return sentencepieces.encode_and_decode(docs, model).select(
        "row.doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def assign_shards(spark: SparkSession, tables: str, shards: int = 256) -> DataFrame:
    """The shard of every document, out of equally loaded ones."""
    names = [f"shard-{i:05d}" for i in range(shards)]
    placed = sharding.assign_shards(table(spark, tables, "documents").select("doc_id", "text"), names)
    return placed.select("row.doc_id", "slot", "shard")


def token_files(spark: SparkSession, tables: str, tokenizers: str | None = None, out_root: str | None = None) -> DataFrame:
    """Write the token ids of all documents, and list what the files hold: places, counts and checksums."""
    root = output_root(spark, "token_files", out_root)
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_ids(table(spark, tables, "documents"), f"{root}/token_ids", model, end_id=2)
    ids = F.col("ids")
    return read_token_ids(spark, f"{root}/token_ids").select(
        "doc_id", "start", F.size(ids).cast("bigint").alias("n_tokens"), ids_crc32(ids).alias("ids_crc32"))


def archive_pages(spark: SparkSession, tables: str, out_root: str | None = None) -> DataFrame:
    """Write all pages to web archives, and list the records read back from them."""
    root = output_root(spark, "archive_pages", out_root)
    warc.write_archives(table(spark, tables, "pages"), f"{root}/archives")
    return warc.read_archives(spark, f"{root}/archives", payloads=False).drop("url")


def remove_repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes per document, how many of them an earlier document has in strings of 50, and a digest of the rest."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    return suffixes.remove_repeats(docs).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def audit_filters(spark: SparkSession, tables: str) -> DataFrame:
    """What each of five filters removes from every source, in every order of the filters and on average."""
    counts = filter_audit.failure_counts(table(spark, tables, "documents"), table(spark, tables, "labels"))
    return filter_audit.audit_filters(counts)


def group_near_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Links and group of every embedding vector; the first of each group is kept."""
    groups = embeddings.group_near_vectors(table(spark, tables, "embeddings"))
    return groups.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                         F.col("id").eqNullSafe(F.col("component")).alias("kept"))
