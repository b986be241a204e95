"""From raw documents to token ids: quality rules, near-duplicates, repeated passages, benchmark passages, encoding.

Each stage takes the documents that its predecessor kept and returns them with
the same columns; the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import decontaminate, quality, sentencepieces, simhash, substrings
from orderlens.llm.components import cut_lineage


def packed(docs: DataFrame) -> DataFrame:
    """Id and text next to a struct of all other columns, whose names then never clash with those of an operator."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select([F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; the labels of good quality are the trusted ones.

    NULL, empty and very short texts have too few words and go.  An empty table stays empty.
    """
    trusted = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1")
    return unpacked(quality.assess_quality(packed(docs), trusted).where("quality.kept"), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id if any has one.

    NULL and empty texts are one group.  An empty table stays empty.
    """
    return unpacked(simhash.first_of_each_group(packed(docs)), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has.

    NULL texts stay NULL, and `n_chars` counts what is left.  An empty table stays empty.
    """
    cut = substrings.remove_repeats(docs)
    columns = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return cut.select([columns.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark.  NULL and empty texts have none and stay, as an empty table does."""
    found = decontaminate.find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    hit = found.where("n_hit > 0").select("key").distinct()
    return unpacked(packed(docs).withColumn("key", decontaminate.text_key("text")).join(hit, "key", "left_anti"), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Ids and source of each document with its token ids; NULL and empty texts have none."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepieces.encode_and_decode(docs, model).select("row.doc_id", "row.lang", "row.source", "ids")


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents, each result written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
