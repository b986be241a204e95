"""Quality rules: word-level checks and a likelihood ratio against trusted documents.

Everything here is a DataFrame expression.  Words are runs of characters other
than ASCII white space.  A document is kept if it passes the base rules (length
and repetition) and its hashed word n-grams are, on average, not much rarer in
the trusted documents than in the whole corpus.
"""

from __future__ import annotations

import math
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SPACE_CHARACTERS = " \t\n\v\f\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5
#: Added to observed and expected counts, so that rare words say little.
PRIOR = 10


def word_hashes(text: Column) -> Column:
    """64-bit hashes of the words of a text in order; none for NULL."""
    found = F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")
    return F.transform(found, lambda word: F.xxhash64(word))


def pair_hashes(hashes: Column) -> Column:
    """Hash of each word and the one before it, by place; the first word stands alone."""
    return F.transform(hashes, lambda word, i: F.xxhash64(F.get(hashes, i - 1), word))


def window_hashes(hashes: Column, pairs: Column) -> Column:
    """Hash of each word and the four before it, by place; fewer words at the start never equal a whole window."""
    return F.transform(pairs, lambda pair, i: F.xxhash64(F.get(hashes, i - 4), F.get(pairs, i - 2), pair))


def ordered_windows(grams: Column) -> Column:
    """Hashes of windows with their last places, sorted so that equal windows stand side by side."""
    return F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))


def repeat_words(ordered: Column) -> Column:
    """Words inside five-word windows that occur twice or more in the text, the first occurrence included."""
    same = lambda x, k: F.coalesce(x["hash"] == F.get(ordered, k)["hash"], F.lit(False))
    ends = F.transform(F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["place"])
    zero = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(F.sort_array(ends), zero, lambda acc, i: F.struct(
        (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"), i.alias("last")))["n"]


def with_value(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """`rows` with one more column, computed once per row whatever reads it.

    The optimizer repeats an ordinary column's expression in filters and lambda
    functions above it, where it would run once per word.
    """
    return rows.select(*[c for c in rows.columns if c != name], F.explode_outer(F.array(value)).alias(name))


def with_measures(docs: DataFrame, text_col: str) -> DataFrame:
    """`docs` with the columns `_hashes` (of words), `_pairs` (of word pairs) and `_measures` (counts that the base rules read)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACE_CHARACTERS))) > 0)
    repeats = F.size(F.array_distinct("_grams")) < F.size("_grams")
    rows = with_value(docs, "_hashes", word_hashes(F.col(text_col)))
    rows = with_value(rows, "_pairs", pair_hashes(F.col("_hashes")))
    rows = with_value(rows, "_grams", window_hashes(F.col("_hashes"), F.col("_pairs")))
    rows = with_value(rows, "_ordered", F.when(repeats, ordered_windows(F.col("_grams"))))
    rows = with_value(rows, "_lines", lines)
    return (rows.withColumn("_measures", F.struct(
                F.size("_hashes").cast("bigint").alias("n_words"),
                F.length(F.regexp_replace(text, SPACES, "")).cast("bigint").alias("word_chars"),
                F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
                (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
                F.when(F.col("_ordered").isNull(), 0).otherwise(repeat_words(F.col("_ordered"))).cast("bigint").alias("n_repeat_words")))
            .drop("_grams", "_lines", "_ordered"))


def bucket(code: Column, buckets: int) -> Column:
    return code.bitwiseAND(F.lit(buckets - 1)).cast("int")


def trusted_sample(labels: DataFrame, docs_id: str, limit: int) -> DataFrame:
    """At most `limit` distinct ids, those with the smallest hashes, so every run picks the same ones."""
    ids = labels.where(F.col(docs_id).isNotNull()).select(F.col(docs_id).alias("trusted_id")).distinct()
    return ids.orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(limit)


def fit_ratios(docs: DataFrame, trusted: DataFrame, *, id_col: str, text_col: str, buckets: int) -> Column:
    """The log of (count in trusted documents / count expected there from the whole corpus) of every bucket, in hundredths, as one constant array.

    Counts cover every document.  Partial sums leave at most `buckets` rows per
    task, and exactly `buckets` numbers reach the plan however large the corpus.
    Without trusted words every ratio is zero.
    """
    hashes = with_value(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "words", word_hashes(F.col("text")))
    grams = (hashes.join(F.broadcast(trusted), F.col("id") == F.col("trusted_id"), "left")
             .select(F.col("trusted_id").isNotNull().cast("bigint").alias("is_trusted"),
                     F.explode_outer(F.concat("words", pair_hashes(F.col("words")))).alias("gram")))
    counts = (grams.where("gram IS NOT NULL")
              .groupBy(bucket(F.col("gram"), buckets).alias("bucket"))
              .agg(F.count("*").alias("corpus"), F.sum("is_trusted").alias("trusted")).collect())
    all_corpus, all_trusted = sum(r.corpus for r in counts), sum(r.trusted for r in counts)
    ratios = [0] * buckets
    for r in counts:
        expected = r.corpus * all_trusted / all_corpus
        ratios[r.bucket] = round(100 * math.log((r.trusted + PRIOR) / (expected + PRIOR)))
    # A constant text, split once while the query is planned: array literals of this size are slow to build.
    return F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<int>")


def assess_quality(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                   min_words: int = 10, max_repeat_percent: int = 20, threshold: float = -0.08,
                   buckets: int = 1 << 14, max_trusted: int = 20_000) -> DataFrame:
    """All columns of `docs`, and a struct `quality` with the counts, score and verdict of each row.

    `labels` lists the ids of trusted documents; the trusted model reads at most
    `max_trusted` of them, the corpus model reads every row.  `quality.score` is
    the mean log ratio over the words and word pairs of the whole text;
    `quality.kept` is false if the base rules fail or the score is below
    `threshold`.  NULL and empty texts have no words and fail the base rules;
    repeated rows get equal verdicts; an empty table gives an empty result; a
    column of `docs` named `quality` is replaced.
    """
    if buckets & (buckets - 1):
        raise ValueError("buckets must be a power of two")
    trusted = trusted_sample(labels, id_col, max_trusted)
    ratios = fit_ratios(docs, trusted, id_col=id_col, text_col=text_col, buckets=buckets)

    total = lambda hashes: F.aggregate(hashes, F.lit(0), lambda acc, code: acc + F.get(ratios, bucket(code, buckets)))
    m = lambda name: F.col("_measures")[name]
    failed = (m("n_words") < min_words) | (100 * m("n_repeat_words") > max_repeat_percent * m("n_words"))
    rows = with_value(with_measures(docs, text_col), "_score", (total("_hashes") + total("_pairs")) / F.greatest(
        2 * m("n_words"), F.lit(1)) / 100)
    verdict = F.col("_measures").withField("score", F.col("_score")).withField("base_failed", failed).withField(
        "kept", ~failed & (F.col("_score") >= threshold))
    return with_value(rows, "quality", verdict).drop("_hashes", "_pairs", "_measures", "_score")
