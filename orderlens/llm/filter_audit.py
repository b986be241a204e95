"""Audit of document filters: what each one removes, alone, after others, and on average over all orders.

Removing documents is seen as a game of the filters: a coalition is worth the
documents that any of its filters fails.  One pass over the documents counts them by the
set of filters that they fail, from which the worth of every coalition follows.
Differences between coalitions tell what each step of each order removes.  A filter's
Shapley value, its share over all orders, is the Hart-Mas-Colell potential of
all filters minus the potential of the others.
"""

from __future__ import annotations

import math
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.quality import SPACES, with_value

COUNTS = ("n", "good", "toxic")


def rule_failures(text: Column, words: Column) -> dict[str, Column]:
    """Which documents four text rules fail: few words, few different words, many capitals, symbols."""
    n, distinct = F.size(words), F.size(F.array_distinct(words))
    return {"A": n < 200, "B": 100 * distinct < 50 * n,
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text), "D": text.rlike(r"[#$%&*|]")}


def failure_counts(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                   part_col: str = "source") -> DataFrame:
    """Documents per part and set of failed filters: (part, failed, n, good, toxic).

    Filters A to D are those of :func:`rule_failures`; E fails a text that a document with a
    smaller id has too, in whichever part.  The lowest bit of `failed` stands for
    A.  `good` and `toxic` count the documents that `labels` calls so.  NULL texts are empty, a NULL part
    is the empty one.  Documents without an id come after all others; of rows with the same
    text and id only one passes E.  Whole texts are read.

    Copies are counted before they are shuffled, so a text that a third of all
    documents have is no burden.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text.alias("text"))
    rows = with_value(rows, "words", F.array_remove(F.split("text", SPACES), ""))
    failed = sum(F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(rule_failures(F.col("text"), F.col("words")).values()))
    known = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = rows.select("id", "part", F.sha2("text", 256).alias("digest"), failed.alias("failed")).join(known, "id", "left")
    copies = rows.groupBy("digest", "part", "failed", "good", "toxic").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
    place = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), "part", "good", "toxic"))
    original = F.when(place == 1, 1).otherwise(0)
    each = F.explode(F.array(F.struct(F.col("failed"), F.col("original").alias("n")),
                             F.struct((F.col("failed") + 16).alias("failed"), (F.col("n") - F.col("original")).alias("n"))))
    return (copies.withColumn("original", original).select("part", "good", "toxic", each.alias("each"))
            .groupBy("part", F.col("each.failed").alias("failed"))
            .agg(F.sum("each.n").alias("n"), *[F.sum(F.when(F.col(c) == 1, F.col("each.n")).otherwise(0)).alias(c) for c in COUNTS[1:]]))


def removal_games(counts: DataFrame, filters: int) -> DataFrame:
    """Per part and count, the documents that each coalition of filters removes, as an array by the coalition's bits."""
    removed = lambda c: F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(F.lit(s)) != 0, F.col(c)).otherwise(0)) for s in range(1 << filters)])
    return counts.groupBy("part").agg(F.sum("n").alias("documents"), *[removed(c).alias(c) for c in COUNTS])


def potentials(worth: Column, filters: int) -> Column:
    """The potential of every coalition, times the number of orders of all filters so that it stays whole.

    A coalition's potential is its worth plus the potentials of the coalitions
    that lack one of its filters, divided by its size.
    """
    orders = math.factorial(filters)

    def extend(known: Column, s: Column) -> Column:
        smaller = sum(F.when(s.bitwiseAND(F.lit(1 << i)) != 0, F.get(known, s.bitwiseXOR(F.lit(1 << i)))).otherwise(0) for i in range(filters))
        return F.concat(known, F.array(((F.get(worth, s) * orders + smaller) / F.bit_count(s)).cast("bigint")))

    return F.aggregate(F.sequence(F.lit(1), F.lit((1 << filters) - 1)), F.array(F.lit(0).cast("bigint")), extend)


def audit_filters(counts: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """One row per part, order of the filters and step, from the counts of :func:`failure_counts`.

    `kept` and `removed` are the documents after and at this step; `redundant`
    those that the step's filter fails but an earlier one removed; `unique_fails` those that
    only it fails; `good_lost` and `toxic_lost` the labelled ones removed here;
    `shapley` what it removes, summed over all orders.  No counts give no rows.
    """
    n = len(filters)
    everyone = (1 << n) - 1
    games = removal_games(counts, n)
    games = with_value(games, "potentials", potentials(F.col("n"), n))
    orders = F.lit(["".join(p) for p in permutations(filters)])
    steps = games.select("*", F.explode(orders).alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))
    place = [F.instr(F.col("filter_order"), letter) for letter in filters]
    bits = lambda chosen: sum(F.when(chosen(at), 1 << i).otherwise(0) for i, at in enumerate(place))
    steps = steps.withColumn("own", bits(lambda at: at == F.col("step"))).withColumn("before", bits(lambda at: at < F.col("step")))
    steps = steps.withColumn("after", F.col("before") + F.col("own"))
    added = lambda c: F.get(c, F.col("after")) - F.get(c, F.col("before"))
    others = F.lit(everyone) - F.col("own")
    return steps.select(
        "part", "filter_order", "step", (F.col("documents") - F.get("n", F.col("after"))).alias("kept"), added("n").alias("removed"),
        (F.get("n", F.col("own")) - added("n")).alias("redundant"), (F.get("n", F.lit(everyone)) - F.get("n", others)).alias("unique_fails"),
        added("good").alias("good_lost"), added("toxic").alias("toxic_lost"),
        (F.get("potentials", F.lit(everyone)) - F.get("potentials", others)).alias("shapley"))
