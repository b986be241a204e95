"""Captures checked against URL lists as they stood when the page was fetched.

Dated list entries become intervals of validity, and each capture is matched with
the entries for its host, its parent domains and its path that were in force.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def patterns_of(url: Column) -> Column:
    """All patterns that can list a URL: its host, parent domains, and host with each leading part of the path."""
    host = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(url, r"^[^/]*//[^/?#]*/([^?#]*)", 1)
    parts = F.array_remove(F.split(path, "/"), "")
    paths = F.transform(parts, lambda _, i: F.concat_ws("/", host, F.slice(parts, F.lit(1), i + 1)))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals (pattern, since, until) in which a pattern is listed, from dated entries (pattern, listed, since).

    An entry holds until the next one for its pattern.  Of entries with the same
    date, one that lists the pattern wins.  Entries without pattern or date are
    ignored, a missing `listed` counts as false.
    """
    dated = (entries.where("pattern IS NOT NULL AND since IS NOT NULL")
             .groupBy(F.lower("pattern").alias("pattern"), "since").agg(F.max(F.coalesce("listed", F.lit(False))).alias("listed")))
    until = F.lead("since").over(Window.partitionBy("pattern").orderBy("since"))
    return dated.withColumn("until", until).where("listed").drop("listed")


def may_be_listed(pattern: Column, entries: DataFrame) -> Column:
    """False for a name without a dot, such as a top-level domain, that no entry lists; true for nearly all else.

    A third of all captures may lie under one top-level domain, but hardly a list
    names one.  The names that are listed are noted as bits of a single number.
    """
    bit = lambda name: F.pmod(F.xxhash64(name), F.lit(64)).cast("int")
    name = F.lower("pattern")
    listed = entries.where(~name.contains(".")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit(name)))).scalar()
    return pattern.contains(".") | (F.bit_get(F.coalesce(listed, F.lit(0).cast("bigint")), bit(pattern)) == 1)


def check_captures(captures: DataFrame, entries: DataFrame, *, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """Rows (row, blocked, pattern, since): every capture as a struct, and the longest pattern that listed it.

    Each distinct pair of URL and time is matched once.  Captures without a host
    or a time are not blocked; repeated captures get equal verdicts; with no
    entries nothing is blocked.
    """
    asked = captures.select(F.col(url_col).alias("url"), F.col(time_col).alias("at")).where("at IS NOT NULL").distinct()
    keyed = asked.select("url", "at", F.explode(patterns_of(F.col("url"))).alias("pattern")).where(may_be_listed(F.col("pattern"), entries))
    active = (F.col("since") <= F.col("at")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))
    found = (keyed.join(validity(entries), "pattern").where(active).groupBy("url", "at")
             .agg(F.max(F.struct(F.length("pattern").alias("length"), "pattern", "since")).alias("match")))
    rows = captures.select(F.struct("*").alias("row"))
    joined = rows.join(found, (F.col("row")[url_col] == F.col("url")) & (F.col("row")[time_col] == F.col("at")), "left")
    return joined.select("row", F.col("match").isNotNull().alias("blocked"), "match.pattern", "match.since")
