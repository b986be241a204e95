"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.jobs import output_root


def cut_lineage(frame: DataFrame) -> DataFrame:
    """The same rows read back from a written table, so that lost executors cost no recomputation."""
    path = output_root(frame.sparkSession, "rows")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of `links` (a, b): the smallest node that it is linked to.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours.  The number of
    rounds grows with the logarithm of the longest chain, and no step keeps more
    links than it was given.
    """
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(
            F.col("b").alias("a"), F.col("low").alias("b")))).alias("link")).select("link.*").where("a <> b").distinct()
        small = cut_lineage(small)
        changed = small.exceptAll(links).limit(1).count() or links.exceptAll(small).limit(1).count()
        links = small
        if not changed:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b"), F.col("b")).distinct())
