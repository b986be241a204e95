"""Near-duplicate groups of embedding vectors, by graphs that each shard builds and every vector searches."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm import small_worlds
from orderlens.llm.components import connected_components, cut_lineage

#: What scores in single precision may lack; links are verified in double precision.
SLACK = 1e-5
#: Queries of a task whose results are compared with all vectors of the shard.
AUDITED = 256


@F.pandas_udf(T.BinaryType())
def unit_vector(vectors: pd.Series) -> pd.Series:
    """The vector at length one, as doubles; NULL if it is missing, empty, zero or not finite throughout."""

    def pack(vector) -> bytes | None:
        v = np.asarray([] if vector is None else vector, float)
        largest = np.abs(v).max(initial=0)
        if not 0 < largest < np.inf:  # neither does NaN lie between
            return None
        v = v / largest
        return (v / np.linalg.norm(v)).tobytes()

    return vectors.map(pack)


class Groups:
    """Disjoint sets of numbers, each named by its smallest one."""

    def __init__(self, size: int) -> None:
        self.parents = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.parents[a], self.parents[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.parents, np.maximum(a, b), np.minimum(a, b))
            while (self.parents[self.parents] != self.parents).any():
                self.parents = self.parents[self.parents]


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Packed vectors as rows."""
    return np.frombuffer(b"".join(column.to_pylist()), float).reshape(len(column), -1)


def compare_all(vectors: np.ndarray, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    return np.nonzero(queries @ vectors.T >= least)


def found_by_beam(graph: small_worlds.Graph, queries: np.ndarray, least: float, beam: int):
    """Pairs (query, place) scored `least` or more, some queries at a time.

    A beam that such vectors fill may have missed others, so it is widened; one
    as wide as a quarter of the shard gives way to a comparison with all of it.
    """
    waiting = np.arange(len(queries))
    while len(waiting):
        scored = len(graph.vectors) if 4 * beam >= len(graph.vectors) else max(beam, len(graph.vectors) // 8)
        size, full = max(16, small_worlds.SEEN_BYTES // (16 * scored)), []
        for at in range(0, len(waiting), size):
            part = waiting[at: at + size]
            if 4 * beam >= len(graph.vectors):
                row, place = compare_all(graph.vectors, queries[part], least)
            else:
                places, scores = small_worlds.search(graph, queries[part], beam)
                wider = scores[:, -1] >= least
                full.append(part[wider])
                row, column = np.nonzero((scores >= least) & ~wider[:, None])
                place = places[row, column]
            yield part[row], place
        waiting, beam = np.concatenate([np.zeros(0, int), *full]), 4 * beam


def audited_beam(graph: small_worlds.Graph, queries: np.ndarray, least: float, beam: int, recall: float) -> int:
    """The beam with which a sample of the queries finds enough of what a comparison with all vectors finds."""
    sample = queries[:: max(1, len(queries) // AUDITED)]
    truth = sum(len(compare_all(graph.vectors, part, least)[0]) for part in np.array_split(sample, 8))
    while 4 * beam < len(graph.vectors) and sum(len(q) for q, _ in found_by_beam(graph, sample, least, beam)) < recall * truth:
        beam *= 2
    return beam


def group_near_vectors(table: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = 0.9,
                       recall: float = 0.99, beam: int = 16, min_shards: int = 4, shard_rows: int = 1 << 16,
                       query_rows: int = 1 << 15) -> DataFrame:
    """Rows (id, n_links, component): the rows within `min_cosine` of each row, and the smallest id that links lead to.

    Every vector is sought in every shard, and each link found is verified in double precision.
    Beams are widened until audits in each task reach `recall`.  Vectors that
    are NULL, empty, zero or not finite link with nothing, nor do vectors of different
    lengths.  Equal vectors are sought once and link with each other.  Rows without an id take part; a
    group of only such rows has component NULL.  An empty table gives an empty result.

    A task holds the graph of `shard_rows` vectors and `query_rows` queries.  Graphs
    travel as one row per vector with its links, so no row grows with the shard.
    """
    rows = cut_lineage(table.select(F.col(id_col).alias("id"), unit_vector(F.col(vector_col)).alias("vector")))
    known = rows.where("vector IS NOT NULL")
    distinct = cut_lineage(known.groupBy("vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
                           .withColumn("node", F.monotonically_increasing_id()))
    n = distinct.count()
    shards, blocks = max(min_shards, -(-n // shard_rows)), max(1, -(-n // query_rows))
    length, deal = F.octet_length("vector").alias("length"), lambda parts, seed: F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(parts)).cast("int")

    def build(part: pa.Table) -> pa.Table:
        part = part.sort_by("node")
        links = small_worlds.links_of_each(small_worlds.build(matrix(part["vector"]).astype(np.float32)))
        return part.append_column("place", pa.array(np.arange(len(part), dtype=np.int32))).append_column("links", pa.array(links, pa.binary()))

    def seek(queries: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(queries) or not len(shard):
            return pa.table({"node": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "to": pa.array([], pa.int64())})
        shard = shard.sort_by("place")
        vectors, nodes, copies = matrix(shard["vector"]), shard["node"].to_numpy(), shard["copies"].to_numpy()
        graph = small_worlds.from_links(vectors.astype(np.float32), shard["links"].to_pylist())
        exact, names = matrix(queries["vector"]), queries["node"].to_numpy()
        wanted, least = exact.astype(np.float32), np.float32(min_cosine - SLACK)
        links, groups = np.zeros(len(names), np.int64), Groups(len(names) + len(nodes))
        for query, place in found_by_beam(graph, wanted, least, audited_beam(graph, wanted, least, beam, recall)):
            for at in range(0, len(query), 1 << 16):
                q, p = query[at: at + (1 << 16)], place[at: at + (1 << 16)]
                near = (np.einsum("ij,ij->i", exact[q], vectors[p]) >= min_cosine) & (names[q] != nodes[p])
                np.add.at(links, q[near], copies[p[near]])
                groups.join(q[near], len(names) + p[near])
        # Enough links to hold each group together, not all of them.
        every = np.r_[names, nodes]
        kept = np.flatnonzero((groups.parents != np.arange(len(every))) | (np.r_[links, np.zeros(len(nodes), np.int64)] > 0))
        return pa.table({"node": every[kept], "links": np.r_[links, np.zeros(len(nodes), np.int64)][kept], "to": every[groups.parents[kept]]})

    graphs = cut_lineage(distinct.select("node", "vector", "copies", length, deal(shards, 1).alias("shard"))
                         .groupBy("length", "shard").applyInArrow(build, "node bigint, vector binary, copies bigint, length int, shard int, place int, links binary"))
    queries = distinct.select("node", "vector", length, deal(blocks, 2).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    everywhere = graphs.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    keys = ["length", "shard", "block"]
    found = cut_lineage(queries.groupBy(*keys).cogroup(everywhere.groupBy(*keys)).applyInArrow(seek, "node bigint, links bigint, to bigint"))

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    members = connected_components(found.select(F.col("node").alias("a"), F.col("to").alias("b")))
    grouped = (distinct.join(links, "node", "left").join(members, "node", "left")
               .select("vector", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("group")))
    firsts = grouped.groupBy("group").agg(F.min("first").alias("component"))
    named = grouped.join(firsts, "group").select("vector", "n_links", "component")
    alone = rows.where("vector IS NULL").select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component"))
    return known.join(named, "vector").select("id", "n_links", "component").union(alone)
