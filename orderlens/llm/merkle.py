"""A Merkle manifest: a digest of the dataset, and for each document the proof that it belongs to it.

Documents are leaves of one tree per part (such as a language), in the order of
their ids; the roots of the parts are the leaves of one more tree.  A tree is cut into
aligned blocks that are hashed on their own.  Then the blocks swap roots like the wings
of a butterfly: in each round, groups of a fixed number of blocks that differ in one
digit of their place exchange what they know, and every block hashes the
ancestors for itself.  After the last round each block knows the root and the
upper part of its documents' proofs, and nothing has to be sent down again.
"""

from __future__ import annotations

import functools
import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.components import cut_lineage

#: Siblings on one level of a proof, those before and those after the node, as joined digests.
PROOF = "array<struct<before:string,after:string>>"


def row_digest(*fields: Column | str) -> Column:
    """Hexadecimal SHA-256 of a row: `-` for each NULL field, else its length in UTF-8 bytes, a colon and its text."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it equals the manifest's only for the leaf that was proven."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """Hexadecimal SHA-256 of all siblings of a proof, from the leaf up, from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


@dataclass(frozen=True)
class Shape:
    """Children per node, levels that a block of leaves spans, and levels that one exchange of blocks spans."""

    fanout: int
    block_levels: int
    round_levels: int

    @functools.cached_property
    def block(self) -> int:
        return self.fanout ** self.block_levels

    @functools.cached_property
    def group(self) -> int:
        return self.fanout ** self.round_levels


def climb(nodes: list[str], fanout: int, levels: int | None) -> list[list[str]]:
    """The nodes and their ancestors, level by level: `levels` levels up, or up to the root."""
    tree = [nodes]
    while len(tree) <= levels if levels is not None else len(tree[-1]) > 1:
        below = tree[-1]
        tree.append([hashlib.sha256("".join(below[i: i + fanout]).encode()).hexdigest() for i in range(0, len(below), fanout)])
    return tree


def siblings(tree: list[list[str]], place: int, fanout: int) -> list[dict[str, str]]:
    """The proof of one node within these levels."""
    proof = []
    for level in tree[:-1]:
        start = place - place % fanout
        proof.append({"before": "".join(level[start: place]), "after": "".join(level[place + 1: start + fanout])})
        place //= fanout
    return proof


def ranked(nodes: DataFrame, *order: str) -> DataFrame:
    """`nodes` with their `place` within their `tree`, counted from zero in the order of the columns `order`.

    Rows are sorted in ranges; only the number of rows per range and tree is summed up
    across them.
    """
    in_ranges = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # The number of a row within its range is in the lower 33 bits.
    rows = cut_lineage(in_ranges.withColumn("number", F.monotonically_increasing_id()).withColumn("range", F.shiftright("number", 33)))
    ranges = rows.groupBy("tree", "range").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.select("tree", "range", (F.col("first") - F.coalesce(before, F.lit(0))).alias("zero"))
    return rows.join(starts, ["tree", "range"]).withColumn("place", F.col("number") - F.col("zero")).drop("number", "range", "zero")


def exchange(blocks: DataFrame, shape: Shape, done: int) -> DataFrame:
    """One round: blocks that differ in one digit of their number swap roots.

    A block holds the root of the aligned run of `done` blocks that it is in.  Of
    each of the `group` runs that meet, the blocks at the same place in their run form a group.
    The last run may be short; its blocks then stand in for the missing ones too.
    """
    run, lane = F.floor(F.col("number") / done), F.col("number") % done
    size = F.least(F.lit(done), F.col("blocks") - run * done)
    lanes = F.explode(F.sequence(lane, F.lit(done - 1), size))
    met = blocks.select("*", lanes.alias("lane"), run.alias("run")).withColumn("meeting", F.floor(F.col("run") / shape.group))

    names = blocks.columns
    arrow = pa.schema([(name, ARROW[name]) for name in names])

    def swap(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["run"])
        last = -(-rows[0]["blocks"] // done) <= shape.group
        tree = climb([r["root"] for r in rows], shape.fanout, None if last else shape.round_levels)
        own = [(i, r) for i, r in enumerate(rows) if r["lane"] == r["number"] % done]
        return pa.Table.from_pylist([{c: r[c] for c in names} | {
            "root": tree[-1][0], "proof": r["proof"] + siblings(tree, i, shape.fanout)} for i, r in own], arrow)

    return met.groupBy("tree", "meeting", "lane").applyInArrow(swap, blocks.schema)


LEVELS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
ARROW = {"tree": pa.string(), "number": pa.int64(), "blocks": pa.int64(), "root": pa.string(), "proof": LEVELS}


def grow(nodes: DataFrame, shape: Shape, *order: str) -> tuple[DataFrame, DataFrame]:
    """`nodes` (tree, digest, more) with the `root` of their tree and their `proof` in it; and the root of each tree."""
    placed = ranked(nodes, *order, "digest").withColumn("number", F.floor(F.col("place") / shape.block))
    sizes = placed.groupBy("tree").agg((F.max("number") + 1).alias("blocks"))
    placed = cut_lineage(placed.join(sizes, "tree"))

    names = nodes.columns

    def leaves(table: pa.Table) -> tuple[pa.Table, list[list[str]]]:
        table = table.sort_by("place")
        alone = not len(table) or table["blocks"][0].as_py() == 1
        return table, climb(table["digest"].to_pylist(), shape.fanout, None if alone else shape.block_levels)

    def top(table: pa.Table) -> pa.Table:
        table, tree = leaves(table)
        first = table.slice(0, 1).select(["tree", "number", "blocks"])
        return first.append_column("root", pa.array(tree[-1])).append_column("proof", pa.array([[]], LEVELS))

    def prove(table: pa.Table, upper: pa.Table) -> pa.Table:
        table, tree = leaves(table)
        above = upper["proof"][0].as_py()
        proofs = pa.array([siblings(tree, i, shape.fanout) + above for i in range(len(table))], LEVELS)
        root = pa.array([upper["root"][0].as_py()] * len(table), pa.string())
        return table.select(names).append_column("root", root).append_column("proof", proofs)

    by_block = placed.groupBy("tree", "number")
    blocks = cut_lineage(by_block.applyInArrow(top, f"tree string, number bigint, blocks bigint, root string, proof {PROOF}"))
    most, done = blocks.agg(F.max("blocks")).first()[0] or 0, 1
    while done < most:
        open_trees = F.col("blocks") > done
        blocks = cut_lineage(exchange(blocks.where(open_trees), shape, done).union(blocks.where(~open_trees)))
        done *= shape.group
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    proven = by_block.cogroup(blocks.groupBy("tree", "number")).applyInArrow(prove, f"{kinds}, root string, proof {PROOF}")
    return proven, blocks.groupBy("tree").agg(F.min("root").alias("root"))


def build_manifest(leaves: DataFrame, *, part_col: str = "lang", id_col: str = "doc_id", leaf_col: str = "leaf", fanout: int = 2,
                   block_levels: int = 12, round_levels: int = 6) -> DataFrame:
    """Rows (row, subroot, root, proof): each row of `leaves` as a struct, its part's root, the root of all, and its proof.

    `leaf_col` holds the rows' digests, see :func:`row_digest`.  While a tree has several nodes,
    each run of `fanout` of them (the last may be shorter) becomes the digest of their joined digests.  Parts are ordered by the
    bytes of their name, the missing one first; leaves by id, those without one first,
    then by digest.  Repeated rows are leaves of their own.  An empty table gives an empty result.
    `fold(leaf, proof)` gives the root for untouched rows only.

    A block has `fanout ** block_levels` leaves, which is what one task holds at a time.
    """
    shape = Shape(fanout, block_levels, round_levels)
    # A missing part sorts before the empty one.
    tree = F.coalesce(F.concat(F.lit("1"), F.col(part_col).cast("string")), F.lit("0"))
    nodes = leaves.select(tree.alias("tree"), F.col(leaf_col).alias("digest"), F.col(id_col).alias("id"), F.struct("*").alias("row"))
    documents, parts = grow(cut_lineage(nodes), shape, "id")
    whole, _ = grow(parts.select(F.lit("").alias("tree"), F.col("root").alias("digest"), F.col("tree").alias("part")), shape, "part")
    above = whole.select(F.col("part").alias("tree"), F.col("root").alias("whole"), F.col("proof").alias("upper"))
    return documents.join(above, "tree").select(
        "row", F.col("root").alias("subroot"), F.col("whole").alias("root"), F.concat("proof", "upper").alias("proof"))
