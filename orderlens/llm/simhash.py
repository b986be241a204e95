"""Near-duplicate groups by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most three bits have a half in which
they differ in at most one.  Each distinct fingerprint is therefore filed 64
times: once per half and per bit of that half, with the bit blanked.  Linked
fingerprints meet under at least one such key, where their distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components, cut_lineage

SEED = 42
#: Prints under one key that are compared without sorting them first.
MANY = 500
#: Rows (byte value) by columns (bit of the byte, lowest first).
BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: bytes, size: int) -> int:
    """Majority vote of the hashes of all runs of `size` words, lower-cased; zero without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    view, digest = memoryview(joined), xxhash.xxh64_intdigest
    hashes = np.array([digest(view[a:b], SEED) for a, b in zip(starts, ends.tolist()[size - 1:] or [len(joined)])], "<u8")
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + 256 * np.arange(8)).ravel(), minlength=2048).reshape(8, 256)
    ones = (seen @ BITS).ravel() * 2 > len(hashes)
    return int(np.packbits(ones, bitorder="little").view("<u8")[0])


def fingerprint_column(size: int) -> Column:
    @F.pandas_udf("bigint")
    def of_texts(texts):
        return texts.map(lambda t: np.uint64(fingerprint((t or "").encode(), size)).astype(np.int64).item()).astype("int64")

    return of_texts


def near_links(prints: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links that connect all prints within reach of each other; each print leaves the search once it is reached.

    Prints under one key share most of a half.  Where there are many, only those are
    compared that have one of the four bytes of the other half in common, as near ones must.
    """
    if len(prints) > MANY:
        links = []
        half = max((prints & 0xFFFFFFFF, prints >> 32), key=lambda h: len(np.unique(h)))
        for byte in ((half >> shift) & 0xFF for shift in (0, 8, 16, 24)):
            order = np.argsort(byte, kind="stable")
            runs = np.split(prints[order], np.flatnonzero(np.diff(byte[order])) + 1)
            links += [link for run in runs for link in near_links_among(run, bits)]
        return links
    return near_links_among(prints, bits)


def near_links_among(prints: np.ndarray, bits: int) -> list[tuple[int, int]]:
    links, rest = [], prints
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            near = np.bitwise_count(rest ^ queue[-1]) <= bits
            at, found = queue.pop(), rest[near]
            links += [(at, x) for x in found]
            queue += list(found)
            rest = rest[~near]
    return links


def link_runs(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Links between prints with the same key; rows come sorted by key, and a key may span batches."""
    kept_keys, kept_prints = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
        sizes = np.diff(np.r_[starts, len(keys)])
        pairs = starts[sizes == 2]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= bits]
        found = {*zip(prints[pairs].tolist(), prints[pairs + 1].tolist(), strict=True)}
        done = set()
        for at, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
            run = prints[at: at + size]
            if (seen := hash(run.tobytes())) not in done:
                done.add(seen)
                found.update((int(a), int(b)) for a, b in near_links(run, bits))
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    for batch in batches:
        keys = np.r_[kept_keys, batch["key"].to_numpy()]
        prints = np.r_[kept_prints, batch["print"].to_numpy()]
        last = np.searchsorted(keys, keys[-1]) if len(keys) else 0
        kept_keys, kept_prints = keys[last:], prints[last:]
        yield links(keys[:last], prints[:last])
    yield links(kept_keys, kept_prints)


def variants() -> Column:
    """The 64 keys of a print: a half with one bit blanked, and which half and bit that was."""
    keys = []
    for half in range(2):
        part = F.shiftrightunsigned("print", 32 * half).bitwiseAND(F.lit(0xFFFFFFFF))
        for bit in range(32):
            low = part.bitwiseAND(F.lit((1 << bit) - 1))
            high = F.shiftright(part, bit + 1)
            # 31 bits remain; six more name the half and the bit.
            keys.append(F.shiftleft(F.shiftleft(high, bit).bitwiseOR(low), 6).bitwiseOR(F.lit(32 * half + bit).cast("bigint")))
    return F.array(*keys)


def linked_prints(prints: DataFrame, name: str, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Rows (print, group) of all distinct prints, and rows (group, first) with the smallest `name` in each group."""
    distinct = prints.groupBy("print").agg(F.min(name).alias("first"))
    # Spread again, as Spark would merge the small partitions before each print becomes 64 rows.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = (distinct.select("print").repartition(tasks, "print").select("print", F.explode(variants()).alias("key"))
             .repartition("key").sortWithinPartitions("key", "print"))
    links = keyed.mapInArrow(lambda batches: link_runs(batches, max_bits), "a bigint, b bigint").distinct()
    members = connected_components(links).withColumnRenamed("node", "print")
    known = distinct.join(members, "print", "left").select("print", "first", F.coalesce("component", "print").alias("group"))
    return known.select("print", "group"), known.groupBy("group").agg(F.min("first").alias("first"))


def first_of_each_group(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                        max_bits: int = 3) -> DataFrame:
    """One row of `docs` for each group of near-duplicates: that with the smallest id, then the smallest hash of all columns.

    Rows without an id come last, so one of them stays only if its whole group has none.
    """
    row_hash = F.xxhash64(*docs.columns)
    name = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), row_hash.alias("hash"))
    prints = cut_lineage(docs.select(name.alias("name"), fingerprint_column(shingle)(F.col(text_col)).alias("print")))
    first = linked_prints(prints, "name", max_bits)[1].select(F.col("first.id").alias("_id"), F.col("first.hash").alias("_hash"))
    chosen = (row_hash == F.col("_hash")) & F.col(id_col).eqNullSafe(F.col("_id"))
    return docs.join(first, chosen, "left_semi").dropDuplicates()


def group_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                          max_bits: int = 3) -> DataFrame:
    """Rows (id, fingerprint, component): the fingerprint of each row and the smallest id of its group.

    A group holds all rows that a chain of links reaches, each link between
    fingerprints at most `max_bits` (three or fewer) bits apart.  Whole texts are
    hashed.  NULL, empty and blank texts have fingerprint zero and group like any
    other; repeated rows share a fingerprint; rows without an id take part, and a
    group of only such rows has component NULL.  An empty table gives an empty result.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3")
    prints = cut_lineage(docs.select(F.col(id_col).alias("id"), fingerprint_column(shingle)(F.col(text_col)).alias("print")))
    known, firsts = linked_prints(prints, "id", max_bits)
    return (prints.join(known.join(firsts, "group").select("print", F.col("first").alias("component")), "print")
            .select("id", F.col("print").alias("fingerprint"), "component"))
