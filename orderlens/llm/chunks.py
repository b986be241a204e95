"""Exchange of hashed keys between chunks of documents.

To find out which windows of text occur in more than one document, documents
are dealt into chunks by a hash of their id and text.  A chunk sends each of its distinct
keys once, to the bucket that holds that range of keys; the bucket answers with
the keys that matter to the chunk.  A key that half the corpus shares so costs
one entry per chunk, not one per document, and texts are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = "bucket int, chunk int, keys array<bigint>, docs array<bigint>, ties array<bigint>"
ANSWERS = "chunk int, keys array<bigint>"
#: Stands for a NULL id: such rows form one document after all others.
NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Chunked:
    """Documents as (chunk, id, tie, text, row): `tie` orders texts with one id, `row` keeps every column but the text."""

    docs: DataFrame
    chunks: int
    buckets: int


def into_chunks(docs: DataFrame, *, id_col: str, text_col: str, chunk_bytes: int, bucket_bytes: int) -> Chunked:
    """Deal documents into chunks of about `chunk_bytes`; keys of `bucket_bytes` of text share a bucket."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    chunks = -(-size // chunk_bytes) or 1
    rest = [F.col(c) for c in docs.columns if c != text_col]
    dealt = docs.select(F.pmod(F.xxhash64(id_col, text_col), F.lit(chunks)).cast("int").alias("chunk"),
                        F.coalesce(F.col(id_col).cast("bigint"), F.lit(int(NO_ID))).alias("id"),
                        F.xxhash64(text_col).alias("tie"), F.col(text_col).alias("text"), F.struct(*rest).alias("row"))
    return Chunked(dealt, chunks, -(-size // bucket_bytes) or 1)


def in_order(table: pa.Table) -> pa.Table:
    """Documents of a chunk by id, then hash of the text, so that every run and every bucket orders them alike."""
    return table.select(["chunk", "id", "tie", "text", "row"]).take(
        pc.sort_indices(table.select(["id", "tie", "text"]), [(c, "ascending") for c in ("id", "tie", "text")]))


def lists(parts: list[np.ndarray]) -> pa.Array:
    sizes = np.r_[0, np.cumsum([len(p) for p in parts])].astype(np.int32)
    values = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(sizes), pa.array(values.view(np.int64)))


def flat(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks] or [np.zeros(0, np.int64)])


def even_range(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each 64-bit hash, if all buckets hold equally wide ranges."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def key_rows(chunk: int, keys: np.ndarray, docs: np.ndarray | None, buckets: int, ties: np.ndarray | None = None) -> pa.Table:
    """Distinct sorted 64-bit keys, and id and tie of the first document of each, as one row for each bucket that gets any."""
    filled, starts = np.unique(even_range(keys, buckets), return_index=True)
    ends = pa.array(np.r_[starts, len(keys)].astype(np.int32))
    none = pa.array([[]] * len(filled), pa.list_(pa.int64()))
    pick = lambda x: none if x is None else pa.ListArray.from_arrays(ends, pa.array(x.view(np.int64)))
    return pa.table({"bucket": pa.array(filled, pa.int32()), "chunk": pa.array(np.full(len(filled), chunk), pa.int32()),
                     "keys": pick(keys), "docs": pick(docs), "ties": pick(ties)})


def answer(table: pa.Table, choose: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> pa.Table:
    """Rows (chunk, keys): the keys that `choose` picks among those of one bucket, for the chunks that sent them."""
    keys, docs, ties = flat(table["keys"]).view(np.uint64), flat(table["docs"]), flat(table["ties"])
    sizes = pc.list_value_length(table["keys"]).to_numpy()
    wanted = choose(keys, docs, ties)
    parts = [k[w].view(np.int64) for k, w in zip(*(np.split(x, np.cumsum(sizes)[:-1]) for x in (keys, wanted)), strict=True)]
    filled = [i for i, p in enumerate(parts) if len(p)]
    return pa.table({"chunk": table["chunk"].combine_chunks().take(pa.array(filled, pa.int64())),
                     "keys": lists([parts[i] for i in filled])})


def in_other_chunks(keys: np.ndarray, *_: np.ndarray) -> np.ndarray:
    """Keys that more than one chunk has sent."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), bool)
    found[order] = np.r_[same, False][: len(keys)] | np.r_[False, same][: len(keys)]
    return found


def in_earlier_chunks(keys: np.ndarray, docs: np.ndarray, ties: np.ndarray) -> np.ndarray:
    """Keys that another chunk has sent with an earlier document."""
    order = np.lexsort((ties, docs, keys))
    found = np.zeros(len(keys), bool)
    found[order[1:]] = keys[order][1:] == keys[order][:-1]
    return found


def ask(keys: DataFrame, choose: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Rows (chunk, keys): the keys of each chunk that `choose` picks among all keys of their bucket."""
    return keys.groupBy("bucket").applyInArrow(lambda table: answer(table, choose), ANSWERS)


def member(values: np.ndarray, answers: pa.Table) -> np.ndarray:
    """Which values are among the answered keys."""
    known = np.sort(flat(answers["keys"]).view(np.uint64))
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values
