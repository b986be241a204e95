"""Removal of repeated passages, found through difference-cover anchors.

The places 0, 1, 3 and 9 modulo 13 form a difference cover: whatever the places
of two equal windows of 20 words, some shift below 13 brings both onto the cover.
So only runs of 8 words at cover places are hashed and compared across the
corpus; a window is looked at further only if it holds a run that another chunk
of documents has too, and then as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import chunks
from orderlens.llm.tokens import Words, covered

PERIOD, COVER = 13, (0, 1, 3, 9)


def anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the runs at cover places, counted from the start of each document."""
    starts, hashes = words.windows(window - PERIOD + 1)
    place = (starts - words.first[words.rows[starts]]) % PERIOD
    on = np.isin(place, COVER)
    return starts[on], hashes[on]


def candidates(words: Words, shared: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that hold an anchor shared with another chunk: first words and hashes."""
    at, hashes = anchors(words, window)
    at = at[chunks.member(hashes, shared)]
    near = covered(len(words.hashes), np.maximum(at - (PERIOD - 1), 0), at + 1)
    starts, hashes = words.windows(window)
    return starts[near[starts]], hashes[near[starts]]


def without(words: Words, removed: np.ndarray) -> pa.Array:
    """The texts without the removed words; a text that loses none stays as it is, others get single spaces."""
    rows = len(words.offsets) - 1
    touched = np.bincount(words.rows[removed], minlength=rows) > 0
    kept = ~removed
    keep = np.repeat(~touched, np.diff(words.offsets))
    kept_words = np.flatnonzero(kept & touched[words.rows])
    keep |= covered(len(words.data), words.starts[kept_words], words.ends[kept_words])
    # A kept word that another one follows in its text brings one space along.
    followed = kept_words[:-1][words.rows[kept_words[:-1]] == words.rows[kept_words[1:]]]
    data = words.data.copy()
    data[words.ends[followed]] = 0x20
    keep[words.ends[followed]] = True
    offsets = np.r_[np.int32(0), np.cumsum(keep, dtype=np.int32)][words.offsets]
    return pa.Array.from_buffers(pa.large_string(), rows, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[keep])])


def remove_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", window: int = 20,
                   chunk_bytes: int = 4 << 20, bucket_bytes: int = 16 << 20) -> DataFrame:
    """Cut every word covered by a window of words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id or before in the same one; a
    window is judged on the input.  Returns `row` (a struct of all columns but
    the text), `text` (what is left), `n_words` and `n_removed` for each row of
    `docs`.  Whole texts are read.  NULL texts stay NULL and have no words; rows
    without an id count as one last document; of rows with the same id, the
    text with the smaller hash comes first, so a repeated row loses its repeated
    windows.  An empty table gives an empty result.  Memory per task follows
    `chunk_bytes`, the longest text, or all copies of a row with the same id and text.
    """
    if window < PERIOD:
        raise ValueError(f"window must have at least {PERIOD} words")
    dealt = chunks.into_chunks(docs, id_col=id_col, text_col=text_col, chunk_bytes=chunk_bytes, bucket_bytes=bucket_bytes)
    groups, buckets = dealt.docs.groupBy("chunk"), dealt.buckets

    def send_anchors(table: pa.Table) -> pa.Table:
        _, hashes = anchors(Words(table["text"].combine_chunks()), window)
        return chunks.key_rows(table["chunk"][0].as_py(), np.unique(hashes), None, buckets)

    def send_windows(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not len(table) or not len(shared):
            return chunks.key_rows(0, np.zeros(0, np.uint64), None, buckets)
        table = chunks.in_order(table)
        words = Words(table["text"].combine_chunks())
        starts, hashes = candidates(words, shared, window)
        keys, first = np.unique(hashes, return_index=True)
        ids, ties = (table[c].to_numpy()[words.rows[starts[first]]] for c in ("id", "tie"))
        return chunks.key_rows(table["chunk"][0].as_py(), keys, ids, buckets, ties)

    def cut(table: pa.Table, earlier: pa.Table) -> pa.Table:
        table = chunks.in_order(table)
        words = Words(table["text"].combine_chunks())
        starts, hashes = words.windows(window)
        repeated = np.ones(len(starts), bool)
        repeated[np.unique(hashes, return_index=True)[1]] = False
        repeated |= chunks.member(hashes, earlier)
        removed = covered(len(words.hashes), starts[repeated], starts[repeated] + window)
        count = lambda rows: pa.array(np.bincount(rows, minlength=len(table)))
        text = pc.if_else(table["text"].combine_chunks().is_valid(), without(words, removed).cast(pa.string()), None)
        return pa.table({"row": table["row"], "text": text, "n_words": count(words.rows), "n_removed": count(words.rows[removed])})

    shared = chunks.ask(groups.applyInArrow(send_anchors, chunks.KEYS), chunks.in_other_chunks)
    windows = groups.cogroup(shared.groupBy("chunk")).applyInArrow(send_windows, chunks.KEYS)
    earlier = chunks.ask(windows, chunks.in_earlier_chunks)
    kind = dealt.docs.schema["row"].dataType.simpleString()
    return groups.cogroup(earlier.groupBy("chunk")).applyInArrow(
        cut, f"row {kind}, text string, n_words bigint, n_removed bigint")


def one_spaced(text):
    """The words of a text joined by one space."""
    return F.array_join(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), ""), " ")
