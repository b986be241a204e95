"""Removal of byte strings that an earlier document has, by sorting suffixes.

A suffix is cut off after 50 bytes, the shortest string that counts.  Its leading
token is the run of 16 bytes with the smallest hash in it, so equal strings have
equal leading tokens, and neighbouring suffixes mostly share one and travel together.
Only tokens that several documents have can lead repeated strings.  Splitters taken
from a sample of the suffixes cut the order of tokens into ranges of about equal
size; each range sorts its suffixes and compares neighbours.  Every frequent token is
itself a splitter, or several; its suffixes are dealt one by one over the ranges on
both sides, so that none has to hold them all and equal ones still meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import chunks
from orderlens.llm.tokens import BYTE_CODES, PIECE, hashes_between, mix, running_sums, span_hashes, text_bytes

TOKEN = 16
#: Suffixes in a block share one leading token and one mask of 63 bits.
BLOCK = 63
MARKS = "bucket int, chunk int, marks array<int>"
BLOCKS = "bucket int, chunk int, blocks array<bigint>, docs array<bigint>, texts array<binary>"
#: Blocks whose single suffixes are listed at a time.
PART = 1 << 12
#: One text in so many is sampled for the splitters.
SAMPLED = 64


def each(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of these sizes the run of every member, and its place there."""
    runs = np.repeat(np.arange(len(sizes)), sizes)
    return runs, np.arange(len(runs)) - (np.cumsum(sizes) - sizes)[runs]


def slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """data[start: start + size] for every pair, gathered some at a time."""
    offsets = np.r_[0, np.cumsum(sizes)].astype(np.int32)
    out = np.empty(offsets[-1], np.uint8)
    for at in range(0, len(starts), PART):
        run, place = each(sizes[at: at + PART])
        out[offsets[at]: offsets[min(at + PART, len(starts))]] = data[starts[at: at + PART][run] + place]
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(out)])


class Suffixes:
    """Blocks of neighbouring suffixes of a column of texts that share a leading token."""

    def __init__(self, texts: pa.Array, length: int) -> None:
        self.data, self.offsets = text_bytes(texts)
        self.length = length
        # Some texts at a time, as every byte needs several numbers while blocks are sought.
        cuts = np.unique(np.searchsorted(self.offsets, np.arange(0, len(self.data) + PIECE, PIECE)).clip(max=len(self.offsets) - 1))
        found = [self.blocks(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True)] or [[np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.uint64)] * 2]
        self.starts, self.sizes, self.tokens, self.names = (np.concatenate(x) for x in zip(*found, strict=True))
        self.rows = np.searchsorted(self.offsets, self.starts, side="right") - 1
        self.alone = np.zeros(len(self.names), bool)

    def blocks(self, first: int, last: int) -> tuple[np.ndarray, ...]:
        """Starts, sizes, tokens and names of the blocks of a range of texts."""
        length, offsets = self.length, self.offsets[first: last + 1] - self.offsets[first]
        sums = running_sums(BYTE_CODES[self.data[self.offsets[first]: self.offsets[last]]])
        places = max(0, len(sums) - TOKEN)
        low = hashes_between(sums, slice(0, places), slice(TOKEN, TOKEN + places))
        span, reach = 1, length - TOKEN + 1
        while span < reach:
            step = min(span, reach - span)
            low = np.minimum(low[:-step], low[step:]) if len(low) > step else low[:0]
            span += step
        # Whole suffixes start anywhere but in the last bytes of a text; a block ends where they or the token do.
        whole = np.maximum(np.diff(offsets) - length + 1, 0)
        inside = np.repeat(np.tile([True, False], len(whole)), np.c_[whole, np.diff(offsets) - whole].ravel())[: len(low)]
        edge = np.r_[True, (low[1:] != low[:-1]) | (inside[1:] != inside[:-1]), True]
        new = np.flatnonzero(inside & edge[:-1][: len(low)])
        sizes = np.flatnonzero(inside & edge[1:][: len(low)]) + 1 - new
        block, part = each(-(-sizes // BLOCK))
        starts = new[block] + part * BLOCK
        sizes = np.minimum(sizes[block] - part * BLOCK, BLOCK)
        return starts + self.offsets[first], sizes, low[starts], hashes_between(sums, starts, starts + sizes + length - 1)

    def split(self, ranges: Ranges) -> None:
        """Make each suffix whose token several ranges hold a block of its own."""
        alone = ranges.divided(self.tokens)
        if not alone.any():
            return
        block, place = each(np.where(alone, self.sizes, 1))
        self.alone, self.starts = alone[block], self.starts[block] + place
        self.rows, self.tokens, self.names = self.rows[block], self.tokens[block], self.names[block]
        self.sizes = np.where(self.alone, 1, self.sizes[block])
        starts = self.starts[self.alone]
        self.names[self.alone] = span_hashes(self.data, starts, starts + self.length, BYTE_CODES)


def order_of(tokens: np.ndarray) -> np.ndarray:
    """The place of tokens in the order of ranges: 52 bits, which percentiles keep exact.

    Leading tokens have small hashes; mixed once more, they spread.
    """
    return (mix(tokens) >> np.uint64(12)).view(np.int64)


class Ranges:
    """Ranges of leading tokens between sorted splitters."""

    def __init__(self, splitters: list[int]) -> None:
        self.splitters = np.array(splitters, np.int64)

    def around(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first and last range in which each token can stand."""
        return tuple(np.searchsorted(self.splitters, order_of(tokens), side) for side in ("left", "right"))

    def divided(self, tokens: np.ndarray) -> np.ndarray:
        """Tokens on which a splitter falls; all others have fewer suffixes than a range should."""
        first, last = self.around(tokens)
        return last > first

    def of(self, found: Suffixes) -> np.ndarray:
        """The range of each block; suffixes dealt one by one go by their own hash."""
        first, last = self.around(found.tokens)
        return np.where(found.alone, first + chunks.even_range(found.names, last - first + 1), first)


def sampled_ranges(docs: DataFrame, length: int, ranges: int, sampled: int) -> Ranges:
    """Splitters from the suffixes of one text in `sampled`; copies of a text count once, as they are shipped."""

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Suffixes(batch["text"], length)
            yield pa.RecordBatch.from_arrays([pa.array(order_of(found.tokens)), pa.array(found.names.view(np.int64))], ["token", "name"])

    if ranges < 2:
        return Ranges([])
    sample = docs.where(F.pmod("tie", F.lit(sampled)) == 0).select("text").mapInArrow(tokens, "token bigint, name bigint").distinct()
    shares = F.lit(np.arange(1, ranges) / ranges)
    return Ranges(sample.agg(F.percentile_approx("token", shares, max(10_000, 20 * ranges))).first()[0] or [])


def marks_of(tokens: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each token and 32 more bits of its hash: enough to tell most tokens of a bucket apart.

    Tokens taken for equal only cost a comparison.
    """
    spread = mix(tokens)
    return chunks.even_range(spread, buckets).astype(np.uint64) << np.uint64(32) | spread & np.uint64(0xFFFFFFFF)


def mark_rows(chunk: int, tokens: np.ndarray, buckets: int) -> pa.Table:
    """The marks of a chunk, one row per bucket."""
    marks = np.unique(marks_of(tokens, buckets))
    filled, starts = np.unique(marks >> np.uint64(32), return_index=True)
    lists = pa.ListArray.from_arrays(pa.array(np.r_[starts, len(marks)].astype(np.int32)), pa.array(marks.astype(np.uint32).view(np.int32)))
    return pa.table({"bucket": pa.array(filled.astype(np.int32)), "chunk": pa.array(np.full(len(filled), chunk), pa.int32()), "marks": lists})


def shared_marks(table: pa.Table) -> pa.Table:
    """Rows (chunk, keys): the marks of one bucket that several chunks have sent, with the bucket in front."""
    marks = table["marks"].combine_chunks()
    keys = marks.flatten().to_numpy().view(np.uint32).astype(np.int64) | table["bucket"][0].as_py() << 32
    sizes = np.r_[0, np.cumsum(pc.list_value_length(marks).to_numpy())].astype(np.int32)
    none = pa.array([[]] * len(table), pa.list_(pa.int64()))
    return chunks.answer(pa.table({"chunk": table["chunk"], "keys": pa.ListArray.from_arrays(pa.array(sizes), pa.array(keys)),
                                   "docs": none, "ties": none}), chunks.in_other_chunks)


def several_documents(tokens: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Tokens that more than one document of the chunk has."""
    order = np.lexsort((ids, tokens))
    t, d = tokens[order], ids[order]
    return np.unique(t[1:][(t[1:] == t[:-1]) & (d[1:] != d[:-1])])


def equal_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A number for each suffix, equal for equal ones: sorts eight bytes at a time, going on only where they tie."""
    groups, tied = np.zeros(len(starts), np.int32), np.arange(len(starts), dtype=np.int32)
    for depth in [*range(0, length - 7, 8), length - 8]:
        at, words = starts[tied] + depth, np.zeros(len(tied), np.uint64)
        for i in range(8):
            words = words << np.uint64(8) | data[at + i]
        order = np.lexsort((words, groups[tied])).astype(np.int32)
        g, w = groups[tied][order], words[order]
        new = np.r_[True, (g[1:] != g[:-1]) | (w[1:] != w[:-1])][: len(g)]
        first = np.maximum.accumulate(np.where(new, np.arange(len(g), dtype=np.int32), np.int32(0)))
        groups[tied[order]] = tied[order][first]
        alone = np.r_[new[1:], True][: len(g)] & new
        tied = np.sort(tied[order][~alone])
    return groups


def compare(table: pa.Table, length: int) -> pa.Table:
    """For each block the suffixes that a document before its own has: a mask, for blocks that have any.

    Suffixes dealt one by one come without text, as equal names settle them.
    """
    names, docs = chunks.flat(table["blocks"]), chunks.flat(table["docs"])
    data, offsets = text_bytes(pa.concat_arrays([c.flatten() for c in table["texts"].chunks]))
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    # Of equal blocks only the one of the first document is sorted; all its suffixes are earlier than the others'.
    order = np.lexsort((docs, names))
    chosen = order[np.r_[True, names[order][1:] != names[order][:-1]][: len(order)]]
    original = chosen[np.searchsorted(names[chosen], names)]
    block = np.repeat(chosen, sizes[chosen])
    place = np.arange(len(block)) - np.repeat(np.cumsum(sizes[chosen]) - sizes[chosen], sizes[chosen])
    same = equal_suffixes(data, offsets[block] + place, length)
    order = np.lexsort((docs[block], same))
    first = np.r_[True, same[order][1:] != same[order][:-1]][: len(order)]
    lowest = np.zeros(len(order), np.int64)
    lowest[order] = docs[block][order][np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
    earlier = lowest < docs[block]
    masks = np.zeros(len(names), np.int64)
    np.bitwise_or.at(masks, block[earlier], np.int64(1) << place[earlier])
    masks = np.where(docs > docs[original], (np.int64(1) << np.maximum(sizes, 1)) - 1, masks[original])
    owner = np.repeat(table["chunk"].to_numpy(), pc.list_value_length(table["blocks"]).to_numpy())
    hit = masks != 0
    return pa.table({"chunk": pa.array(owner[hit], pa.int32()), "block": pa.array(names[hit]), "mask": pa.array(masks[hit])})


def remove_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = 50,
                   chunk_bytes: int = 3 << 20, bucket_bytes: int = 1 << 20, sampled: int = SAMPLED) -> DataFrame:
    """Cut every byte covered by a string of `length` bytes that also starts in a document with a smaller id.

    Returns `row` (a struct of all columns but the text), `kept` (the bytes left),
    `n_bytes`, `n_removed` and `n_spans` (runs of removed bytes) for each row of
    `docs`.  Strings are judged on the input and never cross documents.  Whole
    texts are read.  NULL texts are empty; rows with equal ids, repeated ones
    included, count as one document and keep what they share; rows without an id
    count as one last document.  An empty table gives an empty result.  The
    suffixes of a token that leads more than `most_blocks` blocks are dealt one by one.
    """
    dealt = chunks.into_chunks(docs, id_col=id_col, text_col=text_col, chunk_bytes=chunk_bytes, bucket_bytes=bucket_bytes)
    groups, buckets = dealt.docs.groupBy("chunk"), dealt.buckets
    ranges = sampled_ranges(dealt.docs, length, buckets, sampled)

    def send_tokens(table: pa.Table) -> pa.Table:
        return mark_rows(table["chunk"][0].as_py(), Suffixes(table["text"].combine_chunks(), length).tokens, buckets)

    def send_blocks(table: pa.Table, shared: pa.Table) -> pa.Table:
        table = chunks.in_order(table)
        ids, found = table["id"].to_numpy(), Suffixes(table["text"].combine_chunks(), length)
        found.split(ranges)
        wanted = chunks.member(marks_of(found.tokens, buckets), shared) | np.isin(found.tokens, several_documents(found.tokens, ids[found.rows]))
        names, at = np.unique(found.names[wanted], return_index=True)
        at = np.flatnonzero(wanted)[at]
        bucket = ranges.of(found)[at]
        order = np.argsort(bucket, kind="stable")
        at, names, bucket = at[order], names[order], bucket[order]
        filled, starts = np.unique(bucket, return_index=True)
        sent = np.where(found.alone[at], 0, found.sizes[at] + length - 1)
        texts = slices(found.data, found.starts[at], sent)
        ends = pa.array(np.r_[starts, len(at)].astype(np.int32))
        in_lists = lambda values: pa.ListArray.from_arrays(ends, values)
        return pa.table({"bucket": pa.array(filled, pa.int32()), "chunk": pa.array(np.full(len(filled), table["chunk"][0].as_py() if len(table) else 0), pa.int32()),
                         "blocks": in_lists(pa.array(names.view(np.int64))), "docs": in_lists(pa.array(ids[found.rows[at]])), "texts": in_lists(texts)})

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = chunks.in_order(table)
        ids, found = table["id"].to_numpy(), Suffixes(table["text"].combine_chunks(), length)
        found.split(ranges)
        # The answer holds for the first document with a block; what that has, all later ones repeat.
        _, first, same = np.unique(found.names, return_index=True, return_inverse=True)
        later = ids[found.rows] > ids[found.rows[first]][same]
        masks = np.zeros(len(found.names), np.int64)
        if len(answers):
            order = np.argsort(answers["block"].to_numpy())
            known = answers["block"].to_numpy()[order]
            at = np.minimum(np.searchsorted(known, found.names.view(np.int64)), len(known) - 1)
            masks = np.where(known[at] == found.names.view(np.int64), answers["mask"].to_numpy()[order][at], 0)
        masks = np.where(later, (np.int64(1) << found.sizes) - 1, masks)
        hit = np.flatnonzero(masks)
        begins = np.zeros(len(found.data) + 1, np.int32)
        for at in range(0, len(hit), PART):
            part = hit[at: at + PART]
            which, place = each(found.sizes[part])
            repeated = (masks[part][which] >> place) & 1 == 1
            begins[found.starts[part][which[repeated]] + place[repeated] + 1] = 1
        # A byte goes if a repeated string begins at it or less than its length before.
        begun = np.cumsum(begins, out=begins)
        removed = begun[1:] > np.r_[np.zeros(min(length, len(found.data)), np.int32), begun[1: max(1, len(begun) - length)]]
        before = np.r_[False, removed[:-1]][: len(removed)]
        before[found.offsets[:-1][found.offsets[:-1] < len(removed)]] = False
        total = lambda flags: np.diff(np.r_[np.int32(0), np.cumsum(flags, dtype=np.int32)][found.offsets])
        left = np.r_[np.int32(0), np.cumsum(~removed, dtype=np.int32)][found.offsets]
        kept = pa.Array.from_buffers(pa.binary(), len(table), [None, pa.py_buffer(left), pa.py_buffer(found.data[~removed])])
        return pa.table({"row": table["row"], "kept": kept, "n_bytes": pa.array(np.diff(found.offsets)),
                         "n_removed": pa.array(total(removed), pa.int64()), "n_spans": pa.array(total(removed & ~before), pa.int64())})

    shared = groups.applyInArrow(send_tokens, MARKS).groupBy("bucket").applyInArrow(shared_marks, chunks.ANSWERS)
    blocks = groups.cogroup(shared.groupBy("chunk")).applyInArrow(send_blocks, BLOCKS)
    answers = blocks.groupBy("bucket").applyInArrow(lambda table: compare(table, length), "chunk int, block bigint, mask bigint")
    kind = dealt.docs.schema["row"].dataType.simpleString()
    return groups.cogroup(answers.groupBy("chunk")).applyInArrow(
        cut, f"row {kind}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
