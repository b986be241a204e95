"""Benchmark passages in documents, found by winnowing.

From every run of ten words the smallest hash of its five-word grams is kept,
in documents and benchmark items alike, so any shared run of ten words keeps at
least one shared gram.  Grams are joined, and each hit is extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import cut_lineage
from orderlens.llm.tokens import Words

SPOTS = "size int, code bigint, at int, around array<bigint>"
#: Bits of the filter of benchmark grams: 512 KB, whatever the size of the benchmark.
FILTER_BITS = 22
#: Parts in which the copies of one text are joined with its result.
COPY_PARTS = 16

#: Letters in lower case, digits and everything beyond ASCII count; other bytes end a word.
WORD_FOLD = np.zeros(256, np.uint8)
WORD_FOLD[0x80:] = np.arange(0x80, 256)
for letters in (b"0123456789", b"abcdefghijklmnopqrstuvwxyz"):
    WORD_FOLD[list(letters)] = list(letters)
WORD_FOLD[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = list(b"abcdefghijklmnopqrstuvwxyz")


def winnow(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the grams that are smallest in some run of `window` words."""
    gram = window // 2
    grams = window - gram + 1
    starts, hashes = words.windows(gram)
    runs = max(0, len(starts) - grams + 1)
    whole = starts[grams - 1:][:runs] - starts[:runs] == grams - 1
    low = np.minimum.reduce([hashes[j: j + runs] for j in range(grams)])
    chosen = np.zeros(len(starts), bool)
    for j in range(grams):
        chosen[j: j + runs] |= whole & (hashes[j: j + runs] == low)
    return starts[chosen], hashes[chosen]


def around(words: Words, starts: np.ndarray, window: int, outside: int) -> np.ndarray:
    """Hashes of the words of each gram and of as many on either side as a window can reach; `outside` beyond the text."""
    reach = window - window // 2
    places = starts[:, None] + np.arange(-reach, window // 2 + reach)
    inside = (places >= 0) & (places < len(words.hashes))
    places = np.where(inside, places, 0)
    inside &= words.rows[places] == words.rows[starts][:, None] if len(starts) else inside
    return np.where(inside, words.hashes[places], np.uint64(outside)) if len(words.hashes) else places.astype(np.uint64)


def spots(words: Words, window: int, short: list[int], outside: int, known: np.ndarray | None = None) -> dict[str, np.ndarray]:
    """Grams worth joining: (row, size, code, at, around); `size` is zero for winnowed grams, else that of a short item."""
    found = [(0, *winnow(words, window)), *((n, *words.windows(n)) for n in short)]
    if known is not None:
        found = [(n, s[keep], h[keep]) for n, s, h in found for keep in [known[h >> np.uint64(64 - FILTER_BITS)]]]
    starts = np.concatenate([s for _, s, _ in found])
    return {"rows": words.rows[starts], "size": np.concatenate([np.full(len(s), n, np.int32) for n, s, _ in found]),
            "code": np.concatenate([h for *_, h in found]).view(np.int64),
            "at": (starts - words.first[words.rows[starts]]).astype(np.int32),
            "around": around(words, starts, window, outside).view(np.int64)}


def spot_list(found: dict[str, np.ndarray], rows: int) -> pa.ListArray:
    """The spots of each row as one list."""
    order = np.argsort(found["rows"], kind="stable")
    width = found["around"].shape[1]
    wide = pa.ListArray.from_arrays(pa.array(np.arange(len(order) + 1, dtype=np.int32) * width), pa.array(found["around"][order].ravel()))
    spots = pa.StructArray.from_arrays([pa.array(found[k][order]) for k in ("size", "code", "at")] + [wide], ["size", "code", "at", "around"])
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(np.bincount(found["rows"], minlength=rows))].astype(np.int32)), spots)


def item_spots(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Spots of benchmark items; an item shorter than a window has one, its whole text."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch["text"], fold=WORD_FOLD)
            sizes = np.diff(words.first)
            found = spots(words, window, list(range(1, window)), 1)
            whole = (found["size"] == 0) | (found["size"] == sizes[found["rows"]])
            yield pa.RecordBatch.from_arrays(
                [batch["item"], spot_list({k: v[whole] for k, v in found.items()}, len(batch))], ["item", "spots"])

    return (items.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text"))
            .mapInArrow(of_batches, f"item string, spots array<struct<{SPOTS.replace(' ', ':').replace(',:', ',')}>>")
            .select("item", F.inline("spots")).distinct())


def known_grams(items: DataFrame) -> np.ndarray:
    """Which leading bits of gram hashes occur in the benchmark: a filter of fixed size."""
    slot = F.shiftrightunsigned("code", 64 - FILTER_BITS)
    bit = F.expr("shiftleft(1L, int(slot % 64))")
    rows = (items.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("part"))
            .agg(F.bit_or(bit).alias("bits")).collect())
    parts = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    parts[[r.part for r in rows]] = [r.bits for r in rows]
    return np.unpackbits(parts.astype("<i8").view(np.uint8), bitorder="little").view(bool)


def extend(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Hit words (start, end) of joined spots whose shared run is a whole window or a whole short item."""
    reach, gram = window - window // 2, window // 2
    for batch in batches:
        mine, theirs = (batch[c].flatten().to_numpy().reshape(len(batch), -1) for c in ("around", "item_around"))
        same = mine == theirs
        size, at = batch["size"].to_numpy(), batch["at"].to_numpy()
        left = np.cumprod(same[:, :reach][:, ::-1], axis=1).sum(axis=1)
        right = np.cumprod(same[:, reach + gram:], axis=1).sum(axis=1)
        hit = (size > 0) | (same[:, reach: reach + gram].all(axis=1) & (left + gram + right >= window))
        start = np.where(size > 0, at, at - left)
        end = np.where(size > 0, at + size, at + gram + right)
        table = pa.table({"key": batch["key"], "item": batch["item"], "start": pa.array(start, pa.int32()), "end": pa.array(end, pa.int32())})
        yield from table.filter(pa.array(hit)).to_batches()


def text_key(text_col: str):
    """Names a text by its hash and length: equal texts are searched and joined once."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return F.struct(F.xxhash64(text).alias("hash"), F.octet_length(text).alias("bytes"))


def find_contamination(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", window: int = 10) -> DataFrame:
    """Rows (id, key, n_words, n_hit, items): the words of each document that benchmark items cover.

    A word is hit if a run of `window` words of an item occurs around it; an item
    with fewer words counts as one run.  `items` lists their ids as strings, in
    order; `key` is the document's `text_key`.  Case of A-Z and punctuation do not
    matter.  Whole texts are read.  NULL and empty texts have no words; repeated
    rows and copies get equal results; items without an id hit words but are not
    listed; an empty table on either side gives no hits.
    """
    theirs = cut_lineage(item_spots(items, item_id_col, item_text_col, window))
    short = [r.size for r in theirs.where("size > 0").select("size").distinct().collect()]
    known = docs.sparkSession.sparkContext.broadcast(known_grams(theirs))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                words = Words(batch["text"], fold=WORD_FOLD)
                found = spots(words, window, short, 0, known.value)
                yield pa.RecordBatch.from_arrays([batch["id"], batch["key"], pa.array(np.diff(words.first)), spot_list(found, len(batch))],
                                                 ["id", "key", "n_words", "spots"])

    kind = docs.schema[id_col].dataType.simpleString()
    searched = cut_lineage(
        docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("key"), F.col(text_col).alias("text"))
        .mapInArrow(of_batches, f"id {kind}, key struct<hash:bigint,bytes:int>, n_words bigint, "
                                f"spots array<struct<{SPOTS.replace(' ', ':').replace(',:', ',')}>>"))
    mine = searched.where(F.size("spots") > 0).dropDuplicates(["key"]).select("key", F.inline("spots"))
    joined = mine.join(theirs.select("item", "size", "code", F.col("around").alias("item_around")), ["size", "code"])
    hits = joined.select("key", "item", "size", "at", "around", "item_around").mapInArrow(
        lambda batches: extend(batches, window), "key struct<hash:bigint,bytes:int>, item string, start int, end int")
    nothing = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    per_text = hits.groupBy("key").agg(
        F.aggregate(F.array_sort(F.collect_set(F.struct("start", "end"))), nothing, lambda acc, hit: F.struct(
            (acc["n"] + F.greatest(hit["end"] - F.greatest(hit["start"], acc["end"]), F.lit(0))).alias("n"),
            F.greatest(hit["end"], acc["end"]).alias("end")))["n"].cast("bigint").alias("n_hit"),
        F.array_sort(F.collect_set("item")).alias("items"))
    # A third of all documents may be copies of one text: they meet its result in several tasks, each with its own copy of it.
    part = F.pmod(F.xxhash64("id"), F.lit(COPY_PARTS)).cast("int")
    per_part = per_text.withColumn("part", F.explode(F.array(*map(F.lit, range(COPY_PARTS)))))
    return searched.drop("spots").withColumn("part", part).join(per_part, ["key", "part"], "left").select(
        "id", "key", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
