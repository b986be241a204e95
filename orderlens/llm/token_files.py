"""Token ids in ORC files, in the order of the documents.

Each file holds a range of document ids.  ORC stores the ids in run-length
encoded stripes with row indexes, and a Bloom filter on the document id, so a
reader can take stripes in parallel and skip those without the documents it wants.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm.pieces import Remembered, encode_texts

#: How byte-level vocabularies write a space.
SPACE = "Ġ"
#: A space at the end, or one that white space follows: there the words' tokens depend on each other.
IRREGULAR = r" (?:$|[\pZ\t-\r\x1c-\x1f\x{85}])|^ |^$"


@functools.lru_cache(maxsize=1)
def tokenizer(model: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(model)


def word_ids(encoder: Tokenizer, run: int = 500) -> Callable[[list[str]], pa.LargeListArray]:
    """An encoder of words that follow a space, `run` of them at a time as one text.

    No word starts with white space, so each has one token that begins with the
    space before it, and the ids of a text fall apart there.
    """
    opens = np.array([(encoder.id_to_token(i) or "").startswith(SPACE) for i in range(encoder.get_vocab_size())])

    def encode(words: list[str]) -> pa.LargeListArray:
        texts = ["".join(f" {w}" for w in words[at: at + run]) for at in range(0, len(words), run)]
        ids = np.concatenate([np.asarray(e.ids, np.int32) for e in encoder.encode_batch_fast(texts, add_special_tokens=False)])
        return pa.LargeListArray.from_arrays(pa.array(np.r_[np.flatnonzero(opens[ids]), len(ids)]), pa.array(ids))

    return encode


def write_token_ids(docs: DataFrame, path: str, tokenizer_path: str, *, end_id: int, id_col: str = "doc_id",
                    text_col: str = "text", batch_rows: int = 2000) -> None:
    """Write (part, doc_id, start, size, ids) for every document, `end_id` last, in ascending order of ids.

    `start` counts the token ids before the document in its part, `size` its own.  Whole texts
    are encoded, and no special tokens are added to them.  NULL and empty texts have `end_id` only;
    rows with equal ids follow each other by text; rows without an id come last.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def of_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(model.value)
        encode = lambda texts: [e.ids for e in encoder.encode_batch_fast(texts, add_special_tokens=False)]
        # Names of special tokens in a text are encoded as those, whatever stands beside them.
        irregular = "|".join([IRREGULAR, *(re.escape(t.content) for t in encoder.get_added_tokens_decoder().values())])
        later = Remembered(word_ids(encoder))
        part, start = TaskContext.get().partitionId(), 0
        for whole in batches:
            for at in range(0, len(whole), batch_rows):
                batch = whole.slice(at, batch_rows)
                ids = encode_texts(batch["text"], first=encode, later=later, whole=encode, irregular=irregular)
                sizes = pc.list_value_length(ids).to_numpy()
                ends = np.cumsum(sizes + 1)
                values = np.full(ends[-1], end_id, np.int32)
                inner = np.ones(len(values), bool)
                inner[ends - 1] = False
                values[inner] = ids.flatten().to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(batch), part, np.int32)), batch["doc_id"], pa.array(start + ends - sizes - 1), pa.array(sizes + 1, pa.int32()),
                     pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.array(values))],
                    ["part", "doc_id", "start", "size", "ids"])
                start += int(ends[-1])

    order = F.col("doc_id").asc_nulls_last()
    ranged = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).repartitionByRange(order).sortWithinPartitions(order, "text")
    kind = docs.schema[id_col].dataType.simpleString()
    (ranged.mapInArrow(of_part, f"part int, doc_id {kind}, start bigint, size int, ids array<int>").write
     .option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true").option("orc.compress", "ZSTD").orc(path))


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, ids) of written files, `start` counted over all of them."""
    rows = spark.read.orc(path)
    # One row per part: their number follows that of the files.
    parts = rows.groupBy("part").agg(F.max(F.col("start") + F.col("size")).alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    bases = parts.select("part", F.coalesce(before, F.lit(0)).alias("base"))
    return rows.join(F.broadcast(bases), "part").select("doc_id", (F.col("start") + F.col("base")).alias("start"), "ids")


def ids_crc32(ids: Column) -> Column:
    """Unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    @F.pandas_udf("bigint")
    def of_lists(lists):
        return lists.map(lambda x: zlib.crc32(np.asarray(x, "<u4").tobytes())).astype("int64")

    return of_lists(ids)
