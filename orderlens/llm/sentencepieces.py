"""SentencePiece ids of documents, and the texts decoded from them.

Pieces of these models hold the space marker only in front, so a text whose
words stand apart by single spaces is segmented word by word, each distinct word
of a batch once.  Texts with other runs of spaces, for which there are pieces
of several markers, are segmented whole.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.pieces import Remembered, as_lists, encode_texts

MARKER = "▁"
#: Spaces at either end, runs of spaces, or the marker itself as a character of the text.
IRREGULAR = f"^ | $|  |{MARKER}|^$"


@functools.lru_cache(maxsize=1)
def processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def splits_at_spaces(model: bytes) -> bool:
    """Whether no piece of the model holds a marker after another character."""
    pieces = processor(model)
    return not any(re.search(f"[^{MARKER}]{MARKER}", pieces.id_to_piece(i)) for i in range(pieces.get_piece_size()))


def encode_and_decode(docs: DataFrame, model_path: str, *, text_col: str = "text", batch_rows: int = 2000) -> DataFrame:
    """Rows (row, ids, decoded): all columns of `docs` but the text, its piece ids, and the text that they decode to.

    `model_path` is read where the query is planned and sent to the executors.
    Ids equal those of the library's own encoder for the whole text, without begin
    and end marks.  NULL and empty texts have no ids and decode to an empty text;
    each repeated row is encoded; an empty table gives an empty result.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    irregular = IRREGULAR if splits_at_spaces(model) else ""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = processor(shared.value)
        encode = lambda words: pieces.encode(words, num_threads=1)
        later = Remembered(lambda words: as_lists(encode(words)))
        for whole in batches:
            for at in range(0, len(whole), batch_rows):
                batch = whole.slice(at, batch_rows)
                ids = encode_texts(batch["text"], first=encode, later=later, whole=encode, irregular=irregular)
                decoded = pieces.decode(ids.to_pylist(), num_threads=1)
                yield pa.RecordBatch.from_arrays([batch["row"], ids.cast(pa.list_(pa.int32())), pa.array(decoded, pa.string())],
                                                 ["row", "ids", "decoded"])

    packed = docs.select(F.struct(*[c for c in docs.columns if c != text_col]).alias("row"), F.col(text_col).alias("text"))
    return packed.mapInArrow(of_batches, f"row {packed.schema['row'].dataType.simpleString()}, ids array<int>, decoded string")
