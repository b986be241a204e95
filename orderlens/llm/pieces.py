"""Token ids of texts, segmenting each distinct word of a batch once.

Where no token spans a single space between words, a text's ids are those of its
words one after another.  Words are split, numbered and put back in order by
Arrow; the tokenizer sees only the distinct ones.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Encode = Callable[[list[str]], list[list[int]]]


def as_lists(ids: list[list[int]]) -> pa.LargeListArray:
    return pa.array(ids, pa.large_list(pa.int32()))


class Remembered:
    """Ids of distinct words; those of up to `limit` words are kept for later batches."""

    def __init__(self, encode: Callable[[list[str]], pa.LargeListArray], limit: int = 1_000_000) -> None:
        self.encode, self.limit = encode, limit
        self.forget()

    def forget(self) -> None:
        self.words, self.ids = pa.array([], pa.large_string()), as_lists([])

    def __call__(self, words: pa.Array) -> pa.LargeListArray:
        if len(self.words) > self.limit:
            self.forget()
        known = pc.index_in(words, value_set=self.words)
        missing = known.is_null()
        new = words.filter(missing)
        places = pc.fill_null(known, 0).to_numpy().astype(np.int64)
        places[missing.to_numpy(zero_copy_only=False)] = len(self.words) + np.arange(len(new))
        if len(new):
            self.words = pa.concat_arrays([self.words, new])
            self.ids = pa.concat_arrays([self.ids, self.encode(new.to_pylist())])
        return self.ids.take(pa.array(places))


def encode_texts(texts: pa.Array, *, first: Encode, later: Remembered, whole: Encode, irregular: str) -> pa.LargeListArray:
    """Ids of each text.

    `first` encodes words at the start of a text, `later` words after a space.
    Texts that match the pattern `irregular` are given to `whole` as they are.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    odd = pc.match_substring_regex(texts, irregular)
    split = pc.split_pattern(texts.filter(pc.invert(odd)), " ")
    offsets = split.offsets.to_numpy() - (split.offsets[0].as_py() if len(split) else 0)
    words = split.flatten()
    opens = np.zeros(len(words), bool)
    opens[offsets[:-1]] = True
    openers, others = (words.filter(pa.array(x)).dictionary_encode() for x in (opens, ~opens))
    codes = np.empty(len(words), np.int64)
    codes[~opens] = others.indices.to_numpy()
    codes[opens] = len(others.dictionary) + openers.indices.to_numpy().astype(np.int64)
    table = pa.concat_arrays([later(others.dictionary), as_lists(first(openers.dictionary.to_pylist()))])
    in_order = table.take(pa.array(codes))
    ends = np.r_[0, np.cumsum(pc.list_value_length(in_order).to_numpy())]
    regular = pa.LargeListArray.from_arrays(pa.array(ends[offsets]), in_order.flatten())
    rest = as_lists(whole(texts.filter(odd).to_pylist()))
    is_odd = odd.to_numpy(zero_copy_only=False)
    return pa.concat_arrays([regular, rest]).take(pa.array(np.where(is_odd, len(regular) + np.cumsum(is_odd) - 1, np.cumsum(~is_odd) - 1)))
