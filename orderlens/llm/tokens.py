"""Words of Arrow string columns as NumPy arrays, with hashes of words and of runs of words.

A hash of a span is a polynomial over random 64-bit codes of its items, modulo
2**64, taken from running sums, then mixed.  Work grows with the bytes read.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
#: Codes that are hashed at a time.
PIECE = 1 << 18
SPACE_BYTES = bytes([0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit numbers over all their bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, `size` of each."""
    return tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, np.uint64(b))])
                 for b in (BASE, pow(BASE, -1, 1 << 64)))


@functools.lru_cache(maxsize=1)
def _usual_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(2 * PIECE)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least `size` powers of the base and of its inverse; only those that most pieces need are kept."""
    return _usual_powers() if size <= 2 * PIECE else _powers(size)


def running_sums(codes: np.ndarray) -> np.ndarray:
    """Sums from which `hashes_between` takes the hash of any span of the codes."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.multiply(codes, powers(len(codes))[0][: len(codes)], out=sums[1:])
    return np.cumsum(sums, out=sums)


def hashes_between(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
    """Hash of codes[start:end] for every span; equal runs of codes have equal hashes wherever they stand.

    Neither starts nor ends may fall.  Spans are hashed a piece of the codes at a time, as
    every code needs a few numbers then.  `table` gives the codes of small numbers.
    """
    hashes, first = np.zeros(len(starts), np.uint64), 0
    while first < len(starts):
        last = max(first + 1, np.searchsorted(starts, starts[first] + PIECE))
        base = starts[first]
        piece = codes[base: ends[last - 1]]
        sums = running_sums(piece if table is None else table[piece])
        hashes[first:last] = hashes_between(sums, starts[first:last] - base, ends[first:last] - base)
        first = last
    return hashes


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one more offset than texts)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]]
    return data, offsets - offsets[0]


class Words:
    """All words of a column: byte spans, the row of each word, and its hash."""

    def __init__(self, texts: pa.Array, *, fold: np.ndarray | None = None) -> None:
        """`fold` maps each byte to the byte that counts, zero between words; by default words end at ASCII white space."""
        self.data, self.offsets = text_bytes(texts)
        fold = WHITESPACE_FOLD if fold is None else fold
        codes = fold[self.data]
        inside = np.zeros(len(codes) + 1, bool)
        inside[:-1] = codes != 0
        edges = np.zeros(len(codes) + 1, bool)
        edges[self.offsets] = True
        before = np.r_[False, inside[:-1]]
        self.starts = np.flatnonzero(inside & (~before | edges))
        self.ends = np.flatnonzero(before & (~inside | edges))
        self.rows = np.searchsorted(self.offsets, self.starts, side="right") - 1
        self.hashes = span_hashes(codes, self.starts, self.ends, BYTE_CODES)
        #: First word of each row, and the number of words last.
        self.first = np.searchsorted(self.starts, self.offsets)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of `size` words within one row."""
        starts = np.arange(max(0, len(self.hashes) - size + 1))
        starts = starts[self.rows[starts] == self.rows[starts + size - 1]]
        return starts, span_hashes(self.hashes, starts, starts + size)


#: NUL is a word byte too, so it stands for a code that UTF-8 never uses.
WHITESPACE_FOLD = np.arange(256, dtype=np.uint8)
WHITESPACE_FOLD[0] = 0xFF
WHITESPACE_FOLD[list(SPACE_BYTES)] = 0


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of `size` places lie in any of the spans; neither starts nor ends may fall."""
    edges = np.zeros(size + 1, np.int8)
    if len(starts):
        apart = starts[1:] > ends[:-1]
        edges[starts[np.r_[True, apart]]] = 1
        edges[ends[np.r_[apart, True]]] = -1
    return np.cumsum(edges[:size], dtype=np.int8).view(bool)
