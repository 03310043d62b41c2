"""Word and n-gram hashes of whole Arrow batches, computed with numpy.

A word is a maximal run of characters other than space and the controls tab
to carriage return.  These separators are single bytes in UTF-8, so words are
found on the raw bytes of a batch without decoding any text.  Every word gets
a 64-bit polynomial hash, and n-grams combine the hashes of their words.

Work runs over blocks of a few megabytes.  Memory is bounded by the longest
single text: per word while hashing n-grams, per byte only within a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
SEPARATORS = b" \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h + np.uint64((seed * _BASE + _BASE) % 2**64)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_values() -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit value per byte: with case kept, and with A-Z as a-z."""
    exact = mix(np.arange(256, dtype=np.uint64), 7)
    folded = exact.copy()
    folded[65:91] = exact[97:123]
    return exact, folded


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    up = np.full(n, _BASE, dtype=np.uint64)
    down = np.full(n, pow(_BASE, -1, 2**64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hashes of the byte spans [start, end), which are sorted and do not overlap."""
    values = _byte_values()[fold_case]
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + BLOCK, side="right")))
        size = int(ends[last - 1] - begin)
        up, down = _powers(max(BLOCK, 1 << (size - 1).bit_length()) if size else BLOCK)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(values[data[begin : begin + size]] * up[:size], out=sums[1:])
        s, e = starts[first:last] - begin, ends[first:last] - begin
        out[first:last] = (sums[e] - sums[s]) * down[np.minimum(s, len(down) - 1)]
        first = last
    return mix(out)


@dataclass
class WordBatch:
    """The words of consecutive texts; text i owns words first[i]:first[i + 1]."""

    data: np.ndarray  # the texts' UTF-8 bytes, joined
    offsets: np.ndarray  # byte offsets of the texts in data
    starts: np.ndarray  # byte offset of each word
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def ngrams(self, n: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of every run of n words inside one text."""
        total = len(self.hashes)
        if total < n:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
        acc = self.hashes[: total - n + 1].copy()
        for j in range(1, n):
            acc = acc * _STEP + self.hashes[j : total - n + 1 + j]
        inside = np.ones(total, dtype=bool)
        for j in range(1, n):  # the last n - 1 words of a text start no n-gram
            tail = self.first[1:] - j
            inside[tail[tail >= self.first[:-1]]] = False
        at = np.flatnonzero(inside[: total - n + 1])
        return at, mix(acc[at], seed * 64 + n)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a text column and the texts' offsets; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.empty(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None else np.empty(0, dtype=np.uint8)
    return raw, at - at[0]


def split_words(texts: pa.Array, fold_case: bool = False) -> WordBatch:
    """Find and hash the words of every text in the column."""
    data, offsets = text_bytes(texts)
    is_word = np.ones(256, dtype=bool)
    is_word[list(SEPARATORS)] = False
    word = is_word[data]
    begins, stops = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    stops[:-1] &= ~word[1:]
    edges = offsets[:-1][np.diff(offsets) > 0]  # words also end where their text ends
    begins[edges] = word[edges]
    inner = edges[edges > 0] - 1
    stops[inner] = word[inner]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.searchsorted(starts, offsets)
    return WordBatch(data, offsets, starts, ends, first, span_hashes(data, starts, ends, fold_case))


def slices(batch: pa.RecordBatch, column: str = "text", size: int = 4 * BLOCK) -> Iterator[pa.RecordBatch]:
    """Cut a record batch into runs of rows with at most `size` bytes of text, or one row."""
    _, offsets = text_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield batch.slice(row, end - row)
        row = end
