"""Word tables of Arrow text columns: where words lie and a 64-bit hash of each, computed a slice at a time.

A text is split into words by a 256-entry byte table, so a separator is always a single ASCII byte and every
UTF-8 continuation byte belongs to a word. Hashes are polynomial over bytes (and, in :func:`grams`, over word
hashes), which makes the hash of any span the difference of two running sums: no Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: Text bytes worked on at once; bounds the memory of a task whatever the size of an Arrow batch.
SLICE_BYTES = 4 << 20
#: Bytes (or words) covered by one running sum.
_SEGMENT = 1 << 19
_STEP = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> U64(30))
    h = h * U64(0xBF58476D1CE4E5B9)
    h ^= h >> U64(27)
    h *= U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


def _powers(base: int) -> np.ndarray:
    out = np.full(_SEGMENT + 1, base, U64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_STEP), _powers(pow(_STEP, -1, 1 << 64))


class Splitter:
    """What separates words and which bytes count as equal.

    ``separators`` are ASCII bytes; with ``fold_case`` A-Z hash like a-z.
    """

    def __init__(self, separators: bytes, fold_case: bool = False):
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        values = np.arange(256, dtype=U64)
        if fold_case:
            values[65:91] += U64(32)
        self.values = mix(values + U64(_STEP)) | U64(1)


#: Words are runs of anything but ASCII white space.
BLANKS = bytes([32, 9, 10, 11, 12, 13])
PLAIN = Splitter(BLANKS)
FOLDED = Splitter(BLANKS, fold_case=True)
#: "Words" are lines that are not empty.
LINES = Splitter(b"\n\r")
#: Words are runs of ASCII letters, digits and non-ASCII characters, in lower case.
ALNUM = Splitter(bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True)
#: As ALNUM, without digits.
LETTERS = Splitter(bytes(b for b in range(128) if not chr(b).isalpha()), fold_case=True)


@dataclass
class WordTable:
    """The words of consecutive rows: byte bounds, hashes, row of each word, first word of each row (n + 1)."""

    rows: slice
    text: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    row: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def position(self) -> np.ndarray:
        """Index of each word within its row."""
        return np.arange(len(self.row)) - self.first[self.row]


def text_slices(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows in order, as (rows, UTF-8 bytes, offsets), at most ``SLICE_BYTES`` or one row each. Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1)
        yield slice(start, stop), data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start]
        start = stop


def word_tables(column: pa.Array, splitter: Splitter) -> Iterator[WordTable]:
    for rows, text, offsets in text_slices(column):
        yield word_table(rows, text, offsets, splitter)


def word_table(rows: slice, text: np.ndarray, offsets: np.ndarray, splitter: Splitter) -> WordTable:
    inside = splitter.inside[text]
    edge = np.zeros(len(text) + 1, bool)
    edge[offsets] = True
    before = np.empty(len(text), bool)
    before[:1] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.empty(len(text), bool)
    after[-1:] = False
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    first = np.searchsorted(starts, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return WordTable(rows, text, offsets, starts, ends, span_hashes(text, starts, ends, splitter), row, first)


def span_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, splitter: Splitter) -> np.ndarray:
    """Hash of text[start:end] for ascending, disjoint spans."""
    out = np.empty(len(starts), U64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = int(np.searchsorted(ends, base + _SEGMENT, "right"))
        if j <= i:  # one span longer than a segment: fold its pieces
            h = np.zeros(1, U64)
            for at in range(int(base), int(ends[i]), _SEGMENT):
                part = splitter.values[text[at:min(at + _SEGMENT, ends[i])]]
                h = mix(h * U64(_STEP) + (part * _UP[:len(part)]).sum(dtype=U64))
            out[i] = h[0]
            i += 1
            continue
        part = splitter.values[text[base:ends[j - 1]]]
        sums = np.zeros(len(part) + 1, U64)
        np.cumsum(part * _UP[:len(part)], out=sums[1:])
        s = starts[i:j] - base
        out[i:j] = mix((sums[ends[i:j] - base] - sums[s]) * _DOWN[s])
        i = j
    return out


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes (as many as fit)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, U64)
    out = np.empty(n, U64)
    block = _SEGMENT - size
    for at in range(0, n, block):
        part = hashes[at:at + block + size - 1]
        sums = np.zeros(len(part) + 1, U64)
        np.cumsum(part * _UP[:len(part)], out=sums[1:])
        k = len(part) - size + 1
        out[at:at + k] = mix((sums[size:] - sums[:-size]) * _DOWN[:k])
    return out


def row_grams(words: WordTable, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(index of first word, hash) of every run of ``size`` words that lies within one row."""
    if len(words.row) < size:
        return np.zeros(0, np.int64), np.zeros(0, U64)
    at = np.flatnonzero(words.row[size - 1:] == words.row[:len(words.row) - size + 1])
    return at, grams(words.hashes, size)[at]


def covered(length: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Which of ``length`` positions lie in any half-open range [start, stop)."""
    steps = np.bincount(starts, minlength=length + 1) - np.bincount(stops, minlength=length + 1)
    return np.cumsum(steps[:length]) > 0


def runs(marked: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs [start, stop) of marked positions that stay within one row."""
    at = np.flatnonzero(marked)
    if not len(at):
        return at, at
    cut = np.flatnonzero((np.diff(at) > 1) | (row[at[1:]] != row[at[:-1]])) + 1
    return at[np.r_[0, cut]], at[np.r_[cut - 1, len(at) - 1]] + 1


def ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The ranges low[i]..high[i] - 1, one after the other."""
    size = high - low
    before = np.cumsum(size) - size
    return np.arange(size.sum()) + np.repeat(low - before, size)


def flat_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, stop) of every struct in a column of span lists; a null list has none."""
    lengths = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = spans.flatten()
    return (np.repeat(np.arange(len(lengths)), lengths), flat.field("start").to_numpy(zero_copy_only=False),
            flat.field("stop").to_numpy(zero_copy_only=False))


def longs(hashes: np.ndarray) -> pa.Array:
    """Hashes as Spark's signed long."""
    return pa.array(hashes.view(np.int64))


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Texts from UTF-8 bytes and offsets."""
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())
