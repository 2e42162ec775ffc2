"""Word positions and rolling word hashes of whole Arrow text columns, in NumPy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  All rows of a batch are handled at once on
their UTF-8 bytes, so no Python object is made per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"
HASH_BLOCK = 1 << 20  # bytes hashed at a time, which bounds the scratch memory

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2 ** 63, 256).astype(np.uint64)
_powers: dict[int, np.ndarray] = {}


@dataclass
class Words:
    """Words of a batch of rows: byte ranges, and each row's first word."""

    data: np.ndarray     # the bytes of all rows, one after the other
    starts: np.ndarray   # first byte of each word
    ends: np.ndarray     # byte after each word
    first: np.ndarray    # index of each row's first word, and the word count at the end
    offsets: np.ndarray  # first byte of each row, and the byte count at the end

    @property
    def counts(self) -> np.ndarray:
        """Words in each row."""
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow text column and the byte offset of each row; null is empty."""
    column = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return content[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts, is_word: np.ndarray | None = None) -> Words:
    """Find the words of every row; ``is_word`` says for each byte value if words hold it."""
    data, offsets = text_bytes(texts)
    if is_word is None:
        is_word = np.ones(256, bool)
        is_word[list(WHITE_SPACE)] = False
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    # A word ends with its row even if the next row goes on with a word.
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] |= inside[edges + 1]
    stops[edges] |= inside[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets)


def _power_table(base: int, size: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < size:
        known = np.full(max(size, HASH_BLOCK + 1), base % 2 ** 64, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if size <= HASH_BLOCK + 1:
            _powers[base] = known
    return known


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                 lower: bool = False) -> np.ndarray:
    """64-bit hash of each byte range; the ranges are in order of their start.

    Equal bytes give equal hashes wherever they stand.  ``lower`` hashes A-Z as a-z.
    """
    values = _BYTE_VALUES
    if lower:
        values = values.copy()
        values[65:91] = values[97:123]
    out = np.zeros(len(starts), np.uint64)
    inverse = pow(_BASE, -1, 2 ** 64)
    at = 0
    while at < len(starts):
        begin = int(starts[at])
        to = max(at + 1, int(np.searchsorted(starts, begin + HASH_BLOCK // 2)))
        stop = int(ends[at:to].max())
        sums = np.zeros(stop - begin + 1, np.uint64)
        np.cumsum(values[data[begin:stop]] * _power_table(_BASE, stop - begin)[:stop - begin],
                  dtype=np.uint64, out=sums[1:])
        back = _power_table(inverse, stop - begin + 1)
        out[at:to] = (sums[ends[at:to] - begin] - sums[starts[at:to] - begin]) * back[starts[at:to] - begin]
        at = to
    return mix(out ^ (ends - starts).astype(np.uint64))


def word_hashes(words: Words, lower: bool = False) -> np.ndarray:
    """64-bit hash of each word."""
    return range_hashes(words.data, words.starts, words.ends, lower)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; runs over row ends, see :func:`window_fits`."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * _STEP + hashes[k:k + n]
    return mix(out)


def window_fits(words: Words, size: int) -> np.ndarray:
    """For each window of :func:`window_hashes`, whether it lies in one row."""
    n = max(0, len(words.starts) - size + 1)
    last = np.repeat(words.first[1:], words.counts)
    return np.arange(n) + size <= last[:n]
