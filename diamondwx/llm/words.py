"""Words of Arrow text columns as 64-bit hashes, computed on the raw bytes with numpy.

A word is a maximal run of characters other than blank, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Hashes depend on the word alone, so they can be
compared between rows, tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time, so that memory stays bounded and fits the processor's cache.
SLICE_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


#: A code for each byte, for spans compared byte by byte.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
#: The same for words: A-Z as a-z, and white space after a word adds nothing.
WORD_CODES = BYTE_CODES.copy()
WORD_CODES[ord("A") : ord("Z") + 1] = BYTE_CODES[ord("a") : ord("z") + 1]
WORD_CODES[_SPACE] = 0
_POWERS = np.cumprod(np.full(1 << 12, _BASE))


def _powers(length: int) -> np.ndarray:
    global _POWERS
    if length > len(_POWERS):
        _POWERS = np.cumprod(np.full(1 << int(length).bit_length(), _BASE))
    return _POWERS


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text begins (one more at the end)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column) or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _long_span(data: np.ndarray, codes: np.ndarray) -> int:
    """Hash of one span of any length, in slices."""
    total, powers = 0, _powers(SLICE_BYTES)
    for begin in range(0, len(data), SLICE_BYTES):
        values = codes[data[begin : begin + SLICE_BYTES]]
        total += int((values * powers[: len(values)]).sum()) * pow(int(_BASE), begin, 1 << 64)
    return total % (1 << 64)


def hash_spans(data: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes of the spans from each start to the next one, from a 64-bit code for each byte."""
    ends = np.append(starts[1:], len(data))
    hashes = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        high = int(np.searchsorted(ends, starts[low] + SLICE_BYTES, "right"))
        if high <= low:
            hashes[low] = _long_span(data[starts[low] : ends[low]], codes)
            low += 1
            continue
        own, end = starts[low:high], ends[high - 1]
        reach = np.diff(own, append=end)
        place = np.arange(own[0], end) - np.repeat(own, reach)
        values = codes[data[own[0] : end]] * _powers(int(reach.max()))[place]
        hashes[low:high] = np.add.reduceat(values, own - own[0])
        low = high
    return mix(hashes)


def word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where each word begins; the end of a text ends its last word."""
    space = _SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    firsts = bounds[:-1][np.diff(bounds) > 0]
    begins[firsts] = ~space[firsts]
    return np.flatnonzero(begins)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one more at the end)."""
    data, bounds = text_bytes(column)
    starts = word_starts(data, bounds)
    return hash_spans(data, starts, WORD_CODES), np.searchsorted(starts, bounds)


def row_blocks(batches: Iterator[pa.RecordBatch], text: str, size: int) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in blocks of about so many bytes of text; a longer text stands alone."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(text).cast(pa.large_string())).fill_null(0)
        filled = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        begin = 0
        while begin < batch.num_rows:
            done = filled[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(filled, done + size, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def distinct_values(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order; sorting is several times as fast as numpy's hash table."""
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]]


def owners(bounds: np.ndarray) -> np.ndarray:
    """The text number of each word, from the bounds that word_hashes returns."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
