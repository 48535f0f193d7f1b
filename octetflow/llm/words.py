"""Words and word n-grams of Arrow text columns as 64-bit keys, without a Python object per word.

A word is a run of anything but ASCII white space, with A to Z read as lower case. Its key is a
polynomial over random values of its bytes, taken from running sums over the whole column. Two
different words share a key with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes worked on at once, and text bytes of the row groups that callers get.
SEGMENT, GROUP = 1 << 16, 1 << 23
STEP = 0x9E3779B97F4A7C15
UNSTEP = pow(STEP, -1, 1 << 64)
#: Odd factors that tell the places of an n-gram apart.
PLACES = np.random.default_rng(7).integers(1 << 62, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_values = np.random.default_rng(11).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_values[65:91] = _values[97:123]
_space = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@lru_cache(maxsize=4)
def _powers(factor: int, count: int) -> np.ndarray:
    powers = np.full(count, factor, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread every bit of the keys over all bits."""
    keys = keys ^ (keys >> np.uint64(32))
    keys = keys * np.uint64(0xD6E8FEB86659FD93)
    keys ^= keys >> np.uint64(32)
    keys *= np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def row_groups(batch: pa.RecordBatch | pa.Table, column: str) -> Iterator[pa.RecordBatch | pa.Table]:
    """Cut ``batch`` into slices of about ``GROUP`` text bytes; one longer text is a slice of its own."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0)), dtype=np.int64)
    start = 0
    while start < len(ends):
        limit = (ends[start - 1] if start else 0) + GROUP
        end = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


def word_keys(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The key of every word of the column, in order, and how many words each row has. NULL has none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, total = int(offsets[0]), int(offsets[-1] - offsets[0])
    rows = offsets - first
    data = np.frombuffer(texts.buffers()[2], np.uint8)[first : first + total] if total else np.empty(0, np.uint8)
    starts, keys, at = [], [], 0
    while at < total:
        end = _cut(data, rows, min(at + SEGMENT, total))
        begin, key = _segment(data[at:end], rows[np.searchsorted(rows, at) : np.searchsorted(rows, end)] - at)
        starts.append(begin + at)
        keys.append(key)
        at = end
    if not keys:
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    return np.concatenate(keys), np.diff(np.searchsorted(np.concatenate(starts), rows))


def _cut(data: np.ndarray, rows: np.ndarray, end: int) -> int:
    """The first place from ``end`` on where no word is cut."""
    next_row = int(rows[np.searchsorted(rows, end)])
    while end < next_row:
        near = np.flatnonzero(_space[data[end : min(end + 4096, next_row)]])
        if len(near):
            return end + int(near[0])
        end = min(end + 4096, next_row)
    return next_row


def _segment(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    space = _space[data]
    after_gap = np.empty(len(data) + 1, dtype=bool)
    after_gap[0] = after_gap[-1] = True
    after_gap[1:-1] = space[:-1]
    after_gap[breaks] = True
    begins = np.flatnonzero(after_gap[:-1] & ~space)
    ends = np.flatnonzero(_before_gap(after_gap, space)) + 1
    size = 1 << max(17, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_values[data] * _powers(STEP, size)[: len(data)], out=sums[1:])
    return begins, mixed((sums[ends] - sums[begins]) * _powers(UNSTEP, size)[begins])


def _before_gap(after_gap: np.ndarray, space: np.ndarray) -> np.ndarray:
    """Where a word's last byte is: the next byte is a space or another row's, or there is none."""
    last = after_gap[1:] & ~space
    last[:-1] |= space[1:] & ~space[:-1]
    return last


def ngram_keys(words: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The key of every run of ``n`` words within a row, in order, and how many each row has."""
    if len(words) < n:
        return np.empty(0, np.uint64), np.zeros(len(counts), np.int64)
    keys = words[: len(words) - n + 1] * PLACES[0]
    for k in range(1, n):
        keys = keys + words[k : len(words) - n + 1 + k] * PLACES[k]
    row = np.repeat(np.arange(len(counts)), counts)
    inside = row[: len(keys)] == row[n - 1 :]
    return mixed(keys[inside]), np.maximum(counts - n + 1, 0)
