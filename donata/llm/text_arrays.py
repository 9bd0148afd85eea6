"""Words of whole Arrow text columns and their hashes, computed in numpy.

A word is a run of bytes other than space and the control characters tab to
carriage return. Working on the column's own byte buffer keeps long texts cheap:
no Python string is made per word.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time, which bounds the temporary arrays of 8 bytes per byte of text.
SEGMENT_BYTES = 1 << 20

#: Bytes of a batch of rows that operators work on at a time.
BATCH_BYTES = 4 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: A random 64-bit value per byte; odd multipliers have an inverse modulo 2**64.
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93


def byte_values_of(same_as: dict[int, int]) -> np.ndarray:
    """Values for hashing in which some bytes count as others."""
    values = _BYTE_VALUES.copy()
    for byte, other in same_as.items():
        values[byte] = _BYTE_VALUES[other]
    return values


def small_batches(batches: Iterator[pa.RecordBatch], size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes, so that arrays made from a batch stay small."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(batch.nbytes, 1))
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset at which each begins, plus the end; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def field(rows: pa.ChunkedArray | pa.Array, name: str) -> pa.Array:
    """One text field of a struct column, as one array."""
    chunks = rows.chunks if isinstance(rows, pa.ChunkedArray) else [rows]
    return pa.concat_arrays([pc.struct_field(c, name).cast(pa.large_string()) for c in chunks] or [pa.array([], pa.large_string())])


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of the first word of each text, plus the word count."""
    if len(data) == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~_IS_SPACE[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = ~inside[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(inside & edge[:-1])
    edge[:-1] = ~inside
    edge[offsets] = True
    ends = np.flatnonzero(inside & edge[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits of the output, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _geometric(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@functools.lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    return _geometric(base, size), _geometric(pow(base, -1, 2**64), size)


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of ``base`` modulo 2**64, and their inverses."""
    return _powers(base, 1 << max(n, 1024).bit_length())


def hash_stems(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, stems: tuple[int, ...] = (), byte_values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """64-bit hashes of each word, in the first row, and of its first bytes for each length in ``stems``."""
    out = np.empty((1 + len(stems), len(starts)), np.uint64)
    first = 0
    while first < len(starts):
        low = int(starts[first])
        last = max(first + 1, int(np.searchsorted(ends, low + SEGMENT_BYTES, side="right")))
        high = int(ends[last - 1])
        up, down = powers(_BYTE_BASE, high - low)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(byte_values[data[low:high]] * up[: high - low], out=sums[1:])
        begin, end = starts[first:last] - low, ends[first:last] - low
        before, scale = sums[begin], down[begin]
        for row, stop in zip(out, (end, *(np.minimum(begin + k, end) for k in stems)), strict=True):
            row[first:last] = mixed((sums[stop] - before) * scale)
        first = last
    return out


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word."""
    return hash_stems(data, starts, ends)[0]


def rolling_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, whichever texts they lie in."""
    n = len(word_hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    up, down = powers(_WORD_BASE, len(word_hashes))
    sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(word_hashes * up[: len(word_hashes)], out=sums[1:])
    return mixed((sums[length:] - sums[:n]) * down[:n])


def window_starts(text_words: np.ndarray, length: int) -> np.ndarray:
    """Whether a run of ``length`` words from each word on stays within its text."""
    inside = np.zeros(text_words[-1] + 1, np.int32)
    counts = np.diff(text_words)
    fits = counts >= length
    np.add.at(inside, text_words[:-1][fits], 1)
    np.add.at(inside, text_words[1:][fits] - length + 1, -1)
    return np.cumsum(inside)[:-1] > 0
