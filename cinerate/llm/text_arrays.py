"""Whole-column text hashing in numpy, for functions that run inside Spark tasks.

A string column is seen as one byte array with row offsets. Words are the runs
of bytes other than ASCII white space (space and 0x09-0x0D); A-Z count as a-z.
Every hash is 64 bits wide and depends on the word's bytes alone, so equal words
hash alike in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19  # numpy needs dozens of bytes for each byte of text

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]
_BYTE_VALUE[_SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(1 << 12)


def row_slices(batch: pa.RecordBatch, column: str,
               max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``max_bytes`` of text each (one row at least)."""
    if not batch.num_rows:
        return
    text = batch.column(column)
    sizes = np.asarray(pc.fill_null(pc.binary_length(text), 0), np.int64)
    parts = (np.cumsum(sizes) - sizes) // max_bytes
    cuts = np.flatnonzero(np.diff(parts)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and its row offsets; a null is an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray,
               cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the position of each row's first word (the total at the end).

    Words also end at the byte positions in ``cuts``.
    """
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    if cuts is not None:
        edge[cuts] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def byte_sums(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Running sums from which ``hash_words`` takes the hash of a word or of its beginning."""
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff([0, *starts, len(data)]))
    longest = int(place.max(initial=0)) + 1
    powers = _POWERS if longest <= len(_POWERS) else _powers(longest)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * powers[place], out=sums[1:])
    return sums


def hash_words(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, most: int | None = None) -> np.ndarray:
    """Hash every word, or its first ``most`` bytes. ``sums`` are the text's ``byte_sums``."""
    return mix(sums[ends if most is None else np.minimum(ends, starts + most)] - sums[starts])


def shingle_sets(words: np.ndarray, of_row: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles of ``width`` words, sorted, with the rows' offsets.

    A row of fewer words has its whole sequence as its one shingle; a row without
    words has none.
    """
    counts = np.diff(of_row)
    long_rows = np.maximum(counts - width + 1, 0)
    per_row = np.where(counts >= width, long_rows, (counts > 0).astype(np.int64))
    row = np.repeat(np.arange(len(counts)), per_row)
    at = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row) + of_row[:-1][row]
    length = np.minimum(counts[row], width)
    total = length.astype(np.uint64)
    factor = np.uint64(1)
    padded = np.append(words, np.zeros(width, np.uint64))
    for k in range(width):
        factor = np.uint64(int(factor) * int(_SHINGLE_BASE) & 0xFFFFFFFFFFFFFFFF)
        total += np.where(k < length, padded[at + k] * factor, np.uint64(0))
    hashes = mix(total)
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    hashes, row = hashes[new], row[new]
    return hashes, np.searchsorted(row, np.arange(len(counts) + 1))
