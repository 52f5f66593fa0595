"""Word and n-gram hashes of whole Arrow text columns, computed with numpy.

Tasks get texts as Arrow batches.  These helpers read the column's UTF-8
bytes in place, a few MB at a time, and hash every word of many texts in a
handful of array operations.  Both word rules used by the operators have
boundaries at ASCII bytes only, so working on bytes gives the same words as
a regular expression on characters.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
SLICE_ROWS = 1 << 15

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_RANDOM = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_ALNUM = (np.arange(256) >= 128) | ((np.arange(256) >= 48) & (np.arange(256) < 58)) | (
    (np.arange(256) >= 97) & (np.arange(256) < 123))


def _values(is_word: np.ndarray) -> np.ndarray:
    """Per raw byte: the hash value of its lower-case form, 0 for bytes outside words."""
    return np.where(is_word[_LOWER], _RANDOM[_LOWER], np.uint64(0))


#: Every byte has a value of its own.
RAW = _RANDOM
#: Runs of anything but ASCII white space.
SPACED = _values(~_SPACES)
#: Runs of ASCII letters, digits and any non-ASCII character.
ALPHANUMERIC = _values(_ALNUM)

_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse, up to n."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets into them) for runs of rows holding about max_bytes; longer texts come alone."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    ends = ends.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + max_bytes, side="right")) - 1)
        last = min(last, first + SLICE_ROWS, len(column))
        yield first, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def segment_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of each stretch of values between one start and the next; zeros at a stretch's end do not count."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    power, inverse = _power_tables(len(values))
    return mix(np.add.reduceat(values * power[:len(values)], starts) * inverse[starts])


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of consecutive stretches, each given by its start and length."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class Words:
    """The words of some texts: their hashes, the byte each starts at, and each text's range of words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, values: np.ndarray):
        v = values[data]
        inside = v != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        begins[edges] = inside[edges]
        self.starts = np.flatnonzero(begins)
        self.hashes = segment_hashes(v, self.starts)
        self.bounds = np.searchsorted(self.starts, offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(text row, hash) of every run of n words; a text of fewer words, but not none, gives its whole sequence."""
    h, counts = words.hashes, words.counts
    rows = np.repeat(np.arange(len(counts)), counts)
    room = words.bounds[1:][rows] - np.arange(len(h))
    total = np.zeros(len(h), np.uint64)
    weight = 1
    for k in range(n):
        part = h[k:] * np.uint64(weight)
        if k:
            part = np.where(room[:len(part)] > k, part, np.uint64(0))
        total[:len(part)] += part
        weight = weight * 0xD6E8FEB86659FD93 % 2**64
    starts_text = np.arange(len(h)) == words.bounds[:-1][rows]
    keep = (room >= n) | (starts_text & (counts[rows] < n))
    return rows[keep], mix(total[keep] + np.minimum(room[keep], n).astype(np.uint64))


def ngram_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(text row, 48-bit hash) of every distinct run of n words, in order of row and hash; see ngrams."""
    rows, hashes = ngrams(words, n)
    packed = np.unique((rows.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    return (packed >> np.uint64(48)).astype(np.int64), (packed & np.uint64(2**48 - 1)).astype(np.int64)


def list_slices(batch: pa.RecordBatch, column: int, values: int = SLICE_BYTES // 4) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, the values of their lists, offsets into these) for runs of rows holding about that many values."""
    sizes = pc.fill_null(pc.list_value_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    first = 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + values, side="right")) - 1)
        last = min(last, len(batch))
        part = batch.slice(first, last - first)
        yield part, part.column(column).flatten().to_numpy(), ends[first:last + 1] - ends[first]
        first = last


def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """An Arrow list column whose rows take the given numbers of values in turn."""
    ends = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=ends[1:])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
