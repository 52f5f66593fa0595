"""CRC-32C (Castagnoli) of many byte strings at once."""

from __future__ import annotations

import functools

import numpy as np

_POLYNOMIAL = 0x82F63B78  # reversed
CHUNK = 256


@functools.cache
def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> np.uint32(1)) ^ np.uint32(_POLYNOMIAL), table >> np.uint32(1))
    return table


def _step(state: np.ndarray, byte) -> np.ndarray:
    return _byte_table()[(state ^ byte) & np.uint32(255)] ^ (state >> np.uint32(8))


@functools.cache
def _chunk_tables() -> np.ndarray:
    """What each byte of a state becomes after CHUNK zero bytes."""
    state = (np.arange(256, dtype=np.uint32)[None, :] << np.array([[0], [8], [16], [24]], np.uint32)).astype(np.uint32)
    for _ in range(CHUNK):
        state = _step(state, np.uint32(0))
    return state


def crc32c(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The checksum of each stretch data[offsets[i]:offsets[i + 1]], each of four bytes or more.

    Stretches are cut into chunks, counted from their end, that advance
    together byte by byte; the chunks of a stretch then follow one another.
    The start value counts as an inversion of the first four bytes.
    """
    chunks = -(-np.diff(offsets) // CHUNK)
    first = np.cumsum(chunks) - chunks
    owner = np.repeat(np.arange(len(chunks)), chunks)
    begin = offsets[1:][owner] - (chunks[owner] - np.arange(len(owner)) + first[owner]) * CHUNK
    padded = np.concatenate([np.zeros(CHUNK, np.uint8), data])
    padded[CHUNK + offsets[:-1, None] + np.arange(4)] ^= 255
    rows = padded[begin[:, None] + np.arange(CHUNK, 2 * CHUNK)]
    head = first[chunks > 0]
    rows[head] *= np.arange(CHUNK) >= (offsets[:-1][chunks > 0] - begin[head])[:, None]
    state = np.zeros(len(owner), np.uint32)
    for byte in np.ascontiguousarray(rows.T):
        state = _step(state, byte)
    total = np.zeros(len(chunks), np.uint32)
    tables = _chunk_tables()
    for i in range(int(chunks.max()) if len(chunks) else 0):
        on = np.flatnonzero(chunks > i)
        t = total[on]
        moved = tables[0][t & 255] ^ tables[1][(t >> 8) & 255] ^ tables[2][(t >> 16) & 255] ^ tables[3][t >> 24]
        total[on] = moved ^ state[first[on] + i]
    return ~total
