"""Byte-level BPE encoding and decoding of whole text columns with numpy.

Distinct pieces are merged together: pieces of similar length are the rows
of a padded matrix of token ids.  In each round every row merges its
leftmost pair of lowest rank, found through a hash table of mergeable pairs,
and closes the gap; finished rows leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gondola.llm.pieces import piece_starts
from gondola.llm.textarrays import RAW, list_slices, lists, ragged, segment_hashes, text_slices

_NONE = np.int32(2**31 - 1)
_TABLE_BITS = 21
#: Longer pieces merge one by one, with a heap of pairs.
LONGEST_ROW = 256
#: Encoded pieces a task remembers.
REMEMBERED = 1 << 20


class BytePairEncoder:
    """The merge rules of a vocabulary: its tokens' bytes in the order of their ranks."""

    def __init__(self, tokens: list[bytes]):
        rank = {t: i for i, t in enumerate(tokens)}
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.single = np.array([rank[bytes([b])] for b in range(256)], np.int32)
        pairs = [(a, b, r) for t, r in rank.items() for k in range(1, len(t))
                 if (a := rank.get(t[:k])) is not None and (b := rank.get(t[k:])) is not None]
        left, right, merged = (np.array(x, np.int64) for x in zip(*pairs)) if pairs else [np.zeros(0, np.int64)] * 3
        self.keys = np.full(1 << _TABLE_BITS, -1, np.int64)
        self.ranks = np.full(1 << _TABLE_BITS, _NONE, np.int32)
        keys = left << 32 | right
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot] == keys
            self.ranks[slot[placed]] = merged[placed]
            keys, merged, slot = keys[~placed], merged[~placed], (slot[~placed] + 1) % len(self.keys)

    @classmethod
    def from_file(cls, path: str) -> BytePairEncoder:
        """Read a file of lines, each a token in base64 and its rank."""
        with open(path, "rb") as f:
            ranked = sorted((int(r), base64.b64decode(t)) for t, r in (line.split() for line in f if line.strip()))
        if [r for r, _ in ranked] != list(range(len(ranked))):
            raise ValueError(f"the ranks in {path} are not 0, 1, 2, ...")
        return cls([t for _, t in ranked])

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into, which is also its id; _NONE where there is none."""
        keys = left.astype(np.int64) << 32 | right
        out = np.full(keys.shape, _NONE, np.int32)
        open_ = np.flatnonzero((left >= 0) & (right >= 0))
        keys, slot = keys[open_], self._slot(keys[open_])
        while len(open_):
            there = self.keys[slot]
            hit = there == keys
            out[open_[hit]] = self.ranks[slot[hit]]
            on = ~hit & (there != -1)
            open_, keys, slot = open_[on], keys[on], (slot[on] + 1) % len(self.keys)
        return out

    def _merge_matrix(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the rows of a matrix padded with -1: (merged matrix, tokens in each row)."""
        rows, width = ids.shape
        out, left = np.full_like(ids, -1), np.arange(rows)
        ranks = self.pair_ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(rows, width - 1)
        columns = np.arange(width)
        while len(left):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(left)), at]
            done = best == _NONE
            if done.any():
                out[left[done]] = np.pad(ids[done], ((0, 0), (0, width - ids.shape[1])), constant_values=-1)
                left, ids, ranks, at, best = left[~done], ids[~done], ranks[~done], at[~done], best[~done]
                if not len(left):
                    break
            row = np.arange(len(left))
            size = ids.shape[1]
            ids[row, at] = best
            if size == 2:
                out[left, 0] = best
                break
            c = columns[:size - 1]
            ids = np.take_along_axis(ids, c + (c > at[:, None]), 1)
            c = columns[:size - 2]
            ranks = np.take_along_axis(ranks, c + (c >= at[:, None]), 1)
            for k in (at - 1, at):
                ok = (k >= 0) & (k < size - 2)
                ranks[row[ok], k[ok]] = self.pair_ranks(ids[row[ok], k[ok]], ids[row[ok], k[ok] + 1])
        return out, (out >= 0).sum(1)

    def _merge_long(self, piece: np.ndarray) -> list[int]:
        """Merge one long piece in n log n steps."""
        ids = self.single[piece].tolist()
        before, after = list(range(-1, len(ids) - 1)), [*range(1, len(ids)), -1]
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(self.pair_ranks(self.single[piece[:-1]], self.single[piece[1:]]).tolist()) if r != _NONE]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0:
                    pair = ids[k], ids[after[k]]
                    r = int(self.pair_ranks(np.array(pair[:1]), np.array(pair[1:]))[0])
                    if r != _NONE:
                        heapq.heappush(heap, (r, k, *pair))
        return [t for t in ids if t >= 0]

    def merge(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the pieces of data that start and are as long as given: (ids one after the other, how many each has)."""
        counts = np.zeros(len(starts), np.int64)
        groups = []
        low = 0
        for high in (1, 2, 4, 6, 8, 12, 16, 24, 32, 64, 128, LONGEST_ROW):
            rows = np.flatnonzero((lengths > low) & (lengths <= high))
            low = high
            for rows in np.array_split(rows, max(1, len(rows) * high >> 20)):
                if not len(rows):
                    continue
                at = np.arange(high)
                ids = self.single[data[np.minimum(starts[rows, None] + at, len(data) - 1)]]
                ids[at >= lengths[rows, None]] = -1
                ids, counts[rows] = self._merge_matrix(ids) if high > 1 else (ids, 1)
                groups.append((rows, ids[ids >= 0]))
        for row in np.flatnonzero(lengths > LONGEST_ROW):
            ids = self._merge_long(data[starts[row]:starts[row] + lengths[row]])
            counts[row] = len(ids)
            groups.append((np.array([row]), np.array(ids, np.int32)))
        out = np.zeros(counts.sum(), np.int32)
        begin = np.cumsum(counts) - counts
        for rows, ids in groups:
            out[ragged(begin[rows], counts[rows])] = ids
        return out, counts

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of the tokens, one after the other."""
        return self.bytes[ragged(self.starts[ids], self.lengths[ids])]


class PieceCache:
    """Encodes columns piece by piece and remembers pieces, up to a number, from one batch to the next."""

    def __init__(self, merge):
        self.merge = merge
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.at, self.counts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts one after the other, how many each text has)."""
        starts = piece_starts(data, offsets)
        hashes, first, which = np.unique(segment_hashes(RAW[data], starts), return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED:
            self._forget()
        new = ~np.isin(hashes, self.hashes, assume_unique=True)
        if new.any():
            lengths = np.diff(starts, append=len(data))[first[new]]
            ids, counts = self.merge(data, starts[first[new]], lengths)
            at = np.cumsum(counts) - counts + len(self.ids)
            self.ids = np.concatenate([self.ids, ids])
            known = np.concatenate([self.hashes, hashes[new]])
            order = np.argsort(known, kind="stable")
            self.hashes = known[order]
            self.at, self.counts = np.concatenate([self.at, at])[order], np.concatenate([self.counts, counts])[order]
        place = np.searchsorted(self.hashes, hashes)[which]
        counts = self.counts[place]
        ends = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)]
        return self.ids[ragged(self.at[place], counts)], np.diff(ends)


def encode_texts(docs: DataFrame, encoder: BytePairEncoder) -> DataFrame:
    """doc_id and token_ids of every document, with no special tokens.

    Null texts count as empty and have no tokens.  Repeated rows and ids are
    kept as they are, other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = PieceCache(shared.value.merge)
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                ids, counts = cache.encode(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(counts)), lists(ids, counts)], ["doc_id", "token_ids"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, token_ids array<int>")


def decode_ids(encoded: DataFrame, encoder: BytePairEncoder) -> DataFrame:
    """doc_id, token_ids and decoded: the bytes of the tokens, which are the text's UTF-8 where they came from a text.

    Null lists decode to no bytes.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(encoder)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, ids, offsets in list_slices(batch, 1):
                data = shared.value.decode(ids)
                ends = np.concatenate([[0], np.cumsum(shared.value.lengths[ids])])[offsets].astype(np.int32)
                decoded = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], ["doc_id", "token_ids", "decoded"])

    encoded = encoded.select("doc_id", "token_ids")
    return encoded.mapInArrow(
        decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, token_ids array<int>, decoded binary")
