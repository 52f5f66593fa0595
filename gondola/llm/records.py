"""Token sequences as length-delimited binary records with an offset index.

A data file is a row of records: the payload's length (8 bytes), its masked
CRC-32C (4), the payload, and the payload's masked CRC-32C (4), all
little-endian.  The payload is the document's id (8 bytes) and its token ids,
2 bytes each where every id fits, else 4.  The index file beside it holds a
record's position in the data file and its number of tokens (8 bytes each),
so a reader can take any record without reading those before it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gondola.llm.bpe import PieceCache
from gondola.llm.checksums import crc32c
from gondola.llm.files import attempt_name, create, open_input
from gondola.llm.stored import stored
from gondola.llm.textarrays import lists, ragged, text_slices

_FRAME = 16
#: Stands for a missing id in the files.
_NO_ID = -(2**63)
#: Bytes read at once.
READ_BYTES = 4 << 20


def _masked(crc: np.ndarray) -> np.ndarray:
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(0xA282EAD8)


def frame_records(ids: np.ndarray, tokens: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(the records' bytes, where each starts and the last ends) of sequences of counts tokens each."""
    width = tokens.dtype.itemsize
    size = 8 + counts * width
    ends = np.concatenate([[0], np.cumsum(size + _FRAME)])
    at, out = ends[:-1], np.zeros(ends[-1], np.uint8)
    eight, four = np.arange(8), np.arange(4)
    length = size.astype("<u8").view(np.uint8).reshape(-1, 8)
    out[at[:, None] + eight] = length
    out[at[:, None] + 8 + four] = _masked(crc32c(length.ravel(), 8 * np.arange(len(at) + 1))).astype("<u4").view(np.uint8).reshape(-1, 4)
    out[at[:, None] + 12 + eight] = ids.astype("<i8").view(np.uint8).reshape(-1, 8)
    out[ragged(at + 20, counts * width)] = tokens.view(np.uint8)
    payload = out[ragged(at + 12, size)]
    sums = _masked(crc32c(payload, np.concatenate([[0], np.cumsum(size)])))
    out[ends[1:, None] - 4 + four] = sums.astype("<u4").view(np.uint8).reshape(-1, 4)
    return out, ends


def parse_records(data: np.ndarray, starts: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, tokens one after the other) of the records at starts; raises ValueError where a checksum does not fit."""
    size = 8 + counts * width
    four, eight = np.arange(4), np.arange(8)
    length = data[starts[:, None] + eight]
    payload = data[ragged(starts + 12, size)]
    for bytes_, offsets, at in ((length.ravel(), 8 * np.arange(len(starts) + 1), starts + 8),
                                (payload, np.concatenate([[0], np.cumsum(size)]), starts + 12 + size)):
        if (_masked(crc32c(bytes_, offsets)) != data[at[:, None] + four].view("<u4").ravel()).any():
            raise ValueError("a record does not match its checksum")
    if (length.view("<u8").ravel() != size).any():
        raise ValueError("a record's length is not the one in the index")
    ids = data[starts[:, None] + 12 + eight].view("<i8").ravel()
    return ids, data[ragged(starts + 20, counts * width)].view(f"<u{width}")


class LibraryMerge:
    """Encodes distinct pieces of text with the tokenizers library.

    The library spends more on a call's result than on a short piece, so
    pieces go to it as the lines of small texts.  A line end is a token of
    its own there and shows where a piece's tokens stop.
    """

    LINES = 64

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        (self.line_end,) = self.tokenizer.encode("\n", add_special_tokens=False).ids

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        whole = data.tobytes()
        pieces = [whole[a:a + n].decode("utf-8") for a, n in zip(starts.tolist(), lengths.tolist())]
        blank = np.array([x.isspace() for x in pieces], bool)  # would run into the line ends
        lines = [x for x, alone in zip(pieces, blank.tolist()) if not alone]
        alone = self._encode([pieces[i] for i in np.flatnonzero(blank)])
        none = [np.zeros(0, np.int32)]
        ids = np.concatenate(none + self._encode(["\n".join(lines[i:i + self.LINES]) + "\n" for i in range(0, len(lines), self.LINES)]))
        ends = np.flatnonzero(ids == self.line_end)
        counts = np.zeros(len(pieces), np.int64)
        counts[~blank] = np.diff(ends, prepend=-1) - 1
        counts[blank] = [len(x) for x in alone]
        out, begin = np.zeros(counts.sum(), np.int32), np.cumsum(counts) - counts
        out[ragged(begin[~blank], counts[~blank])] = np.delete(ids, ends)
        out[ragged(begin[blank], counts[blank])] = np.concatenate(none + alone)
        return out, counts


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Tokenize docs and write their records in ascending doc_id order; returns one row for each file.

    tokenizer is the path of a byte-level BPE tokenizer file on every
    machine; end_id follows each document.  Null texts count as empty.  Rows without
    doc_id come first, rows that share one are ordered by their text.
    The rows returned name the finished files: number, path, width, records,
    tokens and first_token, the tokens in all files before.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # The ids' ranges come from a scan that does not tokenize.
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, number = PieceCache(LibraryMerge(tokenizer)), TaskContext.get().partitionId()
        width = 2 if cache.merge.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
        path, data_file = f"{folder}/{attempt_name(number, '.records')}", None
        records = tokens = position = 0
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                if data_file is None:
                    data_file, index_file = create(path), create(f"{path}.index")
                ids, counts = cache.encode(data, offsets)
                out = np.full(len(ids) + len(counts), end_id, f"<u{width}")
                out[ragged(np.cumsum(counts + 1) - counts - 1, counts)] = ids
                names = batch.column(0).slice(first, len(counts)).fill_null(_NO_ID).to_numpy()
                framed, ends = frame_records(names, out, counts + 1)
                data_file.write(framed.tobytes())
                index_file.write(np.stack([ends[:-1] + position, counts + 1], 1).astype("<i8").tobytes())
                records, tokens, position = records + len(counts), tokens + len(out), position + int(ends[-1])
        if data_file is not None:
            data_file.close()
            index_file.close()
            yield pa.RecordBatch.from_pydict({"number": [number], "path": [path], "width": [width], "records": [records], "tokens": [tokens]})

    files = stored(ordered.mapInArrow(write, "number long, path string, width long, records long, tokens long"), "record-files")
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)  # over files, not records
    return files.withColumn("first_token", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_records(files: DataFrame, seed: int | None = None) -> DataFrame:
    """doc_id, start (tokens of all documents before it) and token_ids of every record in the files.

    Each file is read through its index a few MB at a time; with a seed,
    the stretches of a file come in a shuffled order, and so do the records within each.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                with open_input(f"{file['path']}.index") as f:
                    at, counts = np.frombuffer(f.read(), "<i8").reshape(-1, 2).T
                ends = at + _FRAME + 8 + counts * file["width"]
                token = np.cumsum(counts) - counts + file["first_token"]
                cuts = np.flatnonzero(np.diff(at // READ_BYTES, prepend=-1))
                stretches = np.stack([cuts, np.append(cuts[1:], len(at))], 1)
                random = np.random.default_rng(seed)
                if seed is not None:
                    random.shuffle(stretches)
                with open_input(file["path"]) as f:
                    for a, b in stretches.tolist():
                        f.seek(int(at[a]))
                        data = np.frombuffer(f.read(int(ends[b - 1] - at[a])), np.uint8)
                        rows = np.arange(a, b) if seed is None else random.permutation(np.arange(a, b))
                        ids, tokens = parse_records(data, at[rows] - at[a], counts[rows], file["width"])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(ids, mask=ids == _NO_ID), pa.array(token[rows]), lists(tokens.astype(np.int32), counts[rows])],
                            ["doc_id", "start", "token_ids"])

    # A plain number of partitions: Spark would merge those of so small a table, and one task would read all files.
    spread = files.select("path", "width", "first_token").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, token_ids array<int>")
