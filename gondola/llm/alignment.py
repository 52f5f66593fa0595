"""Align the tokens of two tokenizers on the same texts, and count which tokens correspond.

A byte at which tokens of both end is a cut; between cuts lie groups of
tokens that spell the same bytes.  Two tokens are linked where their bytes
overlap.  Most groups are one token on either side with the same bytes.  A
table made from the vocabularies gives the partner of such a token, so these
links are counted in an array as long as the vocabulary.  Only the other
links are expanded into pairs, and only these pairs are shuffled.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.llm.bpe import PieceCache
from gondola.llm.records import LibraryMerge
from gondola.llm.stored import stored
from gondola.llm.textarrays import RAW, lists, ragged, segment_hashes, text_slices

#: A pair of tokens is common when it makes up more than one in so many of all documents' pairs.
COMMON = 1 << 18
#: Words that a task remembers with their tokens.
REMEMBERED = 1 << 17
#: Bytes of token ids compared at once.
SLICE_BYTES = 1 << 18


@dataclass
class Spelling:
    """The bytes of every token of a vocabulary."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Spelling:
        lengths = np.array([len(t) for t in tokens], np.int64)
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ragged(self.starts[ids], self.lengths[ids])]


def byte_level_tokens(path: str) -> list[bytes]:
    """The tokens of a byte-level tokenizer file, whose vocabulary writes each byte as a printable character."""
    printable = [b for b in range(256) if 33 <= b < 127 or 161 <= b != 173]
    byte = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(sorted({*range(256)} - {*printable}))}
    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    ids = file["model"]["vocab"]
    special = {t["id"]: t["content"].encode() for t in file.get("added_tokens", [])}
    tokens = [b""] * (max([*ids.values(), *special]) + 1)
    for token, i in ids.items():
        tokens[i] = special[i] if i in special else bytes(byte[c] for c in token)
    return tokens


def piece_tokens(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The pieces of a model; control pieces, which no text has, spell nothing."""
    out = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        out.append(b"" if model.is_control(i) or model.is_unknown(i) else bytes([int(piece[3:5], 16)]) if model.is_byte(i)
                   else piece.replace("▁", " ").encode())
    return out


class PieceEncoder:
    """Encodes texts that begin with a space by a sentence-piece model which adds that space itself.

    Where no piece has a space after another character, merges stay within
    a word and the spaces before it.  Words are then encoded once and remembered.
    """

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.tokens = piece_tokens(self.model)
        self.by_word = not any(b" " in t.lstrip(b" ") for t in self.tokens)
        # Of each word, the tokens' numbers as 32-bit integers.
        self.alone = {b" ": np.array([self.model.piece_to_id("▁")], np.int32).tobytes()}
        self.known = dict(self.alone)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts one after the other, how many each text has)."""
        begins = np.zeros(len(data), bool)
        if self.by_word:
            begins[1:] = (data[1:] == 32) & (data[:-1] != 32)
        begins[offsets[:-1]] = True
        starts = np.flatnonzero(begins)
        _, first, which = np.unique(segment_hashes(RAW[data], starts), return_index=True, return_inverse=True)
        ends, whole = np.append(starts[1:], len(data)), data.tobytes()
        words = [whole[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        if len(self.known) > REMEMBERED:
            self.known = dict(self.alone)
        new = [w for w in words if w not in self.known]
        encoded = self.model.encode([w[1:].decode() for w in new], num_threads=1)
        self.known.update((w, np.array(x, np.int32).tobytes()) for w, x in zip(new, encoded))
        found = [self.known[w] for w in words]
        counts = np.array([len(x) // 4 for x in found], np.int64)
        ids = np.frombuffer(b"".join(found), np.int32)
        per_text = np.diff(np.concatenate([[0], np.cumsum(counts[which])])[np.searchsorted(starts, offsets)])
        return ids[ragged((np.cumsum(counts) - counts)[which], counts[which])], per_text


def _width(spelling: Spelling) -> str:
    """How the ids of a vocabulary are stored: in 2 bytes where these are enough."""
    return "<u2" if len(spelling.lengths) <= 1 << 16 else "<u4"


def _packed(ids: np.ndarray, counts: np.ndarray, width: str) -> pa.Array:
    data = ids.astype(width)
    ends = np.concatenate([[0], np.cumsum(counts)]) * data.itemsize
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


def _spelled(ids: np.ndarray, counts: np.ndarray, spelling: Spelling, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text's tokens, joined, are its bytes."""
    ends = np.concatenate([[0], np.cumsum(spelling.lengths[ids])])[np.concatenate([[0], np.cumsum(counts)])]
    good = np.diff(ends) == np.diff(offsets)
    rows = np.flatnonzero(good)
    sizes = np.diff(offsets)[rows]
    wrong = spelling.spell(ids[np.repeat(good, counts)]) != data[ragged(offsets[:-1][rows], sizes)]
    good[np.repeat(rows, sizes)[wrong]] = False
    return good


def encode_twice(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """row (a number of its own), doc_id, and the tokens a_ids and b_ids of each text with a space before it.

    The ids are stored one after the other as little-endian unsigned integers, of 2 bytes where these are enough for the vocabulary.

    byte_level is the path of a byte-level BPE tokenizer file and pieces that
    of a sentence-piece model, on every machine.  Special tokens' names in texts are
    plain text.  Null and empty texts have no tokens, and neither have those
    whose tokens of one side do not spell the text, such as texts with U+2581.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = PieceCache(LibraryMerge(byte_level)), PieceEncoder(pieces)
        spelling_a, spelling_b = Spelling.of(byte_level_tokens(byte_level)), Spelling.of(b.tokens)
        for batch in batches:
            for first, text, offsets in text_slices(batch.column(1)):
                count = len(offsets) - 1
                data, some = np.insert(text, offsets[:-1], 32), np.diff(offsets) > 0
                offsets = offsets + np.arange(count + 1)
                sides = []
                for encoder, spelling in ((a, spelling_a), (b, spelling_b)):
                    ids, counts = encoder.encode(data, offsets)
                    some &= _spelled(ids, counts, spelling, data, offsets)
                    sides.append((ids, counts, _width(spelling)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, count), *(_packed(ids[np.repeat(some, counts)], counts * some, width) for ids, counts, width in sides)],
                    ["doc_id", "a_ids", "b_ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    encoded = docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, a_ids binary, b_ids binary")
    return stored(encoded.withColumn("row", F.monotonically_increasing_id()), "aligned", compression="zstd")


class Alignment:
    """The links of some texts' tokens; both sides spell the same bytes."""

    def __init__(self, tables: Tables, a_ids: np.ndarray, b_ids: np.ndarray):
        a_end, b_end = np.cumsum(tables.a.lengths[a_ids]), np.cumsum(tables.b.lengths[b_ids])
        a_start = a_end - tables.a.lengths[a_ids]
        first, last = np.searchsorted(b_end, a_start, "right"), np.searchsorted(b_end, a_end, "left")
        #: Of each token of the first side: how many tokens it is linked with, and whether a group ends there.
        self.links, self.cuts = last - first + 1, b_end[last] == a_end if len(a_ids) else np.zeros(0, bool)
        self.b_cuts = np.zeros(len(b_ids), bool)
        self.b_cuts[last[self.cuts]] = True
        #: Tokens that form a group with their partner of the same bytes.
        self.exact = (self.links == 1) & (b_ids[first] == tables.partner[a_ids]) if len(a_ids) else self.cuts
        self.exact &= self.cuts & (tables.a.lengths[a_ids] == tables.b.lengths[b_ids[first]]) if len(a_ids) else self.cuts
        self.others = np.flatnonzero(~self.exact)
        #: The links of all other tokens: the position on the first side, and the pair as one number.
        self.at = np.repeat(self.others, self.links[self.others])
        self.pair = a_ids[self.at] * len(tables.b.lengths) + b_ids[ragged(first[self.others], self.links[self.others])]


@dataclass
class Tables:
    """Both vocabularies, and for each token of the first that of the second with the same bytes, or -1."""

    a: Spelling
    b: Spelling
    partner: np.ndarray

    @classmethod
    def from_files(cls, byte_level: str, pieces: str) -> Tables:
        a, b = byte_level_tokens(byte_level), piece_tokens(sentencepiece.SentencePieceProcessor(model_file=pieces))
        number = {t: i for i, t in enumerate(b) if t}  # a piece comes after the single bytes and wins over them
        return cls(Spelling.of(a), Spelling.of(b), np.array([number.get(t, -1) for t in a], np.int64))

    def slices(self, batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(rows, a_ids, their offsets, b_ids, their offsets) for runs of rows with columns a_ids and b_ids."""
        columns = [(batch.column(name).view(pa.string()), np.dtype(_width(spelling))) for name, spelling in (("a_ids", self.a), ("b_ids", self.b))]
        for first, data, offsets in text_slices(columns[0][0], SLICE_BYTES):
            part = slice(first, first + len(offsets) - 1)
            sides = [(data, offsets)] + [(d, o) for _, d, o in text_slices(columns[1][0][part], 1 << 31)]
            ids = [x for (d, o), (_, width) in zip(sides, columns) for x in (np.frombuffer(d, width).astype(np.int64), o // width.itemsize)]
            yield batch.slice(first, len(offsets) - 1), *ids


def count_pairs(aligned: DataFrame, tables: Tables) -> DataFrame:
    """a_id, b_id and docs: in how many documents each pair of tokens is linked."""
    shared = aligned.sparkSession.sparkContext.broadcast(tables)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = shared.value
        exact, width = np.zeros(len(tables.a.lengths), np.int64), len(tables.b.lengths)

        def rows(pair: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array((pair // width).astype(np.int32)), pa.array((pair % width).astype(np.int32)), pa.array(docs)], ["a_id", "b_id", "docs"])

        for batch in batches:
            for _, a_ids, offsets, b_ids, _ in tables.slices(batch):
                found = Alignment(tables, a_ids, b_ids)
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
                # A pair of equal bytes may also overlap within an irregular group.
                same = found.pair % width == tables.partner[found.pair // width]
                held = np.concatenate([text[found.exact] * len(exact) + a_ids[found.exact], text[found.at[same]] * len(exact) + found.pair[same] // width])
                exact += np.bincount(np.unique(held) % len(exact), minlength=len(exact))
                size = len(exact) * width
                held = np.unique(text[found.at[~same]] * size + found.pair[~same]) % size
                yield rows(*np.unique(held, return_counts=True))
        seen = np.flatnonzero(exact)
        yield rows(seen * width + tables.partner[seen], exact[seen])

    counts = aligned.select("a_ids", "b_ids").mapInArrow(count, "a_id int, b_id int, docs long")
    return stored(counts.groupBy("a_id", "b_id").agg(F.sum("docs").alias("docs")), "token-pairs")


def _group_texts(found: Alignment, a_ids: np.ndarray, b_ids: np.ndarray, numbers: Spelling) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(all groups as text, where the numbers of each a token and of each b token end in it).

    A group is its a ids, a bar and its b ids, with commas between ids and a semicolon after the group.
    """
    a_group, b_group = (np.cumsum(cuts) - cuts for cuts in (found.cuts, found.b_cuts))
    a_size, b_size = (np.bincount(g, minlength=int(found.cuts.sum())) for g in (a_group, b_group))
    a_place = np.arange(len(a_ids)) + (np.cumsum(b_size) - b_size)[a_group]
    b_place = np.arange(len(b_ids)) + np.cumsum(a_size)[b_group]
    ids, mark = np.zeros(len(a_ids) + len(b_ids), np.int64), np.full(len(a_ids) + len(b_ids), ord(","), np.uint8)
    ids[a_place], ids[b_place] = a_ids, b_ids
    mark[a_place[found.cuts]], mark[b_place[found.b_cuts]] = ord("|"), ord(";")
    ends = np.cumsum(numbers.lengths[ids])
    text = numbers.spell(ids)
    text[ends - 1] = mark
    return text, ends[a_place], ends[b_place]


def _sums(texts: int, rows: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
    return np.bincount(rows, values, texts).astype(np.int64)


def alignment_scores(aligned: DataFrame, pairs: DataFrame, tables: Tables) -> DataFrame:
    """How well the tokens of each document of encode_twice correspond, by the counts of count_pairs.

    Columns: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links to
    the token that the first side's token is most often linked with, ties
    included), count_sum (over links, the number of documents with their pair), and
    groups_sha256, a digest of the groups ('' without tokens).

    The counts of common pairs are broadcast, at most COMMON of them, with
    two arrays as long as the vocabulary.  Links of other pairs meet their
    counts in a join; none of them is frequent enough to burden one task.
    """
    size, width = len(tables.a.lengths), len(tables.b.lengths)
    by_token = pairs.groupBy("a_id").agg(F.max("docs").alias("best")).toArrow()  # a row for each token at most
    best = np.zeros(size, np.int64)
    best[by_token["a_id"].to_numpy()] = by_token["best"].to_numpy()
    number = F.col("a_id").cast("long") * width + F.col("b_id")
    total = pairs.agg(F.sum("docs")).first()[0] or 0
    common = pairs.where(F.col("docs") * COMMON > total).select(number.alias("pair"), "docs").toArrow().sort_by("pair")
    shared = aligned.sparkSession.sparkContext.broadcast(
        (tables, best, common["pair"].to_numpy(), common["docs"].to_numpy(), Spelling.of([b"%d," % i for i in range(max(size, width))])))
    fields = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, best, known, counts, numbers = shared.value
        known, counts = np.append(known, np.iinfo(np.int64).max), np.append(counts, 0)
        for batch in batches:
            for part, a_ids, offsets, b_ids, b_offsets in tables.slices(batch):
                found, texts = Alignment(tables, a_ids, b_ids), len(part)
                text = np.repeat(np.arange(texts), np.diff(offsets))
                exact = np.flatnonzero(found.exact)
                at = np.concatenate([exact, found.at])
                pair = np.concatenate([a_ids[exact] * width + tables.partner[a_ids[exact]], found.pair])
                place = np.searchsorted(known, pair)
                there = known[place] == pair
                docs = np.where(there, counts[place], 0)
                of = functools.partial(_sums, texts)
                rare, times = np.unique(text[at[~there]] * (size * width) + pair[~there], return_counts=True)
                written, _, ends = _group_texts(found, a_ids, b_ids, numbers)
                ends, whole = np.concatenate([[0], ends])[b_offsets], written.tobytes()
                digests = [hashlib.sha256(whole[a:b - 1]).hexdigest() if b > a else "" for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                per_text = of(rare // (size * width))
                yield pa.RecordBatch.from_arrays([
                    part.column("row"), part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(np.diff(b_offsets).astype(np.int64)),
                    pa.array(of(text[found.cuts])), pa.array(of(text[at])), pa.array(of(text[at[there & (docs == best[pair // width])]])),
                    pa.array(of(text[at], docs)), pa.array(digests, pa.string()),
                    lists(rare % (size * width), per_text), lists(times.astype(np.int64), per_text),
                ], ["row", "doc_id", *fields, "groups_sha256", "rare", "times"])

    kind = aligned.schema["doc_id"].dataType.simpleString()
    scored = stored(aligned.select("row", "doc_id", "a_ids", "b_ids").mapInArrow(
        score, f"row long, doc_id {kind}, {', '.join(f'{c} long' for c in fields)}, groups_sha256 string, rare array<long>, times array<long>"),
        "alignment-scores", compression="zstd")
    links = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("x")).select("row", F.col("x.rare").alias("pair"), "x.times")
    highest = pairs.groupBy("a_id").agg(F.max("docs").alias("best"))
    counted = pairs.join(highest, "a_id").select(number.alias("pair"), "docs", (F.col("docs") == F.col("best")).alias("is_best"))
    rest = links.join(counted, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("docs")).alias("more_count"))
    return scored.drop("rare", "times").join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"), "groups_sha256")
