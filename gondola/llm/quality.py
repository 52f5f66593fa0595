"""Tell prose from junk without hand-given labels.

Simple rules about repetition, symbols, capitals and layout each vote on a
sample of the texts.  A label model estimates how accurate they are, and a
hashed linear scorer learns its posterior labels, so that it also judges
texts on which the rules have no opinion.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.llm.labelmodel import fit_linear, posterior_of_kinds, with_score
from gondola.llm.textarrays import SPACED, Words, mix, segment_hashes, text_slices

#: What each rule measures, the share up to which it votes for prose, and the share from which it votes for junk.
#: The last ones are loose: they overlap with the others, and prose with many numbers or set phrases also trips them.
RULES = {
    "words that repeat one of the three before": (0.1, 0.3),
    "words without a letter or digit": (0.05, 0.15),
    "symbols among the characters": (0.03, 0.12),
    "capitals among the ASCII letters": (0.15, 0.5),
    "exclamation marks per word": (0.05, 0.3),
    "words of over 30 bytes": (0.02, 0.2),
    "characters other than letters": (0.05, 0.1),
    "words with a symbol or exclamation mark at their end": (0.02, 0.08),
    "word pairs that the text has had before": (0.1, 0.25),
    "words of one byte": (0.1, 0.2),
}
#: Texts of fewer words get no votes.
LEAST_WORDS = 5
#: Kinds of words are told apart by so many bits of their hash.
BITS = 12

_BYTES = np.arange(256)
_UPPER, _LOWER = (_BYTES >= 65) & (_BYTES < 91), (_BYTES >= 97) & (_BYTES < 123)
_DIGIT, _WIDE = (_BYTES >= 48) & (_BYTES < 58), _BYTES >= 128
_SIGN = (_BYTES > 32) & (_BYTES < 127) & ~_UPPER & ~_LOWER & ~_DIGIT
_SYMBOL = _SIGN & ~np.isin(_BYTES, list(b".,;:'\"-()?!/"))
#: Capitals, other letters and digits are a kind each; every sign is its own.
_KIND = np.where(_UPPER, 1, np.where(_LOWER | _WIDE, 2, np.where(_DIGIT, 3, np.where(_SIGN, _BYTES + 4, 0)))).astype(np.uint64)


def _repeats(words: Words, rows: np.ndarray) -> np.ndarray:
    """Whether each word is one of the three before it in its text."""
    again = np.zeros(len(rows), bool)
    for back in (1, 2, 3):
        again[back:] |= (words.hashes[back:] == words.hashes[:-back]) & (rows[back:] == rows[:-back])
    return again


def _repeated_pairs(words: Words, rows: np.ndarray) -> np.ndarray:
    """How many word pairs of each text are not new in it."""
    inside = rows[1:] == rows[:-1]
    pairs = mix(words.hashes[:-1] * np.uint64(0xD6E8FEB86659FD93) + words.hashes[1:])[inside] if len(rows) else words.hashes
    rows, texts = rows[1:][inside], len(words.counts)
    _, new = np.unique(mix(pairs + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    return np.bincount(rows, minlength=texts) - np.bincount(rows[new], minlength=texts)


def rule_votes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """(texts, rules): 1 for prose, -1 for junk, 0 for no opinion."""
    words = Words(data, offsets, SPACED)
    texts, counts = len(words.counts), words.counts
    rows = np.repeat(np.arange(texts), counts)
    of = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask[data])])[offsets])
    plain = np.concatenate([[0], np.cumsum((_UPPER | _LOWER | _DIGIT | _WIDE)[data])])
    solid = np.concatenate([[0], np.cumsum(SPACED[data] != 0)])
    ends = np.append(words.starts[1:], len(data))
    bare = plain[ends] == plain[words.starts]
    length = solid[ends] - solid[words.starts]
    shares = np.stack([
        np.bincount(rows, _repeats(words, rows), texts) / np.maximum(counts, 1),
        np.bincount(rows, bare, texts) / np.maximum(counts, 1),
        of(_SYMBOL) / np.maximum(of(_BYTES > 32), 1),
        of(_UPPER) / np.maximum(of(_UPPER | _LOWER), 1),
        of(_BYTES == 33) / np.maximum(counts, 1),
        np.bincount(rows, length > 30, texts) / np.maximum(counts, 1),
        1 - of(_UPPER | _LOWER | _WIDE) / np.maximum(of(_BYTES > 32), 1),
        np.bincount(rows, ~bare & (_SYMBOL | (_BYTES == 33))[data[words.starts + length - 1]], texts) / np.maximum(counts, 1),
        _repeated_pairs(words, rows) / np.maximum(counts, 1),
        np.bincount(rows, length == 1, texts) / np.maximum(counts, 1),
    ], 1)
    good, bad = np.array(list(RULES.values())).T
    return np.where(counts[:, None] < LEAST_WORDS, 0, (shares <= good).astype(int) - (shares >= bad)).astype(np.int8)


def word_kinds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, kind, share): how large a part of each text's words is of each kind.

    A word's kind is the order of capitals, letters, digits and signs in it,
    whatever their number, and whether the word has just been used.
    """
    words = Words(data, offsets, SPACED)
    rows = np.repeat(np.arange(len(words.counts)), words.counts)
    kind = _KIND[data]
    first = np.zeros(len(data), bool)
    first[words.starts] = True
    keep = (SPACED[data] != 0) & (first | (kind != np.roll(kind, 1)))
    at = np.concatenate([[0], np.cumsum(keep)])[words.starts]
    shape = mix(segment_hashes(kind[keep] + np.uint64(1), at) + _repeats(words, rows).astype(np.uint64))
    pair, times = np.unique(rows << BITS | (shape >> np.uint64(64 - BITS)).astype(np.int64), return_counts=True)
    return pair >> BITS, pair & ((1 << BITS) - 1), np.sqrt(times / (words.counts[pair >> BITS] + 5))


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text, kind, share = word_kinds(data, offsets)
        odds = np.bincount(text, share * self.weights[kind], len(offsets) - 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(odds, -40, 40)))


def fit_quality(docs: DataFrame, sample: int = 20_000) -> QualityModel:
    """Learn from about ``sample`` texts of docs, chosen by a hash; null texts are ignored.

    Without any text every score is 0.5.
    """
    texts = docs.where("text is not null").select("text")
    total = texts.count()
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(min(1, sample / max(total, 1)) * (1 << 30)))
    # Of equal texts one is enough; it also bounds the sample where one text is very frequent.
    chosen = chosen.groupBy(F.xxhash64("text").alias("same")).agg(F.first("text").alias("text"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                text, kind, share = word_kinds(data, offsets)
                ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(offsets) - 1))]).astype(np.int32)
                votes = rule_votes(data, offsets)
                steps = np.arange(len(votes) + 1, dtype=np.int32) * votes.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(a), pa.array(b)) for a, b in ((steps, votes.ravel()), (ends, kind), (ends, share))],
                    ["votes", "kinds", "shares"])

    table = chosen.select("text").mapInArrow(features, "votes array<tinyint>, kinds array<long>, shares array<double>").toArrow().combine_chunks()
    if not len(table):
        return QualityModel(np.zeros(1 << BITS), 0.0)
    votes, kinds, shares = (table.column(c).combine_chunks() for c in ("votes", "kinds", "shares"))
    rows = np.repeat(np.arange(len(kinds)), np.diff(kinds.offsets.to_numpy()))
    votes = votes.flatten().to_numpy().reshape(len(kinds), -1)
    truth = posterior_of_kinds(votes)
    return QualityModel(*fit_linear(rows, kinds.flatten().to_numpy(), shares.flatten().to_numpy(), truth, 1 << BITS))


def score_quality(docs: DataFrame, model: QualityModel, into: str = "quality") -> DataFrame:
    """docs with a score from 0 (junk) to 1 (prose).

    Null and empty texts get the score of a text without any sign.  All other
    columns stay; one that is named like the new one is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_score(docs, into, lambda data, offsets: shared.value.score(data, offsets))
