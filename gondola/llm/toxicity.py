"""Score texts for toxicity with a classifier trained by weak supervision.

Voters are word lists, patterns (words with a common beginning) that stand
out in texts marked as toxic, and the marks themselves, which may be wrong.  A label
model weighs them, and a linear classifier learns its posterior labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.llm.labelmodel import fit_label_model, fit_linear, with_score
from gondola.llm.textarrays import ALPHANUMERIC, Words, mix, text_slices

#: Common insults, by language; each list is a voter.
LEXICONS = {
    "en": ("idiot", "moron", "stupid", "dumb", "loser", "scum", "trash", "pathetic", "worthless", "disgusting", "clown",
           "imbecile", "fool", "jerk", "bastard"),
    "de": ("idiot", "dumm", "blöd", "trottel", "abschaum", "versager", "wertlos", "widerlich", "erbärmlich", "arschloch"),
    "es": ("idiota", "imbécil", "estúpido", "estúpida", "basura", "escoria", "patético", "asqueroso", "inútil", "payaso"),
    "fr": ("idiot", "imbécile", "stupide", "crétin", "ordure", "minable", "pathétique", "dégoûtant", "connard", "raté"),
}
#: Lengths in bytes of the word beginnings that can be patterns.
BEGINNINGS = (3, 4, 5, 6)
#: Patterns are told apart by so many bits of their hash.
BITS = 18
#: Patterns that become voters.
PATTERNS = 300


def _patterns(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, pattern, share) of each text's words and word beginnings; share is the root of their part of its distinct words."""
    words = Words(data, offsets, ALPHANUMERIC)
    rows = np.repeat(np.arange(len(words.counts)), words.counts)
    _, one = np.unique(mix(words.hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    one.sort()
    rows, starts, hashes = rows[one], words.starts[one], words.hashes[one]
    values = np.append(ALPHANUMERIC[data], np.zeros(max(BEGINNINGS), np.uint64))
    found, begin, inside = [(rows, hashes)], np.zeros(len(starts), np.uint64), np.ones(len(starts), bool)
    for length in range(1, max(BEGINNINGS) + 1):
        letter = np.where(starts + length <= offsets[1:][rows], values[starts + length - 1], np.uint64(0))
        inside &= letter != 0
        begin = begin * np.uint64(0xD6E8FEB86659FD93) + letter
        if length in BEGINNINGS:
            found.append((rows[inside], mix(begin[inside] + np.uint64(length))))
    text, pattern = (np.concatenate(x) for x in zip(*found))
    pair, times = np.unique(text << BITS | (pattern >> np.uint64(64 - BITS)).astype(np.int64), return_counts=True)
    distinct = np.bincount(rows, minlength=len(words.counts))
    return pair >> BITS, pair & ((1 << BITS) - 1), np.sqrt(times / (distinct[pair >> BITS] + 20))


def _word_hashes(words: tuple[str, ...]) -> np.ndarray:
    data = [w.encode() for w in words]
    return Words(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]), ALPHANUMERIC).hashes


def _lexicon_shares(data: np.ndarray, offsets: np.ndarray, lexicons: list[np.ndarray]) -> np.ndarray:
    """(texts, lists): the root of the part of a text's words that are in each list."""
    words = Words(data, offsets, ALPHANUMERIC)
    rows = np.repeat(np.arange(len(words.counts)), words.counts)
    hits = [np.bincount(rows[np.isin(words.hashes, x)], minlength=len(words.counts)) for x in lexicons]
    return np.sqrt(np.stack(hits, 1) / (words.counts[:, None] + 20))


@dataclass
class ToxicityModel:
    """Weights of patterns (numbers in ascending order) and word lists."""

    patterns: np.ndarray
    weights: np.ndarray
    bias: float
    lexicons: list[np.ndarray]

    def features(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, column, value); the columns are the patterns, then the word lists."""
        text, pattern, share = _patterns(data, offsets)
        at = np.minimum(np.searchsorted(self.patterns, pattern), max(0, len(self.patterns) - 1))
        known = self.patterns[at] == pattern if len(self.patterns) else np.zeros(len(pattern), bool)
        lists = _lexicon_shares(data, offsets, self.lexicons)
        row, column = np.nonzero(lists)
        return (np.concatenate([text[known], row]), np.concatenate([at[known], column + len(self.patterns)]),
                np.concatenate([share[known], lists[row, column]]))

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text, column, value = self.features(data, offsets)
        odds = np.bincount(text, value * self.weights[column], len(offsets) - 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(odds, -40, 40)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, lexicons: dict[str, tuple[str, ...]] = LEXICONS, sample: int = 20_000) -> ToxicityModel:
    """Learn from the texts of docs that labels (doc_id, toxic: 0 or 1) marks.

    At most ``sample`` marked documents are used, chosen by a hash of their
    id.  Labels without doc_id or mark are ignored; a document marked both
    ways counts as toxic.  Without any marked document every score is 0.5.
    """
    marks = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("mark"))
    marks = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    marked = docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id").select("mark", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = np.zeros(1 << BITS, np.int64), np.zeros(1 << BITS)
        for batch in batches:
            mark = batch.column(0).to_numpy()
            for first, data, offsets in text_slices(batch.column(1)):
                text, pattern, _ = _patterns(data, offsets)
                texts += np.bincount(pattern, minlength=len(texts))
                toxic += np.bincount(pattern, mark[first + text], len(texts))
        seen = np.flatnonzero(texts)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, texts[seen], toxic[seen])], ["pattern", "texts", "toxic"])

    # At most 2 ** BITS rows, however many texts there are.
    counts = marked.mapInArrow(count, "pattern long, texts long, toxic double").groupBy("pattern").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")).toArrow()
    total, share = marked.agg(F.count("*"), F.coalesce(F.avg("mark"), F.lit(0.5))).first()
    pattern, texts, toxic = (counts.column(c).to_numpy() for c in ("pattern", "texts", "toxic"))
    # How far a pattern's toxic texts exceed what chance gives, in standard deviations.
    chance = texts * share * (1 - share) * (1 - np.minimum(texts, total - 1) / max(total, 1))
    stands_out = (toxic - texts * share) / np.sqrt(chance + 1)
    best = np.lexsort([pattern, -stands_out])[:PATTERNS]
    chosen = np.sort(pattern[best[stands_out[best] > 2]])
    hashed = [_word_hashes(words) for words in lexicons.values()]
    model = ToxicityModel(chosen, np.zeros(len(chosen) + len(hashed)), 0.0, hashed)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                text, column, value = model.features(data, offsets)
                order = np.argsort(text, kind="stable")
                ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(offsets) - 1))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(offsets) - 1),
                     *(pa.ListArray.from_arrays(pa.array(ends), pa.array(x[order])) for x in (column, value))], ["mark", "columns", "values"])

    table = marked.mapInArrow(features, "mark double, columns array<long>, values array<double>").toArrow().combine_chunks()
    if not len(table):
        return model
    mark = table.column("mark").to_numpy()
    columns, values = (table.column(c).combine_chunks() for c in ("columns", "values"))
    sizes = np.diff(columns.offsets.to_numpy())
    rows, columns, values = np.repeat(np.arange(len(mark)), sizes), columns.flatten().to_numpy(), values.flatten().to_numpy()
    # A voter needs more of its words than the halfway point between marked and other texts.
    width, toxic = len(model.weights), mark > 0
    means = [np.bincount(columns, values * side[rows], width) / max(1, side.sum()) for side in (toxic, ~toxic)]
    votes = np.full((len(mark), width + 1), -1, np.int8)
    enough = values > sum(means)[columns] / 2
    votes[rows[enough], columns[enough]] = 1
    votes[:, -1] = np.where(toxic, 1, -1)
    likelier = fit_label_model(votes, mark * 0.98 + 0.01, independent=width).posterior(votes) > 0.5
    truth = np.where(likelier, 0.99, 0.01)
    model.weights, model.bias = fit_linear(rows, columns, values, truth, len(model.weights))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, into: str = "toxicity") -> DataFrame:
    """docs with a score from 0 to 1, higher for texts that are likelier toxic.

    Null and empty texts get the score of a text without any sign.  All other
    columns stay; one that is named like the new one is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_score(docs, into, lambda data, offsets: shared.value.score(data, offsets))
