"""Score texts with a language model: context-tree weighting over bytes, and a word-count baseline.

A byte is coded as eight binary decisions.  Each decision is predicted in
every context of up to DEPTH bytes before it, with Krichevsky-Trofimov
estimates, and the estimates of all depths are mixed with the weights that
the training texts give each depth.

Every context that occurs in training counts, so the tree grows with the
texts and is never in one place.  Contexts of more than TOP bytes are weighed
and used in tasks that each hold all that share their nearest TOP + 1 bytes;
only the contexts above them, which the number of bytes bounds, go to every task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.llm.stored import stored
from gondola.llm.textarrays import SPACED, Words, lists, ragged, text_slices

DEPTH = 5
#: Contexts of up to so many bytes are known to every task.
TOP = 2
#: Bytes with their contexts that make up one part in so many of all are common; at most so many can be.
COMMON_CODES = 1 << 21
#: Words that make up one part in so many of all are common; at most so many can be.
COMMON_WORDS = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_contexts(data: np.ndarray, words: Words, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """(codes, bounds of each text): every byte of the texts with the DEPTH bytes before it.

    A text is coded as a space and the lower-case word for each word, then a
    zero byte.  A code holds the byte in its lowest 8 bits, then the nearest
    byte before it, and so on; places before the text are zero.
    """
    ends = np.append(words.starts[1:], len(data))
    inside = SPACED[data] != 0
    total = np.concatenate([[0], np.cumsum(inside)])
    lengths = total[ends] - total[words.starts]
    row = np.repeat(np.arange(texts), words.counts)
    place = np.cumsum(lengths + 1) - lengths + row
    bounds = np.concatenate([[0], np.concatenate([[0], np.cumsum(lengths + 1)])[words.bounds[1:]] + np.arange(1, texts + 1)])
    stream = np.full(bounds[-1], 32, np.int64)
    stream[ragged(place, lengths)] = _LOWER[data[inside]]
    stream[bounds[1:] - 1] = 0
    codes = stream.copy()
    at = np.arange(len(stream)) - np.repeat(bounds[:-1], np.diff(bounds))
    for k in range(1, DEPTH + 1):
        codes[k:] |= np.where(at[k:] >= k, stream[:-k], 0) << (8 * k)
    return codes, bounds


def _node(codes: np.ndarray, depth: int, bit: int) -> np.ndarray:
    """Key of the decision about a byte's bit (0 the highest) in its context of a depth."""
    context = (codes >> 8) & ((1 << 8 * depth) - 1)
    return depth << 56 | context << 8 | 1 << bit | (codes & 255) >> (8 - bit)


def _parents(keys: np.ndarray, depth: int) -> np.ndarray:
    """Keys of the same decisions, of one depth, in contexts that are a byte shorter."""
    return (depth - 1) << 56 | ((keys >> 8) & ((1 << 8 * (depth - 1)) - 1)) << 8 | keys & 255


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3))
    x = x + 4
    return (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - shift


def _block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


@dataclass
class Level:
    """Decisions of one depth in order of their keys, and each one's weight for its own estimate."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    itself: np.ndarray


def leaves(codes: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys, zeros, ones) of all decisions about some bytes in their longest contexts."""
    keys, which = np.unique(np.concatenate([_node(codes, DEPTH, bit) for bit in range(8)]), return_inverse=True)
    one = np.concatenate([(codes >> (7 - bit)) & 1 for bit in range(8)])
    return keys, *(np.bincount(which, np.tile(times, 8) * x, len(keys)) for x in (1 - one, one))


def weigh(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, split: np.ndarray | None, depths: range) -> tuple[list[Level], tuple]:
    """Levels of the given depths, deepest first, and (keys, zeros, ones, split) of the depth above them.

    A decision's weight for itself is its estimate's share of the mixture of
    itself and its children.  split holds the children's log probability for
    the deepest decisions, or is None where these have no children.
    """
    levels = []
    for depth in depths:
        own = _block(zeros, ones)
        mixed = own if split is None else np.logaddexp(own, split) - math.log(2)
        levels.append(Level(keys, zeros, ones, np.ones(len(keys)) if split is None else np.exp(own - math.log(2) - mixed)))
        if depth:
            keys, parent = np.unique(_parents(keys, depth), return_inverse=True)
            zeros, ones, split = (np.bincount(parent, x, len(keys)) for x in (zeros, ones, mixed))
    return levels, (keys, zeros, ones, split)


@dataclass
class ContextTree:
    """For every decision the mixed probability of a one, and what its children start from.

    passed is the part of that probability settled at depths up to the
    decision's, rest the weight left for its children.
    """

    keys: np.ndarray
    ones: np.ndarray
    passed: np.ndarray
    rest: np.ndarray

    @classmethod
    def empty(cls) -> ContextTree:
        return cls(np.zeros(0, np.int64), *np.zeros((3, 0)))

    def grown(self, levels: list[Level]) -> ContextTree:
        """The tree with the levels, deepest first, that follow its own."""
        parts, depth = [self], DEPTH + 1 - len(levels) if len(self.keys) else 0
        for depth, level in enumerate(reversed(levels), depth):
            passed, rest = np.zeros(len(level.keys)), np.ones(len(level.keys))
            if depth:
                parent = np.searchsorted(parts[-1].keys, _parents(level.keys, depth))
                passed, rest = parts[-1].passed[parent], parts[-1].rest[parent]
            estimate = (level.ones + 0.5) / (level.zeros + level.ones + 1)
            parts.append(ContextTree(
                level.keys, passed + rest * estimate, passed + rest * level.itself * estimate, rest * (1 - level.itself)))
        return ContextTree(*(np.concatenate([getattr(x, f.name) for x in parts]) for f in fields(self)))

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """Log10 probability of each byte in its context; decisions never seen at any depth are even."""
        total = np.zeros(len(codes))
        for bit in range(8):
            p = np.full(len(codes), 0.5)
            todo = np.arange(len(codes))
            for depth in range(DEPTH, -1, -1):
                at, found = _find(self.keys, _node(codes[todo], depth, bit))
                p[todo[found]] = self.ones[at[found]]
                todo = todo[~found]
                if not len(todo):
                    break
            total += np.log10(np.where((codes >> (7 - bit)) & 1, p, 1 - p))
        return total


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value is in a sorted table, and whether it is there."""
    at = np.minimum(np.searchsorted(table, values), max(0, len(table) - 1))
    return at, table[at] == values if len(table) else np.zeros(len(values), bool)


def _counted(column: str, training: DataFrame, count) -> DataFrame:
    """Sum of what count finds in the training texts: (values, times) of a slice."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [count(data, Words(data, offsets, SPACED)) for _, data, offsets in text_slices(batch.column(0))]
            if parts:
                values, times = (np.concatenate(x) for x in zip(*parts))
                order = np.argsort(values, kind="stable")
                values, times = values[order], times[order]
                first = np.flatnonzero(np.diff(values, prepend=values[:1] - 1)) if len(values) else np.zeros(0, int)
                times = np.add.reduceat(times, first) if len(first) else times
                yield pa.RecordBatch.from_arrays([pa.array(values[first]), pa.array(times)], [column, "times"])

    return training.select("text").mapInArrow(scan, f"{column} long, times long").groupBy(column).agg(F.sum("times").alias("times"))


def _together(grams: DataFrame) -> DataFrame:
    """All codes that share their nearest TOP + 1 bytes of context in one partition."""
    return grams.repartition(F.expr(f"(code >> 8) & {(1 << 8 * (TOP + 1)) - 1}"))


def _whole(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """The columns of a partition; none if it has no rows."""
    parts = [batch for batch in batches if len(batch)]
    return [x.to_numpy() for x in pa.Table.from_batches(parts).columns] if parts else []


def fit_top(grams: DataFrame) -> ContextTree:
    """Weigh all depths from the counts of every code; the tree's part of up to TOP bytes of context."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if columns := _whole(batches):
            _, above = weigh(*leaves(*columns), None, range(DEPTH, TOP, -1))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in above], ["key", "zeros", "ones", "split"])

    sums = [F.sum(c).alias(c) for c in ("zeros", "ones", "split")]
    nodes = _together(grams.select("code", "times")).mapInArrow(split, "key long, zeros double, ones double, split double").groupBy("key").agg(*sums).toArrow()
    order = np.argsort(nodes.column("key").to_numpy())
    levels, _ = weigh(*(x.to_numpy()[order] for x in nodes.columns), range(TOP, -1, -1))
    return ContextTree.empty().grown(levels if len(order) else [])


def score_codes(grams: DataFrame, top: Broadcast) -> DataFrame:
    """(code, score) of the wanted ones among (code, times in training, wanted)."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = _whole(batches)
        if columns and columns[2].any():
            codes, times, wanted = columns
            seen, tree = times > 0, top.value
            if seen.any():
                tree = tree.grown(weigh(*leaves(codes[seen], times[seen]), None, range(DEPTH, TOP, -1))[0])
            codes = np.sort(codes[wanted])
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(tree.log10(codes))], ["code", "score"])

    return _together(grams).mapInArrow(score, "code long, score double")


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every document by models of the training texts.

    Texts are lower-cased (A-Z) and read as words between ASCII white space
    and one end.  Columns: doc_id; n_tokens, words and the end; n_known, those
    that occur in training; train_tokens; base_score, the log10 probability
    by smoothed word counts; score, the log10 probability by the context
    tree; bits_per_byte, the code length it stands for.

    Null and empty texts have only an end.  Every row gives a row, repeated
    ones too.  With no training texts all words are unknown and every
    decision is even.  Other columns are ignored.
    """
    spark = docs.sparkSession

    def words_of(data: np.ndarray, words: Words):
        return np.unique(words.hashes.view(np.int64), return_counts=True)

    counts = stored(_counted("word", training, words_of), "word-counts")
    ends = training.count()
    n_words, distinct = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    total, distinct = n_words + ends, distinct + (ends > 0)
    below = math.log10(total + 0.5 * (distinct + 1))
    is_common = F.col("times") * COMMON_WORDS >= n_words
    common = counts.where(is_common).toArrow().sort_by("word")

    def contexts(data: np.ndarray, words: Words):
        return np.unique(byte_contexts(data, words, len(words.counts))[0], return_counts=True)

    grams = stored(_counted("code", training, contexts), "contexts")
    n_bytes = grams.agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]
    top = spark.sparkContext.broadcast(fit_top(grams))
    common_codes = score_codes(grams.withColumn("wanted", F.col("times") * COMMON_CODES >= n_bytes), top).toArrow().sort_by("code")
    shared = spark.sparkContext.broadcast([x.to_numpy() for x in (*common.columns, *common_codes.columns)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, times, common_codes, scores = shared.value
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                words = Words(data, offsets, SPACED)
                size = len(words.counts)
                codes, bounds = byte_contexts(data, words, size)
                distinct, which = np.unique(codes, return_inverse=True)
                at, known = _find(common_codes, distinct)
                byte_score = np.zeros(len(distinct))
                byte_score[known] = scores[at[known]]
                text_score = np.add.reduceat(byte_score[which], bounds[:-1])
                other = np.flatnonzero(~known[which])
                # A code has 48 bits and a slice at most 2**15 texts.
                others, repeats = np.unique((np.searchsorted(bounds, other, side="right") - 1) << 48 | codes[other], return_counts=True)
                others = lists(pa.StructArray.from_arrays([pa.array(others & ((1 << 48) - 1)), pa.array(repeats)], ["code", "repeats"]),
                               np.bincount(others >> 48, minlength=size))
                row = np.repeat(np.arange(size), words.counts)
                hashes = words.hashes.view(np.int64)
                at, known = _find(common, hashes)
                base = np.bincount(row[known], np.log10(times[at[known]] + 0.5) - below, size) + math.log10(ends + 0.5) - below
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number + np.arange(size)), batch.column(0).slice(first, size), pa.array(words.counts + 1),
                     pa.array(np.bincount(row[known], minlength=size) + (ends > 0)), pa.array(base), pa.array(text_score),
                     pa.array(np.diff(bounds)), lists(hashes[~known], np.bincount(row[~known], minlength=size)), others],
                    ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "bytes", "rare", "codes"])
                number += size

    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    scanned = stored(docs.mapInArrow(
        scan, f"row long, doc_id {kind}, n_tokens long, n_known long, base_score double, score double, bytes long, rare array<long>, "
              "codes array<struct<code: long, repeats: long>>"), "scores")
    # Common words and codes are settled where they are read, so none that training has often has many rows here.
    rare = scanned.select("row", F.explode("rare").alias("word")).join(counts.where(~is_common), "word", "left")
    rare = rare.select("row", F.col("times").isNotNull().cast("long").alias("n_known"),
                       (F.log10(F.coalesce("times", F.lit(0)) + 0.5) - below).alias("base_score"))
    codes = scanned.select("row", F.inline("codes"))
    wanted = codes.select("code").distinct().select("code", F.lit(0).cast("long").alias("times"), F.lit(True).alias("wanted"))
    scores = stored(score_codes(grams.withColumn("wanted", F.lit(False)).unionByName(wanted), top), "code-scores")
    codes = codes.join(scores, "code").select("row", (F.col("score") * F.col("repeats")).alias("code_score"))
    rest = rare.unionByName(codes, allowMissingColumns=True).groupBy("row").agg(
        F.sum("n_known").alias("more_known"), F.sum("base_score").alias("more_score"), F.sum("code_score").alias("more_code_score"))
    return scanned.drop("rare", "codes").join(rest, "row", "left").withColumn(
        "score", F.col("score") + F.coalesce("more_code_score", F.lit(0.0))).select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_score", F.lit(0.0))).alias("base_score"), "score",
        (-F.col("score") / math.log10(2) / F.col("bytes")).alias("bits_per_byte"))
