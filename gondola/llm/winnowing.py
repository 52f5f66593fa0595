"""Find benchmark passages in training documents by winnowing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gondola.llm.stored import stored
from gondola.llm.textarrays import ALPHANUMERIC, Words, lists, mix, text_slices

#: Words hashed together; shorter windows are hashed whole.
GRAM = 6
#: Bits of the filter that drops document fingerprints no benchmark item has.
FILTER_BITS = 24


def _sliding(x: np.ndarray, width: int, combine, fill) -> np.ndarray:
    """combine of x[i:i+width] for every i, with fill after the end."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = combine(x, np.concatenate([x[step:], np.full(min(step, len(x)), fill, x.dtype)]))
        done += step
    return x


def fingerprints(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(word number, hash) of the k-grams kept for windows of the given length in words.

    Of the k-grams in each window the one with the least hash is kept, so two
    texts that share a whole window share a fingerprint in it.
    """
    n, k = len(words.hashes), min(GRAM, length)
    gram, weight = np.zeros(n, np.uint64), 1
    for i in range(min(k, n)):
        gram[:n - i] += words.hashes[i:] * np.uint64(weight)
        weight = weight * 0xD6E8FEB86659FD93 % 2**64
    gram = mix(gram + np.uint64(length))
    room = np.repeat(words.bounds[1:], words.counts) - np.arange(n)
    least = _sliding(gram, length - k + 1, np.minimum, np.uint64(2**64 - 1))
    least[room < length] = 0  # no window starts here
    # A k-gram is kept if it is the least of one of the windows around it.
    greatest = _sliding(least[::-1], length - k + 1, np.maximum, np.uint64(0))[::-1]
    at = np.flatnonzero((greatest == gram) & (room >= k))
    return at, gram[at].view(np.int64)


def _contexts(words: Words, at: np.ndarray, reach: int, outside: int) -> np.ndarray:
    """The words from reach before to reach after each position; outside stands for places beyond the text."""
    row = np.searchsorted(words.bounds, at, side="right") - 1
    near = at[:, None] + np.arange(-reach, reach + 1)
    inside = (near >= words.bounds[row][:, None]) & (near < words.bounds[row + 1][:, None])
    found = words.hashes[np.clip(near, 0, max(0, len(words.hashes) - 1))].view(np.int64)
    return np.where(inside, found, outside)


def _item_fingerprints(items: DataFrame, window: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1), max_bytes=1 << 18):
                words = Words(data, offsets, ALPHANUMERIC)
                for length in np.unique(np.minimum(words.counts, window)).tolist():
                    at, gram = fingerprints(words, length) if length else (np.zeros(0, int), np.zeros(0, int))
                    row = np.searchsorted(words.bounds, at, side="right") - 1
                    ok = np.minimum(words.counts[row], window) == length
                    at, gram, row = at[ok], gram[ok], row[ok]
                    context = _contexts(words, at, window - 1, 1)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row + first)), pa.array(np.full(len(at), length)), pa.array(gram),
                         lists(context.ravel(), np.full(len(at), context.shape[1]))],
                        ["item_id", "length", "gram", "item_words"])

    return items.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
        scan, "item_id string, length long, gram long, item_words array<long>")


def _filter(grams: DataFrame) -> np.ndarray:
    """A bit for every value that the low bits of a fingerprint take: 2 MB, however many there are."""
    low = F.col("gram").bitwiseAND(2**FILTER_BITS - 1)
    bits = grams.groupBy(F.shiftright(low, 5).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, CAST(gram & 31 AS INT))")).alias("bits")).toArrow()
    out = np.zeros(2**FILTER_BITS // 32, np.uint32)
    out[bits.column("word").to_numpy()] = bits.column("bits").to_numpy().astype(np.uint32)
    return out


def contaminated_words(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """Per document: n_words, n_hit (words inside a benchmark passage) and item_ids of the items found.

    Words are runs of ASCII letters (lower-cased), digits and non-ASCII
    characters.  A passage is any run of ``window`` words of an item, or the
    whole of a shorter item.  Every passage that a document shares is found:
    both sides keep the least k-gram hash of each window, equal fingerprints
    are joined, and each match is extended word by word.

    Null and empty texts have no words and no hits; an item without them
    matches nothing.  Items that share an id count as one, items without id
    mark words but are not listed.  Identical document rows give one row; rows that share
    only their doc_id give one each.  Other columns are ignored.
    """
    items = stored(_item_fingerprints(items, window), "item-fingerprints")
    lengths = sorted(r[0] for r in items.select("length").distinct().collect())  # at most one for each length up to window
    known = items.sparkSession.sparkContext.broadcast(_filter(items))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(2)):
                words = Words(data, offsets, ALPHANUMERIC)
                count, total = len(words.counts), words.counts
                found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
                for length in lengths:
                    at, gram = fingerprints(words, length)
                    low = gram & (2**FILTER_BITS - 1)
                    ok = (known.value[low >> 5] >> (low & 31).astype(np.uint32)) & 1 == 1
                    found.append((at[ok], gram[ok], np.full(ok.sum(), length)))
                at, gram, length = (np.concatenate(x) for x in zip(*found))
                row = np.searchsorted(words.bounds, at, side="right") - 1
                context = _contexts(words, at, window - 1, 0)
                # One row without fingerprint for each document, then the fingerprints.
                rows = pa.array(np.concatenate([np.arange(count), row]) + first)
                blank = pa.nulls(count, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(np.concatenate([total, total[row]])),
                     *(pa.concat_arrays([blank, pa.array(x)]) for x in (at - words.bounds[row], length, gram)),
                     lists(context.ravel(), np.concatenate([np.zeros(count, int), np.full(len(at), context.shape[1])]))],
                    ["doc_id", "version", "n_words", "at", "length", "gram", "words"])

    docs = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    own = f"doc_id {kind}, version long, n_words long"
    scanned = stored(docs.mapInArrow(scan, f"{own}, at long, length long, gram long, words array<long>"), "fingerprints")

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            same = np.equal(*(batch.column(c).flatten().to_numpy().reshape(len(batch), -1) for c in ("words", "item_words")))
            length, at = batch.column("length").to_numpy(), batch.column("at").to_numpy()
            before = np.cumprod(same[:, :window - 1][:, ::-1], axis=1).sum(1)
            after = np.cumprod(same[:, window - 1:], axis=1).sum(1)
            long_enough = pa.array(before + after >= length)
            out = [*(batch.column(c) for c in ("doc_id", "version", "n_words", "item_id")), pa.array(at - before), pa.array(at + after)]
            yield pa.RecordBatch.from_arrays(out, ["doc_id", "version", "n_words", "item_id", "first", "last"]).filter(long_enough)

    hits = scanned.where("gram is not null").join(items, ["gram", "length"])
    hits = hits.mapInArrow(extend, f"{own}, item_id string, first long, last long")
    rows = scanned.where("gram is null").select("doc_id", "version", "n_words").unionByName(hits, allowMissingColumns=True)
    earlier = Window.partitionBy("doc_id", "version").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), F.col("last") - F.greatest("first", F.coalesce(F.max("last").over(earlier), F.lit(0))))
    return rows.withColumn("covered", F.when(F.col("last").isNotNull(), covered).otherwise(0)).groupBy("doc_id", "version").agg(
        F.max("n_words").alias("n_words"), F.sum("covered").alias("n_hit"),
        F.array_sort(F.collect_set("item_id")).alias("item_ids"))
