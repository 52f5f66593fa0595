"""Groups of near-duplicate documents: exact n-gram Jaccard similarity by a blocked matrix product.

Documents are rows of a sparse 0/1 matrix with a column for every word
n-gram.  The product of the matrix with its transpose holds the overlap of
every two documents.  It is computed block by block, only where documents
can be similar, and pairs whose overlap is below the bound that follows from
their sizes are discarded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.llm.components import connected_components
from gondola.llm.stored import stored
from gondola.llm.textarrays import SPACED, Words, lists, mix, ngram_sets, text_slices

#: An n-gram is common when it is in more than one document in so many.
COMMON = 1000
#: Documents of this many n-grams or fewer use all of them for their keys.
SMALL = 96
#: Documents in a block, and columns multiplied at a time.
BLOCK, COLUMNS = 1000, 4096
#: Hash values by which documents outside all groups are left out before their texts are moved.
BUCKETS = 1 << 19


def _key_length(percent: int) -> int:
    """Smallest n-grams to take so that a similar pair shares no two neighbours with a chance below 1e-12.

    The part of a document that gives its keys is at least 0.47 of it, so a
    linked pair's overlap in that part is at least p.  The chance that no two
    neighbours among m are both shared falls as the m-th power of the root
    of x*x = (1-p)*x + p*(1-p).
    """
    p = 1 - (1 - percent / 100) / 0.47
    q = 1 - max(p, 0.3)
    root = (q + math.sqrt(q * q + 4 * q * (1 - q))) / 2
    return math.ceil(-12 / math.log10(root))


def _common_ngrams(docs: DataFrame, n: int) -> np.ndarray:
    """Hashes of the n-grams in more than one document in COMMON.

    Tasks count all their documents and report what is common among these.
    At most COMMON times the mean number of n-grams of a document can be
    common, however many documents there are; that bounds the result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, data, offsets in text_slices(batch.column(0)):
                found.append(ngram_sets(Words(data, offsets, SPACED), n)[1])
            if found:
                ngram, times = np.unique(np.concatenate(found), return_counts=True)
                often = times > max(2, len(batch) // (2 * COMMON))
                yield pa.RecordBatch.from_arrays([pa.array(ngram[often]), pa.array(times[often])], ["ngram", "times"])

    total = docs.count()
    counts = docs.select("text").mapInArrow(count, "ngram long, times long").groupBy("ngram").agg(F.sum("times").alias("times"))
    common = counts.where(F.col("times") * COMMON > total).select("ngram").toArrow().column(0).to_numpy()
    return np.sort(common)


def _keys(rows: np.ndarray, grams: np.ndarray, sizes: np.ndarray, common: np.ndarray, length: int):
    """(row, key): hashes of two neighbours in the sorted n-grams of a document, or of its rare or common part."""
    at = np.searchsorted(common, grams)
    is_common = np.zeros(len(grams), bool) if not len(common) else common[np.minimum(at, len(common) - 1)] == grams
    rare = np.bincount(rows[~is_common], minlength=len(sizes)) / np.maximum(sizes, 1)
    out = []
    for salt, member, row_ok, most in (
        (1, np.ones(len(grams), bool), sizes <= SMALL, SMALL),
        (2, ~is_common, (sizes > SMALL // 2) & (rare >= 0.4), length),
        (3, is_common, (sizes > SMALL // 2) & (rare <= 0.6), length),
    ):
        r, g = (x[member & row_ok[rows]] for x in (rows, grams))
        begin = np.searchsorted(r, np.arange(len(sizes)))
        near = (np.arange(len(r)) - begin[r] < most - 1)[:-1] & (r[1:] == r[:-1])
        pair = g[:-1][near].astype(np.uint64) * np.uint64(0x9FB21C651E98DF25) + g[1:][near].astype(np.uint64)
        out.append((r[:-1][near], mix(pair + np.uint64(salt)).view(np.int64)))
    rows, keys = (np.concatenate(x) for x in zip(*out))
    order = np.argsort(rows, kind="stable")
    return rows[order], keys[order]


def _signatures(docs: DataFrame, n: int, common: np.ndarray, length: int) -> DataFrame:
    """Per document: its number of n-grams, two hashes of the set, and its keys."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                rows, grams = ngram_sets(Words(data, offsets, SPACED), n)
                count = len(offsets) - 1
                sizes = np.bincount(rows, minlength=count)
                sums = []
                for salt in (11, 12):
                    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams.astype(np.uint64) * np.uint64(salt)), dtype=np.uint64)])
                    ends = np.cumsum(sizes)
                    sums.append((total[ends] - total[ends - sizes]).view(np.int64))
                key_rows, keys = _keys(rows, grams, sizes, shared.value, length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, count), pa.array(sizes), pa.array(sums[0]), pa.array(sums[1]),
                     lists(keys, np.bincount(key_rows, minlength=count))],
                    ["doc_id", "n_shingles", "set_a", "set_b", "keys"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>")


def _size_class(size: Column, percent: int) -> Column:
    """Sets so similar differ by one class at most; a little more than the ratio of their sizes makes up for rounding."""
    return F.floor(F.log(size) / (math.log(100 / percent) * (1 + 1e-9) + 1e-9)).cast("int")


def _sets(docs: DataFrame, n: int) -> DataFrame:
    """node, part, size and grams, the set of n-grams, of docs with node, part and text."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(2)):
                rows, grams = ngram_sets(Words(data, offsets, SPACED), n)
                sizes = np.bincount(rows, minlength=len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(first, len(sizes)) for k in (0, 1)), pa.array(sizes), lists(grams, sizes)],
                    ["node", "part", "size", "grams"])

    return docs.select("node", "part", "text").mapInArrow(gather, "node long, part long, size long, grams array<long>")


def _blocks(groups: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """part and blocks of each group that is too large for one product: by class of sizes, how many blocks it is dealt to."""
    sized = groups.join(signed.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    classes = sized.groupBy("component", _size_class(F.col("n_shingles"), percent).alias("class")).agg(F.count("*").alias("docs"))
    entry = F.struct("class", F.ceil(F.col("docs") / BLOCK).cast("int").alias("blocks"))
    return classes.groupBy("component").agg(F.sum("docs").alias("docs"), F.map_from_entries(F.collect_list(entry)).alias("blocks")).where(
        F.col("docs") > BLOCK).select(F.col("component").alias("part"), "blocks")


def _dealt(sets: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """Every set once for each block that it is multiplied with: those of its own class of sizes and of the classes next to it.

    A group without blocks is one product.  first and second name the two
    blocks of a product; is_second tells on which side a set stands.
    """
    sets = sets.join(blocks, "part", "left").withColumn("class", F.when(F.col("blocks").isNull(), 0).otherwise(_size_class(F.col("size"), percent)))
    count = lambda k: F.coalesce(F.try_element_at("blocks", k), F.when(F.col("blocks").isNull() & (k == 0), 1).otherwise(0))
    near = F.filter(F.array(F.col("class") - 1, F.col("class"), F.col("class") + 1), lambda k: count(k) > 0)
    others = F.flatten(F.transform(near, lambda k: F.transform(F.sequence(F.lit(0), count(k) - 1), lambda j: F.struct(k.alias("class"), j.alias("block")))))
    own = F.struct("class", F.pmod(F.xxhash64("node"), count(F.col("class"))).cast("int").alias("block"))
    sets = sets.select("part", "node", "grams", own.alias("own"), F.explode(others).alias("other"))
    return sets.select("part", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"),
                       (F.col("own") > F.col("other")).alias("is_second"), "node", "grams")


def overlap_links(nodes: np.ndarray, owner: np.ndarray, grams: np.ndarray, percent: int, split: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of a block product, reduced to a spanning forest: (node, smallest node linked with it in the block).

    owner and grams list the matrix's entries by row number.  Rows up to
    split are multiplied with the rows after it, or all rows with each other
    where split is 0.
    """
    count = len(nodes)
    sizes = np.bincount(owner, minlength=count)
    _, column, times = np.unique(grams, return_inverse=True, return_counts=True)
    number = np.cumsum(times > 1) - 1
    owner, column = owner[times[column] > 1], column[times[column] > 1]
    column = number[column]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    left = slice(0, split or count)
    right = slice(split, count)
    overlap = np.zeros((left.stop, count - split), np.float32)
    width = int(column[-1]) + 1 if len(column) else 0
    for start in range(0, width, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        part = np.zeros((count, min(COLUMNS, width - start)), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        overlap += part[left] @ part[right].T
    union = sizes[left, None] + sizes[None, right] - overlap
    i, j = np.nonzero((100 * overlap.astype(np.float64) >= percent * union) & (overlap > 0))
    j += split
    label = nodes.copy()
    while True:  # the smallest label spreads along the links
        before = label.copy()
        np.minimum.at(label, i, before[j])
        np.minimum.at(label, j, label[i])
        if (label == before).all():
            return nodes, label


def jaccard_components(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Two documents are linked when the Jaccard similarity of their sets of
    n-word shingles (lower-cased A-Z, words split at ASCII white space) is at
    least percent / 100.  component_id is the smallest doc_id reachable by
    links.  Documents of fewer than n words have one shingle, their whole
    text; empty and null texts have none and are linked with nothing.  Rows
    that share a doc_id count as one document's versions and are linked;
    rows without doc_id get the component of the documents with equal sets,
    or null.  Other columns are ignored.

    Documents with equal sets are handled as one.  The others meet where
    they share a key made of two n-grams that are neighbours in hash order.
    Groups that meet are multiplied in blocks, so a group of any size is
    spread over many tasks, and each block returns a spanning forest, not
    pairs.  Blocks whose sets differ too much in size for a link are not multiplied.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(_signatures(docs, n, _common_ngrams(docs, n), _key_length(percent)), "signatures")
    same = ["set_a", "set_b", "n_shingles"]
    nodes = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("node"), F.first("keys").alias("keys"))
    members = nodes.where("node is not null").select("node", F.explode("keys").alias("key"))
    meeting = members.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b < last")
    met = members.join(meeting.select("key", "b"), "key").where("node > b").select(F.col("node").alias("a"), "b")
    groups = connected_components(met)
    groups = stored(groups, "groups")
    bucket = lambda node: F.pmod(F.xxhash64(node), F.lit(BUCKETS)).alias("bucket")
    held = F.broadcast(groups.select(bucket("node")).distinct())  # at most BUCKETS numbers
    texts = docs.withColumnRenamed("doc_id", "node").withColumn("bucket", bucket("node")).join(held, "bucket", "left_semi")
    texts = texts.join(groups.withColumnRenamed("component", "part"), "node")
    blocks = _dealt(_sets(texts, n), stored(_blocks(groups, signed, percent), "blocks"), percent)

    def multiply(table: pa.Table) -> pa.Table:
        table = table.sort_by("is_second").combine_chunks()
        second, node, grams = (table.column(c).combine_chunks() for c in ("is_second", "node", "grams"))
        sizes = np.diff(grams.offsets.to_numpy())
        split = len(node) - second.true_count if second.true_count else 0
        a, b = overlap_links(node.to_numpy(), np.repeat(np.arange(len(sizes)), sizes), grams.flatten().to_numpy(), percent, split)
        return pa.table({"a": a[a != b], "b": b[a != b]})

    links = blocks.groupBy("part", "first", "second").applyInArrow(multiply, "a long, b long")
    versions = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("node"))
    found = connected_components(links)
    versions = versions.join(found, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    return signed.select("doc_id", *same).join(versions, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
