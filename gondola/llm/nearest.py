"""Approximate nearest neighbours by cross-polytope hashing.

A few rounds of random signs and Hadamard transforms act like a random
rotation.  A rotated vector falls into the cell of its nearest signed axis.
A query looks into the cells of its nearest axes in several tables, and what
it finds there is ranked by the exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gondola.llm.stored import stored

TABLES = 2
#: Share of a table's cells that a query looks into.  Neighbours at a cosine of 0.3 need that many.
PROBED = 1 / 2
#: Cells that are searched together; their numbers are bits of one integer.
GROUP = 32
#: Vectors, and queries, in one block of a search.
BLOCK = 1 << 14


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """A pseudo-random rotation of the rows, padded to a power of two."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    out = np.zeros((len(vectors), size))
    # Scaled first: neither very large nor very small components leave the range of doubles.
    out[:, :vectors.shape[1]] = vectors / np.abs(vectors).max(1, keepdims=True)
    random = np.random.default_rng([size, table])
    for _ in range(3):
        out *= random.choice([-1.0, 1.0], size)
        half = 1
        while half < size:
            pair = out.reshape(len(out), -1, 2, half)
            out = np.stack([pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]], 2).reshape(len(out), size)
            half *= 2
        out /= np.sqrt(size)
    return out


def _cells(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The cells of each row's nearest signed axes, (rows, probes); the opposite axes follow the axes."""
    turned = rotate(vectors, table)
    both = np.concatenate([turned, -turned], 1)
    if probes == 1:
        return both.argmax(1)[:, None]
    return np.argpartition(-both, probes - 1, axis=1)[:, :probes] if probes < both.shape[1] else np.tile(np.arange(probes), (len(both), 1))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _hashed(vectors: DataFrame, probed: float | None, with_vector: bool) -> DataFrame:
    """A row for each group of cells where a vector lies (probed None) or looks: size, part, code, id, vector.

    code has a bit for each cell of the group.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column(1).offsets.to_numpy())
            for size in np.unique(sizes).tolist():
                same = batch.filter(pa.array(sizes == size))
                values = _matrix(same.column(1)).astype(float)
                count = 2 << max(0, size - 1).bit_length()
                groups = -(-count // GROUP)
                for table in range(TABLES):
                    cells = _cells(values, table, 1 if probed is None else int(np.ceil(probed * count)))
                    code = np.zeros((len(values), groups), np.int64)
                    np.bitwise_or.at(code, (np.arange(len(values))[:, None], cells // GROUP), np.int64(1) << cells % GROUP)
                    row, group = np.nonzero(code)
                    out = [pa.array(np.full(len(row), size)), pa.array(table * groups + group), pa.array(code[row, group])]
                    out += [same.column(k).take(pa.array(row)) for k in range(1 + with_vector)]
                    yield pa.RecordBatch.from_arrays(out, ["size", "part", "code", "id", "vector"][:len(out)])

    kind = vectors.schema["vector"].dataType.simpleString()
    schema = "size long, part long, code long, id long" + with_vector * f", vector {kind}"
    return vectors.select("id", "vector").mapInArrow(scan, schema)


def block_neighbours(ids: np.ndarray, codes: np.ndarray, vectors: np.ndarray,
                     query_ids: np.ndarray, query_codes: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query id, id, inner product) of the k best vectors of a block for each query, among those in a cell it looks into."""
    # Of equal vectors the k + 1 smallest ids are enough: ties go to them, and one may be the query itself.
    _, same = np.unique(np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1]))).ravel(), return_inverse=True)
    order = np.lexsort([ids, same])
    first = np.flatnonzero(np.diff(same[order], prepend=-1))
    keep = order[np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order)))) <= k]
    ids, codes, vectors = ids[keep], codes[keep], vectors[keep].astype(float)
    found = []
    for a in range(0, len(queries), 256):
        mine = queries[a:a + 256].astype(float)
        near = mine @ vectors.T
        near[((query_codes[a:a + 256, None] & codes) == 0) | (query_ids[a:a + 256, None] == ids)] = -np.inf
        least = np.partition(near, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(near), -np.inf)
        # The matrix product may round equal vectors differently, so near-ties stay until the exact sum.
        slack = 1e-12 * np.linalg.norm(mine, axis=1) * np.linalg.norm(vectors, axis=1).max(initial=0)
        q, v = np.nonzero((near >= (least - slack)[:, None]) & (near > -np.inf))
        score = np.einsum("ij,ij->i", mine[q], vectors[v])
        order = np.lexsort([ids[v], -score, q])
        q, v, score = q[order], v[order], score[order]
        top = np.arange(len(q)) - np.searchsorted(q, q) < k
        found.append((query_ids[a:a + 256][q[top]], ids[v[top]], score[top]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _search(vectors: DataFrame, queries: DataFrame, k: int, probed: float) -> DataFrame:
    """(query_id, id, score): for each query the best of every block that it meets."""
    where = ["size", "part"]
    blocks = None
    for name, rows, share in (("parts", vectors, None), ("query_parts", queries, probed)):
        count = _hashed(rows, share, with_vector=False).groupBy(*where).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
        blocks = count if blocks is None else blocks.join(count, where)
    blocks = stored(blocks, "blocks")  # one row for each group of cells

    def dealt(rows: DataFrame, share: float | None, own: str, other: str) -> DataFrame:
        rows = _hashed(rows, share, with_vector=True).join(F.broadcast(blocks), where)
        return rows.select(
            *where, F.pmod(F.xxhash64("id"), own).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other),
            F.lit(share is not None).alias("asks"), "code", "id", "vector")

    def best(table: pa.Table) -> pa.Table:
        asks = table.column("asks")
        sides = []
        for side in (table.filter(pc.invert(asks)), table.filter(asks)):
            side = side.select(["id", "code", "vector"]).combine_chunks()
            if not len(side):
                return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
            sides += [side.column("id").to_numpy(), side.column("code").to_numpy(), _matrix(side.column("vector").combine_chunks())]
        return pa.table(dict(zip(("query_id", "id", "score"), block_neighbours(*sides, k))))

    rows = dealt(vectors, None, "parts", "query_parts").unionByName(dealt(queries, probed, "query_parts", "parts"))
    return rows.groupBy(*where, "parts", "query_parts").applyInArrow(best, "query_id long, id long, score double")


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """query_id, rank (from 1), id and score of the k vectors with the largest inner products found for each query.

    vectors has the columns id and vector (an array of floats or doubles);
    is_query is a condition on id.  Vectors that are null, empty or zero, or
    hold a null or a non-finite number, take no part.  Ties go to the smaller
    id.  Rows that share an id are never each other's neighbours, and the
    best of them counts.  Vectors meet those of the same length.  A query
    that finds fewer than k neighbours in its cells is searched for in all.
    """
    finite = "vector IS NOT NULL AND id IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity')) AND exists(vector, x -> x != 0)"
    vectors = vectors.select(F.col("id").cast("long").alias("id"), "vector").where(finite)
    queries = vectors.where(is_query)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")

    def ranked(found: DataFrame) -> DataFrame:
        found = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    found = stored(ranked(_search(vectors, queries, k, PROBED)), "neighbours")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = stored(queries.join(full, "id", "left_anti"), "short-queries")
    if not short.isEmpty():
        rest = ranked(_search(vectors, short, k, 1.0))
        found = found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(rest)
    return found.select("query_id", "rank", "id", "score")
