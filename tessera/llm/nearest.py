"""Nearest neighbours with randomly rotated one-bit codes and exact reranking.

Vectors are taken relative to their mean, rotated at random and cut to one bit
per dimension. The bits and one correction scalar per vector give an unbiased
estimate of its inner product with a query, and a bound on the estimate's error.
Only vectors that the bound leaves in the running for the nearest ``k`` are
measured exactly, on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import stage

#: Width of the error bound in standard deviations: an estimate is off by more in under one of 10,000 cases.
ERROR_WIDTH = 4.0
#: Queries that are broadcast and answered in one pass over the vectors.
QUERY_BLOCK = 4096
#: Queries compared with one batch of vectors at once.
STEP = 256


def rotation(dim: int, seed: int = 3) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


class OneBitCodes:
    """Packed sign bits, lengths and correction scalars of vectors relative to a centre."""

    def __init__(self, vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> None:
        moved = (vectors - centre) @ turn
        self.dim = vectors.shape[1]
        self.length = np.linalg.norm(moved, axis=1)
        self.bits = np.packbits(moved > 0, axis=1)
        # Inner product of the unit vector with its own code, which has entries of plus or minus 1/sqrt(dim).
        safe = np.where(self.length > 0, self.length, 1)
        self.fit = np.where(self.length > 0, np.abs(moved).sum(axis=1) / np.sqrt(self.dim) / safe, 1)

    def squared_distances(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimates for queries (centred and rotated), and how far each may be off."""
        signs = np.unpackbits(self.bits, axis=1, count=self.dim).astype(np.float32) * 2 - 1
        size = np.linalg.norm(queries, axis=1)[:, None]
        inner = (queries.astype(np.float32) @ signs.T) / np.sqrt(self.dim) / self.fit
        spread = ERROR_WIDTH * np.sqrt(np.maximum(1 - self.fit**2, 0)) / self.fit / np.sqrt(max(self.dim - 1, 1))
        both = 2 * self.length * size
        return self.length**2 + size**2 - 2 * self.length * inner, both * spread + 1e-5 * (both + 1e-30)


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    return np.asarray(column.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(-1, dim)


def search(
    vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
    centre: np.ndarray, turn: np.ndarray, k: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the ids and distances of its ``k`` nearest vectors, itself left out; ties to the smaller id."""
    codes = OneBitCodes(vectors, centre, turn)
    for start in range(0, len(queries), STEP):
        part = queries[start: start + STEP]
        about, off = codes.squared_distances((part - centre) @ turn)
        for i, query in enumerate(part):
            other = ids != query_ids[start + i]
            upper = (about[i] + off[i])[other]
            if not len(upper):
                continue
            limit = np.partition(upper, k - 1)[k - 1] if len(upper) > k else np.inf
            near = np.flatnonzero(other & (about[i] - off[i] <= limit))
            exact = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], exact))[:k]
            yield start + i, ids[near[best]], exact[best]


def nearest_neighbours(
    vectors: DataFrame, is_query: str, k: int = 10, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query row the ``k`` nearest other vectors.

    ``is_query`` is a SQL condition on ``id``, the key; a key on several rows asks
    once, with the first of its vectors in order. ``score`` is the Euclidean
    distance in double precision; ties go to the smaller key. A query never
    finds rows with its own key. With fewer candidates all are returned.
    Vectors that are null, empty, all zero or hold a null or a non-finite number
    take no part, nor do those whose length is not the most common one.

    Queries are broadcast in blocks of ``QUERY_BLOCK``; each block is one pass
    over the vectors, in which every task keeps ``k`` results for each query.
    """
    value = F.col(vector).cast("array<double>")
    sound = (F.size(value) > 0) & ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = stage(vectors.select(F.col(key).alias("id"), value.alias("v")).where(sound & F.exists("v", lambda x: x != 0)))
    sizes = good.groupBy(F.size("v").alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    result = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], result)
    dim = sizes["dim"]
    good = good.where(F.size("v") == dim)
    centre = np.array(good.select(*[F.avg(F.col("v")[i]) for i in range(dim)]).first(), np.float64)
    turn = rotation(dim)
    asked = stage(good.where(F.expr(is_query)).groupBy("id").agg(F.min("v").alias("v")))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").toArrow()
        if not rows.num_rows:
            continue
        queries = _matrix(rows.column("v").combine_chunks(), dim), rows.column("id").to_numpy()
        part = _answer(good, queries, centre, turn, k)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return vectors.sparkSession.createDataFrame([], result)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _answer(good: DataFrame, queries: tuple[np.ndarray, np.ndarray], centre: np.ndarray, turn: np.ndarray, k: int) -> DataFrame:
    """The ``k`` nearest vectors of each batch for one block of queries."""
    shared = good.sparkSession.sparkContext.broadcast((*queries, centre, turn))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points, names, centre, turn = shared.value
        for batch in batches:
            vectors, ids = _matrix(batch.column(1), points.shape[1]), batch.column(0).to_numpy()
            hits = list(search(vectors, ids, points, names, centre, turn, k)) if len(ids) else []
            if hits:
                asked = np.concatenate([np.full(len(found), names[i]) for i, found, _ in hits])
                columns = [asked, np.concatenate([x for _, x, _ in hits]), np.concatenate([x for _, _, x in hits])]
                yield pa.record_batch([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    return good.select("id", "v").mapInArrow(nearest, "query_id long, vec_id long, score double")
