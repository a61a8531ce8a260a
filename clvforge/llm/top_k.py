"""Exact search for the vectors with the highest inner products.

Scores are built up block by block of dimensions, with the candidates held
dimension by dimension. After each block, what the remaining dimensions can
still add is at most the product of the two remainders' lengths. Candidates
that cannot reach a query's k-th best score any more are left out, and the
next block is only computed for the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clvforge.session import written

# Queries sent to the tasks at a time, dimensions added up at a time, and
# candidates held dimension by dimension at a time.
QUERY_BLOCK = 2048
DIMENSIONS = 16
SLAB = 8192
# Sums of products below this are exact in floating point.
EXACT = 2.0**53
LONG = 2.0**63


def matrix(vectors: pa.Array, scale: float, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``floor(scale * x)`` of the usable vectors, one column each, filled up
    with zeros to ``width`` dimensions, and which rows they are."""
    rows, offset = [], []
    for at, v in enumerate(vectors.to_numpy(zero_copy_only=False)):
        if v is None:
            continue
        v = np.floor(scale * np.asarray(v, dtype="float64"))  # null components become NaN
        if np.isfinite(v).all():
            rows.append(v)
            offset.append(at)
    out = np.zeros((max([width, *map(len, rows)]), len(rows)))
    for i, v in enumerate(rows):
        out[:len(v), i] = v
    return out, np.array(offset, dtype="int64")


class Best:
    """The k best ``(score, id)`` of each query so far; equal scores prefer
    the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.scores = [np.empty(0) for _ in ids]
        self.found = [np.empty(0, dtype="int64") for _ in ids]
        self.least = np.full(len(ids), -np.inf)
        square = vectors**2
        self.rest = np.sqrt(np.stack([square[d:].sum(axis=0) for d in range(0, len(vectors), DIMENSIONS)][1:]
                                     + [np.zeros(len(ids))]))

    def _keep(self, q: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.concatenate([self.scores[q], np.clip(scores, -LONG, LONG)])
        ids = np.concatenate([self.found[q], ids])
        best = np.lexsort((ids, -scores))[:self.k]
        self.scores[q], self.found[q] = scores[best], ids[best]
        if len(best) == self.k:
            self.least[q] = scores[best[-1]]

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        starts = range(0, len(vectors), DIMENSIONS)
        square = vectors**2
        rest = [np.sqrt(square[d + DIMENSIONS:].sum(axis=0)) for d in starts]
        first = self.vectors[:DIMENSIONS].T @ vectors[:DIMENSIONS]
        for q, own in enumerate(self.ids):
            left = np.flatnonzero(ids != own)
            scores = first[q, left]
            for block, d in enumerate(starts):
                if block:
                    scores = scores + self.vectors[d:d + DIMENSIONS, q] @ vectors[d:d + DIMENSIONS, left]
                # The tiny surplus covers the rounding of the square roots.
                most = scores + self.rest[block, q] * rest[block][left] * (1 + 1e-9)
                near = most >= self.least[q]
                left, scores = left[near], scores[near]
                if not len(left):
                    break
            if len(left):
                self._keep(q, scores, ids[left])


def _search(candidates: DataFrame, ids: np.ndarray, vectors: np.ndarray, k: int, scale: float) -> DataFrame:
    sent = candidates.sparkSession.sparkContext.broadcast((ids, vectors))

    def search(batches):
        ids, vectors = sent.value
        best = None
        for batch in batches:
            for start in range(0, len(batch), SLAB):
                part = batch.slice(start, SLAB)
                found, rows = matrix(part.column(1), scale, len(vectors))
                if not len(rows):
                    continue
                if len(found) > len(vectors):  # dimensions that no query has add nothing
                    found = found[:len(vectors)]
                if len(vectors) * np.abs(vectors).max(initial=0) * np.abs(found).max(initial=0) >= EXACT:
                    found = found.astype(np.longdouble)  # slower, and exact for every long
                best = best or Best(ids, vectors, k)
                best.add(part.column(0).to_numpy()[rows], found)
        if best:
            n = [len(s) for s in best.scores]
            scores = np.concatenate(best.scores)
            longs = np.where(scores >= LONG, 2**63 - 1, np.where(scores >= LONG, 0, scores).astype("int64"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, n)), pa.array(np.concatenate(best.found)),
                 pa.array(longs)], names=["query_id", "vec_id", "score"])

    return candidates.mapInArrow(search, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: float = 1024.0,
          id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row of ``queries`` the
    ``k`` rows of ``vectors`` with other ids whose inner product with it is
    highest, ranked from 1, equal scores by smaller id.

    Components are turned into ``floor(scale * x)``, so scores are whole
    numbers (held at the ends of the long range beyond it). Vectors that are
    null or hold null or non-finite components take no part, nor do rows
    without an id. Shorter vectors count as filled up with zeros. A query id
    that comes several times is searched once, with the smallest of its
    vectors; repeated candidates take a rank each.

    Queries are taken in blocks of bounded size; each block is compared with
    all of ``vectors``."""
    def rows(df):
        return (df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("embedding"))
                .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()))

    asked = rows(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    asked = written(asked, "queries")
    blocks = -(-asked.count() // QUERY_BLOCK)
    candidates, found = rows(vectors), None
    for number in range(blocks):
        block = (asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number)
                 .toArrow().combine_chunks())
        if not block.num_rows:
            continue
        own, usable = matrix(block.column(1).combine_chunks(), scale, 1)
        part = _search(candidates, block.column(0).to_numpy()[usable], own, k, scale)
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        part = part.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        part = written(part, "nearest") if blocks > 1 else part
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score long, rank int")
    return found.select("query_id", "rank", "vec_id", "score")
