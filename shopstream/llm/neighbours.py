"""Approximate nearest neighbours by counting collisions of random projections.

Every projection sorts the vectors along one line. Around a query's own place a
window opens on each line; a vector collides on as many lines as have it in their
windows, and only vectors with enough collisions are measured exactly. Windows
grow in proportion to the search radius (virtual rehashing) until the tenth best
distance found lies within the radius. Then every vector as near as that had at
least the chance ``FOUND`` to be measured.

Vectors are searched where they lie: each Arrow batch is an index of its own, and
a task keeps the best per query over its batches. Queries are a stated set and go
out in blocks of bounded size, so neither side ever has to fit in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINES = 48
# Half the width of a window at radius 1. A vector at the radius collides on a line with the chance erf(HALF / sqrt 2).
HALF = 1.0
FOUND = 0.98
GROWTH = 1.3
# Queries sent out at a time.
BLOCK = 4096


@lru_cache(maxsize=1)
def least_collisions() -> int:
    """The most collisions that a vector at the radius reaches with the chance ``FOUND``."""
    p = erf(HALF / sqrt(2))
    chance = np.array([comb(LINES, n) * p**n * (1 - p)**(LINES - n) for n in range(LINES + 1)])
    return int(np.flatnonzero(chance[::-1].cumsum()[::-1] >= FOUND).max())


@lru_cache(maxsize=8)
def _lines(width: int) -> np.ndarray:
    return np.random.default_rng(width).standard_normal((width, LINES))


class Best:
    """The k nearest vectors found so far for each query; ties go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.ids = [np.empty(0, np.int64)] * queries
        self.distances = [np.empty(0)] * queries

    def add(self, q: int, ids: np.ndarray, distances: np.ndarray) -> None:
        ids, distances = np.append(self.ids[q], ids), np.append(self.distances[q], distances)
        order = np.lexsort((ids, distances))[:self.k]
        self.ids[q], self.distances[q] = ids[order], distances[order]

    def reach(self, q: int) -> float:
        return self.distances[q][-1] if len(self.ids[q]) == self.k else np.inf


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, best: Best) -> None:
    """Bring ``best`` up to date with the vectors of one batch."""
    lines = _lines(vectors.shape[1])
    places = vectors @ lines
    order = np.argsort(places, axis=0, kind="stable")
    places = np.take_along_axis(places, order, axis=0)
    centres, needed = queries @ lines, least_collisions()
    spread = sqrt(2) * max(np.linalg.norm(vectors, axis=1).max(), np.linalg.norm(queries, axis=1).max())
    for q, (query_id, query) in enumerate(zip(query_ids, queries)):
        measured = np.zeros(len(ids), bool)
        measured[ids == query_id] = True
        radius = min(best.reach(q), spread / 2)
        while True:
            hits = [order[np.searchsorted(places[:, i], c - HALF * radius):
                          np.searchsorted(places[:, i], c + HALF * radius, "right"), i]
                    for i, c in enumerate(centres[q])]
            near = np.flatnonzero((np.bincount(np.concatenate(hits), minlength=len(ids)) >= needed) & ~measured)
            measured[near] = True
            best.add(q, ids[near], np.sqrt(np.square(vectors[near] - query).sum(axis=1)))
            if best.reach(q) <= radius or measured.all() or all(len(h) == len(ids) for h in hits):
                break
            radius = min(radius * GROWTH, max(best.reach(q), radius * 1.01))


def usable(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector) in double precision, without vectors that are null or zero or hold null or non-finite numbers."""
    vector = F.col("vector")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)))


def _blocks(queries: DataFrame) -> Iterator[list[tuple[int, list[float]]]]:
    block = []
    for row in queries.toLocalIterator():
        block.append((row.id, row.vector))
        if len(block) == BLOCK:
            yield block
            block = []
    if block:
        yield block


def nearest(candidates: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest candidates found for each query.

    Both tables have the columns of :func:`usable`. ``score`` is the Euclidean
    distance; ties go to the smaller id. A query never finds its own id, and only
    vectors of its own length. With fewer than k candidates all are returned.
    """
    schema = "query_id long, vec_id long, score double"
    found = candidates.sparkSession.createDataFrame([], schema)
    for block in _blocks(queries):
        shared = candidates.sparkSession.sparkContext.broadcast(block)

        def run(batches, shared=shared):
            by_width: dict[int, tuple[np.ndarray, np.ndarray, Best]] = {}
            for width in {len(v) for _, v in shared.value}:
                own = [(i, v) for i, v in shared.value if len(v) == width]
                by_width[width] = (np.array([i for i, _ in own]), np.array([v for _, v in own]), Best(len(own), k))
            for batch in batches:
                ids, lists = batch.column("id").to_numpy(), batch.column("vector")
                widths = lists.value_lengths().to_numpy()
                for width, (query_ids, vectors, best) in by_width.items():
                    mine = np.flatnonzero(widths == width)
                    if len(mine):
                        flat = lists.take(pa.array(mine)).flatten().to_numpy().reshape(-1, width)
                        search(ids[mine], flat, query_ids, vectors, best)
            for query_ids, _, best in by_width.values():
                sizes = [len(x) for x in best.ids]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, sizes)), pa.array(np.concatenate(best.ids)),
                     pa.array(np.concatenate(best.distances))], names=["query_id", "vec_id", "score"])

        found = found.unionByName(candidates.mapInArrow(run, schema))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int"), "vec_id", "score"))
