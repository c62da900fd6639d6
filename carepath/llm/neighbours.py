"""Approximate nearest neighbours by collision counting.

Every block of vectors is indexed by ``PROJECTIONS`` random lines: the vectors'
places on a line form one sorted array. A query opens a window around its own
place on every line. While too little is found, all windows widen together,
which is virtual rehashing: the arrays stay as they are. A vector that falls
into at least ``THRESHOLD`` of the windows is verified by its exact cosine.

Vectors that are null, zero or hold null or non-finite components take no part,
neither as queries nor as candidates; the others have equal length. Rows that
share the query's id are the query itself. Repeated rows are candidates each
for itself. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 64
WIDTH = 2.7
THRESHOLD = 42  # a vector at the radius falls into 53 windows on average, 3 as standard deviation
RADII = (0.4, 0.57, 0.8, 1.13, 1.6)
VECTORS_PER_BLOCK = 1 << 14
QUERIES_PER_BLOCK = 1 << 11


def usable(vector: Column) -> Column:
    """True for vectors with a direction."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # first, so that squares can't overflow
    return (v := vectors / largest) / np.sqrt((v * v).sum(axis=1, keepdims=True))


class Index:
    """Sorted arrays of vectors' places on random lines."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.lines = np.random.default_rng(11).standard_normal((vectors.shape[1], PROJECTIONS))
        places = vectors @ self.lines
        self.order = np.argsort(places, axis=0)
        self.places = np.take_along_axis(places, self.order, axis=0)

    def candidates(self, query: np.ndarray, radius: float) -> np.ndarray:
        """Vectors that fall into enough windows of half ``WIDTH`` times ``radius``."""
        at, half = query @ self.lines, WIDTH * radius / 2
        inside = [self.order[np.searchsorted(p, c - half):np.searchsorted(p, c + half, "right"), k]
                  for k, (p, c) in enumerate(zip(self.places.T, at))]
        return np.flatnonzero(np.bincount(np.concatenate(inside), minlength=len(self.vectors)) >= THRESHOLD)

    def nearest(self, query: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the ``k`` nearest found; ``own`` marks the query's own rows."""
        for radius in (*RADII, None):
            found = np.arange(len(ids)) if radius is None else self.candidates(query, radius)
            found = found[~own[found]]
            cosine = self.vectors[found] @ query
            # Unit vectors within the radius have this cosine at least.
            if radius is None or (cosine >= 1 - radius ** 2 / 2).sum() >= k:
                best = np.lexsort((ids[found], -cosine))[:k]
                return found[best], cosine[best]


def nearest(vectors: DataFrame, queries: Column, k: int, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (cosine) of the ``k`` nearest to each row that ``queries`` picks.

    Ties go to the smaller id. Queries and vectors meet in pairs of blocks of a
    fixed size, so ``vectors`` is counted first.
    """
    rows = (vectors.filter(usable(F.col(vector)))
            .select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks")))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    across, down = max(1, -(-total // VECTORS_PER_BLOCK)), max(1, -(-asking // QUERIES_PER_BLOCK))
    place = F.xxhash64("id", "vector")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    hosts = rows.select("id", "vector", F.lit(False).alias("query"), F.pmod(place, F.lit(across)).cast("int").alias("a"), every(down).alias("b"))
    asked = (rows.filter("asks").dropDuplicates(["id"])
             .select("id", "vector", F.lit(True).alias("query"), every(across).alias("a"), F.pmod(place, F.lit(down)).cast("int").alias("b")))

    def search(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        ids, query = block.column("id").to_numpy(), block.column("query").to_numpy()
        found = []
        if query.any() and not query.all():
            every = unit(block.column("vector").chunk(0).flatten().to_numpy().reshape(len(ids), -1))
            index, host_ids = Index(every[~query]), ids[~query]
            for q, v in zip(ids[query], every[query]):
                at, cosine = index.nearest(v, host_ids == q, host_ids, k)
                found += zip([q] * len(at), host_ids[at], cosine)
        q, v, s = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(v, pa.int64()), "score": pa.array(s, pa.float64())})

    found = hosts.unionByName(asked).groupBy("a", "b").applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
