"""Exact top-k inner products by the threshold algorithm.

The candidates are dealt into blocks. In a block every dimension has a list of
the candidates sorted by their component. A query walks down all lists at
once, from the end that its own sign prefers, and scores what it meets. When
the best sum still possible at this depth is below its k-th score, no unseen
candidate can enter, and it stops.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eodspark.llm.common import corpus_table
from eodspark.session import ship_package

#: Candidates in a block, and queries that meet a block together.
BLOCK = 1024


class SortedLists:
    """The candidates of a block with one sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.up = np.argsort(self.vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.vectors, self.up, axis=0)

    def top(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best candidates, ties to the smaller id; ``own`` takes no part."""
        n = len(self.ids)
        falls = query >= 0
        dims = np.flatnonzero(query)
        seen = self.ids == own
        best, scores = np.empty(0, np.int64), np.empty(0, self.vectors.dtype)
        depth, step = 0, 8
        while depth < n:
            stop = min(n, depth + step) if len(dims) else n
            if stop - depth >= n // 8:
                stop = n
            rows = np.arange(depth, stop)
            met = ~seen
            if stop < n:
                place = np.where(falls[dims], n - 1 - rows[:, None], rows[:, None])
                met = np.zeros(n, bool)
                met[self.up[place, dims]] = True
                met &= ~seen
            new = np.flatnonzero(met)
            seen[new] = True
            best, scores = np.concatenate((best, new)), np.concatenate((scores, self.vectors[new] @ query))
            kept = np.lexsort((best, -scores))[:k]
            best, scores = best[kept], scores[kept]
            depth, step = stop, step * 2
            if depth < n and len(best) == k:
                edge = self.sorted[np.where(falls[dims], n - depth, depth - 1), dims]
                if edge @ query[dims] < scores[-1]:
                    break
        return self.ids[best], scores


def _matrix(rows: pd.Series) -> np.ndarray:
    """Vectors as exact numbers: floats while every sum fits them, Python's integers beyond."""
    found = np.array(rows.tolist(), np.int64).reshape(len(rows), -1)
    largest = float(np.abs(found.astype(np.float64)).max(initial=0))
    return found.astype(np.float64) if largest**2 * found.shape[1] < 2**52 else found.astype(object)


def top_scores(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The k candidates with the highest inner product for every query.

    Both sides have ``vec_id`` and ``vector``, an array of whole numbers. A
    query does not meet the candidate with its own id, nor vectors of another
    length or null ones. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id. Every query meets every block, so the
    work grows with queries times candidates at worst.
    """
    ship_package(queries.sparkSession)
    blocks = max(1, -(-candidates.count() // BLOCK))
    parts = max(1, -(-queries.count() // BLOCK))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    valid = F.col("vector").isNotNull() & F.col("vec_id").isNotNull()
    right = candidates.where(valid).select(F.size("vector").alias("length"), deal(blocks).alias("block"), every(parts).alias("part"), "vec_id", "vector")
    left = queries.where(valid).select(F.size("vector").alias("length"), every(blocks).alias("block"), deal(parts).alias("part"), "vec_id", "vector")

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            vectors, wanted = _matrix(held.vector), _matrix(asked.vector)
            if float(np.abs(vectors).max(initial=0)) * float(np.abs(wanted).max(initial=0)) * wanted.shape[1] >= 2**52:
                vectors, wanted = vectors.astype(object), wanted.astype(object)
            lists = SortedLists(held.vec_id.to_numpy(), vectors)
            for own, query in zip(asked.vec_id.tolist(), wanted, strict=True):
                ids, scores = lists.top(query, own, k)
                found += [(own, i, int(s)) for i, s in zip(ids.tolist(), scores.tolist(), strict=True)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["length", "block", "part"]
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Whole-number vectors; those that are null or hold a null, NaN or infinite component are left out."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return embeddings.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth vector among all others."""
    vectors = scaled_vectors(corpus_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    return top_scores(vectors.where("vec_id % 50 = 0"), vectors)
