"""Approximate nearest neighbours by a forest of sorted hash strings.

Every tree hashes a vector to a long bit string, one bit per random hyperplane,
and keeps the strings of its vectors sorted. A query finds the longest prefix it
shares with any string, then gives up one bit at a time in all trees together,
which widens its ranges until they hold enough candidates. Only candidates are
compared by their true distance.

The index is split into shards of bounded size, each with its own forest, so
shards are built and searched in parallel and a lost one is rebuilt alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text_arrays import groups

BITS = 32


class Forest:
    """Sorted hash strings of one shard's vectors."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int) -> None:
        planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1], BITS))
        self.centre = vectors.mean(0)
        self.planes = planes
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """One bit string per tree and vector, the first hyperplane highest."""
        weights = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
        return np.stack([((vectors - self.centre) @ p > 0) @ weights for p in self.planes])

    def candidates(self, queries: np.ndarray, enough: int) -> Iterator[np.ndarray]:
        """Row numbers that share the longest prefixes with each query.

        Ranges grow in all trees at once until they hold ``enough`` entries;
        equal vectors are in the same ranges, so ties are never torn apart.
        """
        strings = self.strings(queries)
        trees, n = strings.shape
        low, high = np.zeros((2, trees, n), np.int64)
        open_ = np.ones(n, bool)
        for free in range(BITS + 1):
            for t in range(trees):
                base = strings[t, open_] >> free << free
                low[t, open_] = np.searchsorted(self.sorted[t], base)
                high[t, open_] = np.searchsorted(self.sorted[t], base + (1 << free))
            open_ &= (high - low).sum(0) < enough
            if not open_.any():
                break
        for q in range(n):
            seen = np.zeros(self.order.shape[1], bool)
            for t in range(trees):
                seen[self.order[t, low[t, q]:high[t, q]]] = True
            yield np.flatnonzero(seen)


def _search(k: int, trees: int, reach: float, seed: int):
    """Arrow mapper from shards, sorted so that vectors precede queries, to nearest rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in groups(batches, "shard"):
            is_query = shard.column("is_query").to_numpy()
            ids = shard.column("id").to_numpy()
            column = shard.column("vector").combine_chunks()
            vectors = column.flatten().to_numpy().reshape(len(column), -1)
            own, own_ids = vectors[~is_query], ids[~is_query]
            if not len(own):
                continue
            by_id = np.argsort(own_ids, kind="stable")
            own, own_ids = own[by_id], own_ids[by_id]
            repeated = bool((own_ids[1:] == own_ids[:-1]).any())
            forest = Forest(own, trees, seed)
            asked, asked_ids = vectors[is_query], ids[is_query]
            out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            # A range sum counts a row once per tree that reaches it.
            enough = max(trees * 4 * k, int(trees * reach * len(own)))
            for query, name, near in zip(asked, asked_ids, forest.candidates(asked, enough)):
                near = near[own_ids[near] != name]
                far = np.sqrt(np.square(own[near] - query).sum(1))
                best = np.argsort(far, kind="stable")
                if repeated:
                    best = best[np.sort(np.unique(own_ids[near[best]], return_index=True)[1])]
                best = best[:k]
                out.append((np.full(len(best), name), own_ids[near[best]], far[best]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                                 ["query_id", "id", "score"])
    return run


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, id_col: str, vector_col: str, k: int = 10, trees: int = 64,
                    reach: float = 0.01, shard_rows: int = 16384, seed: int = 29) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``.

    Both tables have a long ``id_col`` and an array ``vector_col`` of equal
    length; a row is no candidate for the query of its own id. Nearness is the
    Euclidean distance in double precision, ties go to the smaller id. Null or
    zero vectors, null ids and vectors with null or non-finite components take
    no part. An id that several rows have is one query, of its smallest vector,
    and one neighbour, by its nearest row. ``reach`` is the part of a shard that a tree's range holds on
    average when the search stops widening; a larger one finds more neighbours
    for more work. Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``.
    """
    pick = lambda df: (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
                       .where(F.col("id").isNotNull() & usable(F.col("vector"))))
    index = pick(vectors)
    shards = max(1, -(-index.count() // shard_rows))
    dealt = index.select("id", "vector", F.lit(False).alias("is_query"),
                         F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(shards)).alias("shard"))
    asked = pick(queries).groupBy("id").agg(F.min("vector").alias("vector")).select("id", "vector", F.lit(True).alias("is_query"),
                                 F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"))
    found = (dealt.union(asked).repartition(shards, "shard").sortWithinPartitions("shard", "is_query")
             .mapInArrow(_search(k, trees, reach, seed), "query_id long, id long, score double"))
    # Merge the shards' lists: k small rows per query and shard.
    best = (found.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("score", "id"))).alias("all"))
            .select("query_id", F.posexplode(F.slice("all", 1, k))))
    return best.select("query_id", (F.col("pos") + 1).alias("rank"), F.col("col.id").alias("id"),
                       F.col("col.score").alias("score"))
