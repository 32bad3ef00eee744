"""Exact top-k inner products by the threshold algorithm.

Vectors are dealt into blocks.  A block keeps one sorted list per dimension.
For a query, all lists are read from the favourable end in step; every vector
met is scored in full, and the values at the reading positions bound the score
of any vector not met yet.  Reading stops when that bound cannot reach the
query's k-th best score.  The blocks' results merge into the overall top k.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8_192  # expected candidates in a block
QUERY_ROWS = 1_024  # expected queries that visit a block together
DEPTHS = (1 / 64, 1 / 16, 1 / 8, 3 / 16, 1 / 4, 3 / 8, 1 / 2, 3 / 4, 1)  # reading stops where the bound is checked


class SortedLists:
    """A block of integer vectors with its sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.order = np.argsort(-self.vectors.T, axis=1, kind="stable")  # best first for positive weights
        n, _ = self.vectors.shape
        self.depths = sorted({max(1, round(n * d)) for d in DEPTHS})
        values = np.take_along_axis(self.vectors.T, self.order, 1)
        self.high = np.stack([values[:, d - 1] for d in self.depths])
        self.low = np.stack([values[:, n - d] for d in self.depths])

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors other than ``query_id``; ties go to smaller ids."""
        n, _ = self.vectors.shape
        up, down = query > 0, query < 0
        bounds = self.high[:, up] @ query[up] + self.low[:, down] @ query[down]
        met = np.zeros(n, bool)
        score = np.zeros(n, self.vectors.dtype)
        own = self.ids == query_id
        lists_up, lists_down = self.order[up], self.order[down]
        before, kth = 0, None
        for depth, bound in zip(self.depths, bounds):
            new = np.zeros(n, bool)
            new[lists_up[:, before:depth]] = True
            new[lists_down[:, n - depth:n - before]] = True
            if depth == n:
                new[:] = True  # a query of zeros reads no list
            new &= ~met
            before = depth
            if 2 * new.sum() > n:
                score = self.vectors @ query  # most of the block: one pass is cheaper than picking rows
                met |= new
            else:
                rows = np.flatnonzero(new)
                score[rows] = self.vectors[rows] @ query
                met[rows] = True
            found = score[met & ~own]
            if len(found) >= k:
                kth = np.partition(found, len(found) - k)[len(found) - k]
                if bound < kth:  # an unseen vector could still tie at equality
                    break
        rows = np.flatnonzero(met & ~own & ((score >= kth) if kth is not None else True))
        rows = rows[np.argsort(-score[rows], kind="stable")][:k]  # rows are in id order
        return self.ids[rows], score[rows]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Equally long integer lists as a matrix of a type in which every inner product is exact."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _exact_type(a: np.ndarray, b: np.ndarray) -> type:
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    return np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64 if largest < 2**63 else object


def top_k(candidates: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """query_id, rank (from 1), ``key`` and score (bigint) of each query's k best candidates.

    Both tables hold a unique bigint ``key`` and an array<bigint> ``vector``
    without nulls; a query never finds its own key.  Only vectors of the same
    length are compared.  Missing and empty vectors take no part.  A query
    with fewer than k partners returns all of them.  A score to be returned that
    does not fit a bigint is an error.
    """
    def prepared(df: DataFrame) -> DataFrame:
        return df.select(F.col(key).cast("bigint").alias("id"), F.col(vector).alias("v")).where(F.size("v") > 0)

    left, right = prepared(candidates), prepared(queries)
    blocks = max(1, -(-left.count() // BLOCK_ROWS))
    groups = max(1, -(-right.count() // QUERY_ROWS))

    def dealt(df: DataFrame, own: int, other: int, seed: int, mine: str, theirs: str) -> DataFrame:
        """Each row once for every block on the other side."""
        part = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(own)).cast("int")
        return df.select("id", "v", F.size("v").alias("dim"), part.alias(mine),
                         F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(theirs))

    cell = ["dim", "block", "visit"]
    result = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(block) or not len(asked):
            return result.empty_table()
        x, q = _matrix(block["v"]), _matrix(asked["v"])
        kind = _exact_type(x, q)
        lists = SortedLists(block["id"].to_numpy(), x.astype(kind))
        found = [(i, *lists.search(i, row, k)) for i, row in zip(asked["id"].to_pylist(), q.astype(kind))]
        return pa.table([
            np.repeat([i for i, _, _ in found], [len(ids) for _, ids, _ in found]).astype(np.int64),
            np.concatenate([ids for _, ids, _ in found]).astype(np.int64),
            np.concatenate([score for _, _, score in found]).astype(np.int64),
        ], schema=result)

    near = (
        dealt(left, blocks, groups, 1, "block", "visit").groupBy(*cell)
        .cogroup(dealt(right, groups, blocks, 2, "visit", "block").groupBy(*cell))
        .applyInArrow(search, "query_id bigint, id bigint, score bigint")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(key), "score")
