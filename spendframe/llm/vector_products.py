"""Exact search for the largest inner products, by segment statistics.

Vectors are scaled and rounded down to whole numbers, so products are exact and ties are real ties. The
larger the product of two vectors of given lengths, the nearer they lie: q.c = (|q|^2 + |c|^2 - |q-c|^2) / 2.
Cut into segments of l components with means m and deviations s, they lie at least
sqrt(sum of l * ((mq - mc)^2 + (sq - sc)^2)) apart, which bounds the product from above by the sum of
l * (mq * mc + sq * sc). Long segments give a rough bound from few numbers, short ones a closer bound. A
candidate is dropped as soon as its bound is below the products that a group of alike queries has found;
whatever is left is multiplied out, so the result is that of comparing everything.

Candidates are dealt into shards and queries into blocks of bounded size. Work grows with queries times
candidates, and each vector is sent once for every block or shard of the other side.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
SEGMENTS = (16, 8, 4, 2)  #: components of a segment, coarse to fine
TILE_NUMBERS = 1 << 22  #: components in a shard of candidates or a block of queries
LEAST_SHARD = 2_048  #: rows below which a shard is not worth a task
_QUERIES, _CANDIDATES = 64, 4_096  #: rows multiplied at a time
_NONE = np.iinfo(np.int64).min


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Means and deviations of segments, weighted so that products of rows bound those of the vectors."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % length)))
    parts = padded.reshape(len(vectors), -1, length)
    return np.concatenate([parts.mean(2), parts.std(2)], axis=1) * math.sqrt(length)


def _products(queries: np.ndarray, candidates: np.ndarray, longest: float) -> np.ndarray:
    """Exact products of whole numbers; doubles hold them as long as no product reaches 2^53."""
    if longest < 2**53:
        return (queries @ candidates.T).astype(np.int64)
    return queries.astype(np.int64) @ candidates.T.astype(np.int64)


def search(queries: np.ndarray, own: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, candidate ids and products of each query's `k` largest, ties to the smaller id."""
    if not queries.shape[1]:
        queries, candidates = np.zeros((len(queries), 1)), np.zeros((len(candidates), 1))
    levels = [(segment_statistics(queries, n), segment_statistics(candidates, n)) for n in SEGMENTS if n < queries.shape[1]]
    size_q, size_c = np.sqrt((queries**2).sum(1)), np.sqrt((candidates**2).sum(1))
    alike = np.lexsort(levels[0][0].T) if levels else np.arange(len(queries))
    found = []
    for at in range(0, len(queries), _QUERIES):
        group = alike[at : at + _QUERIES]
        who, best_id, best = (np.zeros(0, np.int64) for _ in range(3))
        least = np.full(len(group), _NONE)
        for start in range(0, len(candidates), _CANDIDATES):
            left = np.arange(start, min(start + _CANDIDATES, len(candidates)))
            for of_queries, of_candidates in levels:
                bound = of_queries[group] @ of_candidates[left].T
                bound += 1e-9 * np.outer(size_q[group], size_c[left]) + 1e-6  # rounding must not hide a tie
                left = left[(bound >= least[:, None]).any(0)]
            longest = size_q[group].max() * size_c[left].max(initial=0)
            products = _products(queries[group], candidates[left], longest)
            row, column = np.nonzero((products >= least[:, None]) & (own[group][:, None] != ids[left]))
            who = np.concatenate([who, row])
            best_id = np.concatenate([best_id, ids[left[column]]])
            best = np.concatenate([best, products[row, column]])
            order = np.lexsort((best_id, -best, who))
            who, best_id, best = who[order], best_id[order], best[order]
            place = np.arange(len(who)) - np.searchsorted(who, who)
            least[who[place == k - 1]] = best[place == k - 1]
            who, best_id, best = who[place < k], best_id[place < k], best[place < k]
        found.append((own[group][who], best_id, best))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table["vec_id"].to_numpy()
    numbers = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return ids, numbers.reshape(len(ids), len(numbers) // max(1, len(ids)))


def _whole_numbers(df: DataFrame, vec_id: str, vector: str, scale: int) -> DataFrame:
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    rows = df.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.forall("vector", finite))
    rows = rows.select("vec_id", F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    one_each = rows.where(squares < 2.0**62).groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return one_each.withColumn("width", F.size("vector"))


def largest_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    scale: int = SCALE,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    tile_numbers: int = TILE_NUMBERS,
) -> DataFrame:
    """The `k` candidates with the largest product with each query: query_id, rank (from 1), vec_id, score.

    Components are multiplied by `scale` and rounded down first. Candidates with the query's id are left
    out, and queries with fewer than `k` others get them all; equal scores go by the smaller id. Rows without
    an id, vectors that are null or hold a null or non-finite component, and vectors so long that 64 bits
    cannot hold their square take no part. Vectors of different lengths are not compared. Rows that repeat an
    id count once, with the largest vector. Zero vectors take part; empty tables give an empty result.
    """
    queries, candidates = (_whole_numbers(df, vec_id, vector, scale) for df in (queries, candidates))
    slots = candidates.sparkSession.sparkContext.defaultParallelism

    def parts(df: DataFrame, at_least: int = 1) -> int:
        rows, width = df.agg(F.count("*"), F.max("width")).first()
        return max(1, math.ceil(rows * max(1, width or 0) / tile_numbers), min(at_least, rows // LEAST_SHARD))

    shards, blocks = parts(candidates, slots), parts(queries)

    def dealt(df: DataFrame, own: str, count: int, other: str, copies: int) -> DataFrame:
        deal = F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
        return df.withColumn(own, deal).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    def best_of_tile(asked: pa.Table, held: pa.Table) -> pa.Table:
        ids, vectors = _matrix(held)
        own, wanted = _matrix(asked)
        columns = search(wanted, own, vectors, ids, k) if len(ids) and len(own) else (np.zeros(0, np.int64),) * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    key = ["width", "shard", "block"]
    found = (
        dealt(queries, "block", blocks, "shard", shards)
        .groupBy(*key)
        .cogroup(dealt(candidates, "shard", shards, "block", blocks).groupBy(*key))
        .applyInArrow(best_of_tile, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
