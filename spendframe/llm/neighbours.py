"""Approximate nearest neighbours with vantage-point trees.

Candidates are dealt into shards of bounded size, and each shard is searched through a tree: a
vantage point splits its vectors into the nearer and the farther half, and the triangle inequality
tells which half cannot hold anything nearer than what a query has found. `relax` scales the distance
a half must be away by: 1 skips only what provably cannot matter, so the search is exact; smaller
values skip more and may miss neighbours.

Queries go to every shard in blocks of bounded size. Only each shard's best few per query travel on.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 20_000
QUERY_ROWS = 20_000
LEAF_ROWS = 128
_CELLS = 2_000_000  #: numbers held at once when distances are worked out


@dataclass
class _Node:
    rows: np.ndarray | None = None  #: of a leaf
    point: int = -1
    inner: _Node | None = None
    outer: _Node | None = None
    inner_end: float = 0.0
    outer_start: float = 0.0


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of all rows of `a` to all rows of `b`, in double precision."""
    step = max(1, _CELLS // max(1, b.size))
    parts = [np.sqrt(((a[i : i + step, None, :] - b[None, :, :]) ** 2).sum(-1)) for i in range(0, len(a), step)]
    return np.concatenate(parts) if parts else np.zeros((0, len(b)))


class VantageTree:
    def __init__(self, vectors: np.ndarray, ids: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.vectors, self.ids = vectors[order], ids[order]
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> _Node:
        if len(rows) <= LEAF_ROWS:
            return _Node(rows=rows)
        point = rows[len(rows) // 2]
        away = distances(self.vectors[point : point + 1], self.vectors[rows])[0]
        order, half = np.argsort(away, kind="stable"), len(rows) // 2
        return _Node(
            point=point,
            inner=self._build(rows[order[:half]]),
            outer=self._build(rows[order[half:]]),
            inner_end=away[order[half - 1]],
            outer_start=away[order[half]],
        )

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, relax: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of each query's `k` nearest, nearest first, ties to the smaller id.

        Rows with the query's own id are left out. Places that nothing fills have distance infinity.
        """
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)

        def scan(rows: np.ndarray, active: np.ndarray) -> None:
            away = distances(queries[active], self.vectors[rows])
            away[own[active][:, None] == self.ids[rows][None, :]] = np.inf
            away = np.concatenate([best[active], away], axis=1)
            ids = np.concatenate([found[active], np.broadcast_to(self.ids[rows], (len(active), len(rows)))], axis=1)
            order = np.lexsort((ids, away), axis=-1)[:, :k]
            best[active] = np.take_along_axis(away, order, 1)
            found[active] = np.take_along_axis(ids, order, 1)

        def visit(node: _Node, active: np.ndarray) -> None:
            if not len(active):
                return
            if node.rows is not None:
                return scan(node.rows, active)
            away = distances(queries[active], self.vectors[node.point : node.point + 1])[:, 0]
            near = away <= (node.inner_end + node.outer_start) / 2
            slack = 1e-9 * (1 + away)  # rounding must not hide a tie

            def reach(gap: np.ndarray) -> np.ndarray:
                return gap - slack <= relax * best[active, -1]

            visit(node.inner, active[near])
            visit(node.outer, active[~near])
            visit(node.outer, active[near & reach(node.outer_start - away)])
            visit(node.inner, active[~near & reach(away - node.inner_end)])

        visit(self.root, np.arange(len(queries)))
        return best, found


def usable(vector: Column) -> Column:
    """True for vectors that can be compared: all components finite, and not all zero."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(whole & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    relax: float = 1.0,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    shard_rows: int = SHARD_ROWS,
    query_rows: int = QUERY_ROWS,
) -> DataFrame:
    """The `k` candidates nearest to each query: query_id, rank (from 1), vec_id, score (distance).

    A query is not its own neighbour: candidates with its id are left out. Vectors that are null,
    zero or hold a null or non-finite component take no part on either side, and vectors of
    different lengths are not compared. Rows that repeat an id count once, with the largest vector.
    Queries with fewer than `k` candidates get them all.
    """

    def prepared(df: DataFrame) -> DataFrame:
        rows = df.where(usable(F.col(vector))).groupBy(F.col(vec_id).cast("long").alias("vec_id"))
        return rows.agg(F.max(F.col(vector).cast("array<double>")).alias("vector")).withColumn("width", F.size("vector"))

    candidates, queries = prepared(candidates), prepared(queries)
    shards = max(1, math.ceil(candidates.count() / shard_rows))
    blocks = max(1, math.ceil(queries.count() / query_rows))

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        deal = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
        return df.withColumn(own, deal).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        tree = VantageTree(np.stack(held.vector), held.vec_id.to_numpy())
        own = asked.vec_id.to_numpy()
        score, ids = tree.search(np.stack(asked.vector), own, k, relax)
        filled = np.isfinite(score)
        return pd.DataFrame({"query_id": np.repeat(own, filled.sum(1)), "vec_id": ids[filled], "score": score[filled]})

    key = ["width", "shard", "block"]
    found = (
        dealt(queries, "block", blocks, "shard", shards)
        .groupBy(*key)
        .cogroup(dealt(candidates, "shard", shards, "block", blocks).groupBy(*key))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
