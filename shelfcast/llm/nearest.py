"""Nearest neighbours by cosine with a vantage-point tree for each shard of the vectors.

On unit vectors the straight distance orders like the cosine and obeys the triangle
inequality, so a subtree whose bound lies beyond the worst neighbour found so far
cannot help.  ``relax`` times the bound is compared: 1 searches exactly, more skips
earlier.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF = 256
# Distances carry rounding errors; bounds are loosened by more than those.
SLACK = 1e-7
# Cosines that agree to so many decimals are ties.
DECIMALS = 12
TIE = 10.0**-DECIMALS


@dataclass
class Leaf:
    """Row numbers of a leaf and, for each vantage point above it, the range of their distances."""

    rows: np.ndarray
    bounds: list[tuple[int, float, float]]


def build_tree(unit: np.ndarray, leaf_rows: int = LEAF) -> tuple[list[Leaf], np.ndarray]:
    """Leaves of the vantage-point tree over unit vectors, and the rows that serve as vantage points.

    A node's vantage point is the row farthest from its first one; rows split at the
    median distance by rank, so ties and equal rows split too.
    """
    leaves, vantage = [], []
    todo = [(np.arange(len(unit)), [])]
    while todo:
        rows, bounds = todo.pop()
        if len(rows) <= leaf_rows:
            leaves.append(Leaf(rows, bounds))
            continue
        far = rows[np.argmin(unit[rows] @ unit[rows[0]])]
        away = np.sqrt(np.maximum(2 - 2 * (unit[rows] @ unit[far]), 0))
        order = np.argsort(away, kind="stable")
        for half in np.array_split(order, 2):
            todo.append((rows[half], [*bounds, (len(vantage), away[half].min(), away[half].max())]))
        vantage.append(far)
    return leaves, np.array(vantage, np.int64)


class Shard:
    """The distinct vectors of a shard, the ids that share each, and the tree over them, built once for all queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.k = k
        self.vectors, which = np.unique(vectors, axis=0, return_inverse=True)
        # Of equal vectors only the k + 1 smallest ids can be among k neighbours: one of them may be the query.
        same = pd.DataFrame({"which": which.ravel(), "id": ids}).drop_duplicates().sort_values(["which", "id"])
        same["n"] = same.groupby("which").cumcount()
        same = same[same["n"] <= k]
        self.copies = np.full((len(self.vectors), k + 1), -1)
        self.copies[same["which"], same["n"]] = same["id"]
        self.unit = self.vectors / np.linalg.norm(self.vectors, axis=1)[:, None]
        self.leaves, self.vantage = build_tree(self.unit)

    def nearest_rows(self, asked: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """(rows, cosines) of the ``k`` nearest distinct vectors for each unit query; missing ones have row -1."""
        to_vantage = np.sqrt(np.maximum(2 - 2 * (asked @ self.unit[self.vantage].T), 0))
        bound = np.zeros((len(asked), len(self.leaves)))
        for j, leaf in enumerate(self.leaves):
            for v, low, high in leaf.bounds:
                d = to_vantage[:, v]
                bound[:, j] = np.maximum(bound[:, j], np.maximum(low - d, d - high))
        rows, best = np.full((len(asked), k), -1), np.full((len(asked), k), -np.inf)

        def visit(j: int, who: np.ndarray) -> None:
            members = self.leaves[j].rows
            cosines = np.hstack([best[who], asked[who] @ self.unit[members].T])
            numbers = np.hstack([rows[who], np.broadcast_to(members, (len(who), len(members)))])
            top = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            best[who], rows[who] = np.take_along_axis(cosines, top, 1), np.take_along_axis(numbers, top, 1)

        first = bound.argmin(axis=1)
        for j in range(len(self.leaves)):
            if len(who := np.flatnonzero(first == j)):
                visit(j, who)
        for j in range(len(self.leaves)):
            reach = np.sqrt(np.maximum(2 - 2 * best.min(axis=1), 0)) + SLACK
            if len(who := np.flatnonzero((first != j) & (bound[:, j] * relax <= reach))):
                visit(j, who)
        return rows, best

    def search(self, query_ids: np.ndarray, wanted: np.ndarray, relax: float) -> pd.DataFrame:
        """The ``k`` nearest ids of each query here: query_id, vec_id, score, rounded."""
        asked = wanted / np.linalg.norm(wanted, axis=1)[:, None]
        rows, cosines = self.nearest_rows(asked, self.k + 2, relax)
        q, at = np.nonzero(rows >= 0)
        found = rows[q, at]
        # Where the last place is shared, all vectors that share it compete by id.
        last = np.sort(cosines, axis=1)[:, :2]
        tied = np.flatnonzero(np.isfinite(last[:, 0]) & (last[:, 1] - last[:, 0] <= TIE))
        shared = [np.flatnonzero(self.unit @ asked[i] >= last[i, 1] - 2 * TIE) for i in tied]
        alone = ~np.isin(q, tied)
        q = np.concatenate([q[alone], np.repeat(tied, [len(x) for x in shared])])
        found = np.concatenate([found[alone], *shared])
        mine, theirs = wanted[q], self.vectors[found]
        score = (mine * theirs).sum(axis=1) / np.sqrt((mine**2).sum(axis=1) * (theirs**2).sum(axis=1))
        each = self.k + 1
        out = pd.DataFrame({"query_id": query_ids[q].repeat(each), "vec_id": self.copies[found].ravel(), "score": score.repeat(each)})
        out = out[(out["vec_id"] >= 0) & (out["vec_id"] != out["query_id"])].drop_duplicates(["query_id", "vec_id"])
        out["rounded"] = out["score"].round(DECIMALS)
        return out.sort_values(["query_id", "rounded", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(self.k)


def search_shards(frames: Iterator[pd.DataFrame], k: int, relax: float, query_rows: int) -> Iterator[pd.DataFrame]:
    """Neighbours within each shard; a shard's vectors (``asks`` false) come before the queries that meet it.

    Only one shard is held at a time, and queries pass by in blocks of ``query_rows``.
    """
    number, members, tree = None, [], None
    for frame in frames:
        for (shard, asks), part in frame.groupby(["shard", "asks"], sort=True):
            if shard != number:
                number, members, tree = shard, [], None
            ids, vectors = part["vec_id"].to_numpy(), np.stack(part["vector"]).astype(float)
            if not asks:
                members.append((ids, vectors))
                continue
            if tree is None and members:
                tree = Shard(*map(np.concatenate, zip(*members, strict=True)), k)
                members = []
            for at in range(0, len(ids) if tree else 0, query_rows):
                yield tree.search(ids[at : at + query_rows], vectors[at : at + query_rows], relax)


def nearest_neighbours(
    vectors: DataFrame, is_query: str, k: int = 5, relax: float = 1.0, shard_rows: int = 16384, query_rows: int = 4096
) -> DataFrame:
    """The ``k`` nearest other vectors of each query: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and embedding; ``is_query`` is a SQL condition on it.
    Score is the cosine in double precision, ties go to the smaller vec_id.  Null
    ids, null or zero vectors and vectors with null or non-finite components take
    no part; neither do vectors shorter or longer than most.  A vec_id that repeats
    counts once.  Every query meets every shard of about ``shard_rows`` vectors, whose
    tree is built once; a task holds one shard and ``query_rows`` queries at a time.
    """
    value = F.col("embedding")
    usable = value.isNotNull() & ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = usable & F.exists(value, lambda x: x != 0) & F.col("vec_id").isNotNull()
    table = vectors.where(usable).select("vec_id", value.cast("array<double>").alias("vector"), F.expr(is_query).alias("asks"))
    widths = table.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"))
    usual = widths.orderBy(F.col("n").desc(), "width").first()
    width, n = (usual.width, usual.n) if usual else (0, 0)
    table = table.where(F.size("vector") == width)
    shards = max(1, -(-n // shard_rows))

    own = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(shards)).cast("int")
    base = table.select(own.alias("shard"), F.lit(False).alias("asks"), "vec_id", "vector")
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    queries = table.where("asks").dropDuplicates(["vec_id"]).select(every.alias("shard"), F.lit(True).alias("asks"), "vec_id", "vector")
    met = base.unionByName(queries).repartition(shards, "shard").sortWithinPartitions("shard", "asks")
    found = met.mapInPandas(lambda f: search_shards(f, k, relax, query_rows), "query_id long, vec_id long, score double, rounded double")
    order = Window.partitionBy("query_id").orderBy(F.col("rounded").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
