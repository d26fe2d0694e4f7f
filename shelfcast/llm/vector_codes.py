"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are learned by Lloyd's rounds over two trees, one over the parts and one
over the entries.  Distance bounds between nodes of both trees drop entries that cannot
be nearest to any part of a node.  A node with one entry left is assigned whole, with its
cached sum; the parts of the others are compared one by one.  All arithmetic is on whole
numbers, so the codes do not depend on how the vectors are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.common import cut_lineage

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
LEAF_ROWS = 32
# Larger components count as this one, so that squared distances fit 64 bits.
LARGEST = 1 << 27


def tree_order(points: np.ndarray, depth: int) -> np.ndarray:
    """Row order that makes every node of a balanced tree a run of rows: node i of level l is rows n*i>>l to n*(i+1)>>l."""
    order, n = np.arange(len(points)), len(points)
    for level in range(depth):
        for i in range(1 << level):
            start, middle, end = n * i >> level, n * (2 * i + 1) >> (level + 1), n * (i + 1) >> level
            if start < middle < end:
                rows = order[start:end]
                own = points[rows]
                widest = own[:, np.argmax(own.max(axis=0) - own.min(axis=0))]
                order[start:end] = rows[np.argpartition(widest, middle - start)]
    return order


class Boxes:
    """Bounding boxes of all nodes of a tree over ``points``, which lie in tree order."""

    def __init__(self, points: np.ndarray, depth: int):
        starts = len(points) * np.arange(1 << depth) >> depth
        low, high = np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts)
        self.low, self.high = [low], [high]
        for _ in range(depth):
            low, high = np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2])
            self.low.insert(0, low)
            self.high.insert(0, high)


def tree_depth(rows: int, leaf: int) -> int:
    return max(0, (max(rows, 1) // leaf).bit_length() - 1)


def entries_near_leaves(parts: Boxes, entries: Boxes) -> tuple[np.ndarray, np.ndarray]:
    """(leaf, entry leaf) for the entries that may be nearest to some part of a leaf, sorted by leaf."""
    a, b = np.zeros(1, np.int64), np.zeros(1, np.int64)
    depths = len(parts.low) - 1, len(entries.low) - 1
    for step in range(max(depths) + 1):
        i, j = min(step, depths[0]), min(step, depths[1])
        if step:
            if step <= depths[0]:
                a, b = np.concatenate([2 * a, 2 * a + 1]), np.concatenate([b, b])
            if step <= depths[1]:
                a, b = np.concatenate([a, a]), np.concatenate([2 * b, 2 * b + 1])
            order = np.lexsort((b, a))
            a, b = a[order], b[order]
        low, high, from_, to = parts.low[i][a], parts.high[i][a], entries.low[j][b], entries.high[j][b]
        nearest = np.maximum(np.maximum(from_ - high, low - to), 0)
        farthest = np.maximum(to - low, high - from_)
        bound = np.minimum.reduceat((farthest * farthest).sum(axis=1), np.flatnonzero(np.r_[True, a[1:] != a[:-1]]))
        kept = (nearest * nearest).sum(axis=1) <= np.repeat(bound, np.bincount(a)[np.unique(a)])
        a, b = a[kept], b[kept]
    return a, b


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(entry of each point, count and sum of the points of each entry); ties go to the lower entry.

    ``points`` are whole numbers in tree order.
    """
    largest = max(np.abs(points).max(), np.abs(entries).max())
    # Doubles hold these numbers exactly up to 2**53 and multiply faster.
    kind = np.float64 if points.shape[1] * (2 * int(largest)) ** 2 < 1 << 53 else np.int64
    x, e = points.astype(kind), entries.astype(kind)
    depth, entry_depth = tree_depth(len(x), LEAF_ROWS), tree_depth(len(e), 1)
    order = tree_order(e, entry_depth)
    leaf, entry_leaf = entries_near_leaves(Boxes(x, depth), Boxes(e[order], entry_depth))
    starts = len(x) * np.arange((1 << depth) + 1) >> depth
    entry_starts = len(e) * np.arange((1 << entry_depth) + 1) >> entry_depth
    sums = np.add.reduceat(points, starts[:-1])
    chosen = np.empty(len(x), np.int64)
    counts, totals = np.zeros(len(e), np.int64), np.zeros(e.shape, np.int64)
    half_norm = (e * e).sum(axis=1)
    for i, near in enumerate(np.split(entry_leaf, np.flatnonzero(leaf[1:] != leaf[:-1]) + 1)):
        rows = slice(starts[i], starts[i + 1])
        near = np.sort(np.concatenate([order[entry_starts[k] : entry_starts[k + 1]] for k in near]))
        if len(near) == 1:
            chosen[rows] = near[0]
            counts[near[0]] += starts[i + 1] - starts[i]
            totals[near[0]] += sums[i]
            continue
        own = near[np.argmin(half_norm[near] - 2 * (x[rows] @ e[near].T), axis=1)]
        chosen[rows] = own
        counts += np.bincount(own, minlength=len(e))
        np.add.at(totals, own, points[rows])
    return chosen, counts, totals


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vectors`` with ``embedding`` as whole numbers of equal length, divisible by ``PARTS``."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & usable)
    usual = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = usual["size"] if usual else PARTS
    whole = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)))
    filled = F.concat(whole, F.array_repeat(F.lit(0).cast("long"), -size % PARTS))
    return usable.where(F.size("embedding") == size).withColumn("embedding", filled)


def store_trees(whole: DataFrame, keys: list[str]) -> DataFrame:
    """One row per batch of vectors: its keys as arrays, and each part's points and row order in tree order."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = batch.column("embedding").flatten().to_numpy().reshape(batch.num_rows, PARTS, -1)
            orders = [tree_order(x[:, p], tree_depth(len(x), LEAF_ROWS)) for p in range(PARTS)]
            points = np.stack([x[order, p] for p, order in enumerate(orders)])
            columns = {k: pa.ListArray.from_arrays([0, batch.num_rows], batch.column(k)) for k in keys}
            columns["orders"] = pa.array([np.stack(orders).astype(np.int32).tobytes()], pa.binary())
            columns["points"] = pa.array([points.astype(np.int32).tobytes()], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    kinds = [f"`{k}` array<{whole.schema[k].dataType.simpleString()}>" for k in keys]
    return cut_lineage(whole.select(*keys, "embedding").mapInArrow(build, ", ".join([*kinds, "orders binary", "points binary"])))


def part_points(points: pa.Scalar, width: int) -> np.ndarray:
    return np.frombuffer(points.as_py(), np.int32).reshape(PARTS, -1, width).astype(np.int64)


def next_codebooks(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry replaced by the rounded-down mean of the parts nearest to it; unused ones stay."""
    width = codebooks.shape[2]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place of each entry counts its parts.
        found = np.zeros((*codebooks.shape[:2], width + 1), np.int64)
        for batch in batches:
            for cell in batch.column("points"):
                for p, points in enumerate(part_points(cell, width)):
                    _, counts, sums = nearest_entries(points, codebooks[p])
                    found[p, :, :width] += sums
                    found[p, :, width] += counts
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"place": at, "total": found.ravel()[at]})

    rows = trees.select("points").mapInArrow(assign, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect()
    found = np.zeros(codebooks[..., 0].size * (width + 1), np.int64)
    found[[r.place for r in rows]] = [r.total for r in rows]
    found = found.reshape(*codebooks.shape[:2], width + 1)
    counts = found[..., width:]
    return np.where(counts > 0, found[..., :width] // np.maximum(counts, 1), codebooks)


def encode_vectors(vectors: DataFrame, keys: list[str]) -> tuple[DataFrame, np.ndarray]:
    """(``keys``, code, error) of every usable vector, and the codebooks [part, entry, component].

    ``vectors`` has vec_id and embedding.  Components become floor(1024 * x).  Left out are
    vectors that are null, empty, of another length than most, or hold null or non-finite components; a length
    that 4 does not divide is filled up with zeros.  The codebooks start as the parts of the 256 vectors
    with the smallest vec_id (null ids last, repeated ones by content; fewer vectors, fewer entries).
    ``code`` has two hex digits per part and ``error`` is the squared distance to the coded vector.
    """
    whole = whole_vectors(vectors)
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(ENTRIES).collect()
    result = ", ".join([*(f"`{k}` {whole.schema[k].dataType.simpleString()}" for k in keys), "code string, error long"])
    if not first:
        return vectors.sparkSession.createDataFrame([], result), np.zeros((PARTS, 0, 0), np.int64)
    codebooks = np.array([r.embedding for r in first], np.int64).reshape(len(first), PARTS, -1).swapaxes(0, 1)
    trees = store_trees(whole, keys)
    for _ in range(ROUNDS):
        codebooks = next_codebooks(trees, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                x = part_points(batch.column("points")[i], codebooks.shape[2])
                orders = np.frombuffer(batch.column("orders")[i].as_py(), np.int32).reshape(PARTS, -1)
                codes, error = np.empty((x.shape[1], PARTS), np.uint8), np.zeros(x.shape[1], np.int64)
                for p, order in enumerate(orders):
                    chosen, _, _ = nearest_entries(x[p], codebooks[p])
                    codes[order, p] = chosen
                    error[order] += ((x[p] - codebooks[p][chosen]) ** 2).sum(axis=1)
                columns = {k: batch.column(k)[i].values for k in keys}
                yield pa.RecordBatch.from_pydict({**columns, "code": [c.tobytes().hex() for c in codes], "error": error})

    return cut_lineage(trees.mapInArrow(encode, result)), codebooks
