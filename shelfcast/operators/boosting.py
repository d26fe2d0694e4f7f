"""Gradient-boosted trees for the absolute error, grown for several training periods together.

Boosting passes over the training rows hundreds of times, so each pass has to be cheap.
Inputs are coded once, those with few codes several to a byte, and blocks of coded rows stay
in memory with the predictions so far.  A pass adds up errors per tree node and input value inside the tasks;
Spark adds these sums by node, and each node's split is chosen where its sums come together.
Sums are of whole numbers or exact fractions, so the trees do not depend on how rows arrive.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING = 255
# Candidate thresholds come from about this many rows; all rows take part in every split.
THRESHOLD_ROWS = 20_000
# Blocks of fewer rows would spend their time on adding up sums, larger ones on waiting for memory.
BLOCK_ROWS = 30_000


@dataclass(frozen=True)
class Block:
    """Coded rows, by first training period: bytes (byte, row), labels, that period, random bits, predictions (period, row)."""

    codes: np.ndarray
    label: np.ndarray
    since: np.ndarray
    bits: np.ndarray
    predicted: np.ndarray


class Coding:
    """How coded inputs lie in bytes: input j is the digit ``byte // stride[j] % size[j]`` of byte ``place[j]``.

    ``sizes`` are the numbers of codes; an input with gaps has one more code, its last, for a missing value.
    """

    def __init__(self, sizes: list[int], gaps: list[bool], room: int):
        self.room = room
        self.codes = np.array(sizes)
        self.size = self.codes + np.array(gaps)
        self.place, self.stride = np.zeros((2, len(sizes)), np.int64)
        used: list[int] = []
        for j in np.argsort(-self.size, kind="stable"):
            at = next((k for k, n in enumerate(used) if n * self.size[j] <= room), len(used))
            if at == len(used):
                used.append(1)
            self.place[j], self.stride[j] = at, used[at]
            used[at] *= int(self.size[j])
        self.bytes = len(used)

    def pack(self, codes: list[np.ndarray]) -> np.ndarray:
        """The bytes (byte, row) of rows whose inputs have these codes."""
        out = np.zeros((self.bytes, len(codes[0])), np.uint8)
        for j, code in enumerate(codes):
            out[self.place[j]] += np.minimum(code, self.codes[j]).astype(np.uint8) * np.uint8(self.stride[j])
        return out

    def digits(self, j: int, fill: int) -> np.ndarray:
        """Input j's code for every value of its byte, with ``fill`` for a missing one."""
        digit = np.arange(self.room) // self.stride[j] % self.size[j]
        return np.where(digit == self.codes[j], fill, digit)


@dataclass(frozen=True)
class Periods:
    """Per training period, the scale of its labels and the code that stands for each missing input."""

    scale: list[float]
    fill: np.ndarray


class Tree:
    """A binary tree in heap order: node n has the children 2n + 1 (code up to ``cut``) and 2n + 2."""

    def __init__(self, depth: int):
        size = 2 ** (depth + 1) - 1
        self.depth = depth
        self.input = np.full(size, -1, np.int64)
        self.cut = np.zeros(size, np.int64)
        self.value = np.zeros(size)
        self.gain = np.zeros(size)

    def nodes(self, codes: np.ndarray, coding: Coding, fill: np.ndarray, depth: int | None = None, rows: int | None = None) -> np.ndarray:
        """The node that each of the first ``rows`` rows reaches after ``depth`` steps, or its leaf above."""
        depth, width = self.depth if depth is None else depth, codes.shape[1]
        rows = width if rows is None else rows
        if not depth or self.input[0] < 0:
            return np.zeros(rows, np.int64)
        # For every node and value of the byte it looks at, the node that comes next.
        above = 2**depth - 1
        follow = np.repeat(np.arange(above), coding.room).reshape(above, coding.room)
        start = np.zeros(above, np.int64)
        for node in np.flatnonzero(self.input[:above] >= 0):
            j = self.input[node]
            follow[node] = 2 * node + 1 + (coding.digits(j, fill[j]) > self.cut[node])
            start[node] = coding.place[j] * width
        at = follow[0].take(codes[coding.place[self.input[0]], :rows])
        flat, follow, row = codes.ravel(), follow.ravel(), np.arange(rows)
        for _ in range(1, depth):
            at = follow.take(at * coding.room + flat.take(start.take(at) + row))
        return at


def thresholds(values: np.ndarray, bins: int) -> np.ndarray:
    """At most ``bins`` - 1 rising values that part the input into groups of similar size."""
    known = np.sort(values[~np.isnan(values)])
    distinct = np.unique(known)
    if len(distinct) <= bins:
        return distinct[:-1]
    return np.unique(known[np.arange(1, bins) * len(known) // bins])


def encode(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many thresholds lie below each value, as a byte."""
    return np.where(np.isnan(values), MISSING, np.searchsorted(edges, values)).astype(np.uint8)


def _blocks(batches: Iterator[pa.RecordBatch], edges: list[np.ndarray], coding: Coding) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        inputs = [encode(c.to_numpy(zero_copy_only=False), e) for c, e in zip(batch.columns, edges)]
        label, since, bits = (c.to_numpy(zero_copy_only=False) for c in batch.columns[len(edges) :])
        parts = [coding.pack(inputs), label.astype(np.float64), since.astype(np.uint8), bits.astype(np.uint32)]
        if len(label):
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts], ["codes", "label", "since", "bits"])


def _unpack(row, periods: int) -> Block:
    label = np.frombuffer(row.label)
    codes = np.frombuffer(row.codes, np.uint8).reshape(-1, len(label))
    predicted = np.zeros((periods, len(label)), np.float32)
    return Block(codes, label, np.frombuffer(row.since, np.uint8), np.frombuffer(row.bits, np.uint32), predicted)


def _joined(blocks: Iterator[Block]) -> Iterator[Block]:
    """Blocks of at least ``BLOCK_ROWS`` rows where there are so many, each in order of ``since``."""
    held: list[Block] = []
    for block in chain(blocks, [None]):
        if held and (block is None or sum(len(b.label) for b in held) >= BLOCK_ROWS):
            order = np.argsort(np.concatenate([b.since for b in held]), kind="stable")
            yield Block(*(np.concatenate([getattr(b, f.name) for b in held], axis=-1).take(order, axis=-1) for f in fields(Block)))
            held = []
        held.append(block)


def _drawn(bits: np.ndarray, draw: int, rate: float) -> np.ndarray:
    """Whether each row takes part in a tree, by its own random bits and the tree's draw."""
    x = (bits ^ np.uint32(draw)) * np.uint32(0x9E3779B1)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x85EBCA77)
    return (x ^ (x >> np.uint32(13))) < rate * 2**32


def _node_sums(
    blocks: Iterator[Block], trees: list[Tree], depth: int, inputs: np.ndarray, periods: Periods, coding: Coding, draw: int, rate: float, first: bool
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Per period and node of one level: row count and error sum (byte, 2, value of the byte), for the bytes of ``inputs``.

    The first tree predicts the labels, the others whether a row is still too low (1) or too high (-1).
    """
    above, width, places = 2**depth - 1, 2**depth, np.unique(coding.place[inputs])
    # Rows in a leaf above this level are counted at one more node, which is dropped at the end.
    spots = 2 * coding.room * np.concatenate([np.full(above, width), np.arange(width)])
    counts = np.zeros((len(trees), len(places), (width + 1) * 2 * coding.room), np.int64)
    labels = np.zeros((len(trees), len(places), (width + 1) * 2 * coding.room if first else 0))
    for b in blocks:
        drawn = np.flatnonzero(_drawn(b.bits, draw, rate))
        codes, labels_drawn, predicted = (x.take(drawn, axis=-1) for x in (b.codes, b.label, b.predicted))
        ends = np.searchsorted(b.since.take(drawn), np.arange(len(trees)), "right")
        for i, (tree, n) in enumerate(zip(trees, ends, strict=True)):
            label = labels_drawn[:n] / periods.scale[i]
            spot = spots.take(tree.nodes(codes, coding, periods.fill[i], depth, n)) + coding.room * (label > predicted[i, :n])
            for k, place in enumerate(places):
                here = spot + codes[place, :n]
                counts[i, k] += np.bincount(here, minlength=counts.shape[2])
                if first:
                    labels[i, k] += np.bincount(here, label, counts.shape[2])
    # Now as (period, byte, node, too high or too low, value).
    counts, labels = (x.reshape(len(trees), len(places), -1, 2, coding.room)[:, :, :width] for x in (counts, labels))
    rows = counts.sum(axis=3)
    errors = labels.sum(axis=3) if first else counts[:, :, :, 1] - counts[:, :, :, 0]
    for i, node in zip(*np.nonzero(rows[:, 0].any(axis=2)), strict=True):
        sums = np.stack([rows[i, :, node], errors[i, :, node]], axis=1)
        yield (int(i), int(node)), sums if first else sums.astype(np.int32)


def by_input(sums: np.ndarray, inputs: np.ndarray, fill: np.ndarray, coding: Coding, bins: int) -> np.ndarray:
    """Sums (byte, 2, value of the byte) as sums (input, 2, code)."""
    of_byte = dict(zip(np.unique(coding.place[inputs]).tolist(), sums, strict=True))
    return np.array([[np.bincount(coding.digits(j, fill[j]), s, bins) for s in of_byte[int(coding.place[j])]] for j in inputs])


def best_split(sums: np.ndarray, least: int) -> tuple[float, tuple[int, int, float, float, float] | None]:
    """The node's mean and its best (input, code, gain, mean below, mean above), if two parts of ``least`` rows gain anything."""
    n, s = np.cumsum(sums.astype(np.float64), axis=2).swapaxes(0, 1)
    rows, total = n[0, -1], s[0, -1]
    n_above, s_above = rows - n, total - s
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where((n >= least) & (n_above >= least), s * s / n + s_above * s_above / n_above - total * total / rows, 0.0)
    k, code = np.unravel_index(np.argmax(gain), gain.shape)
    if gain[k, code] <= 1e-9 * rows:
        return total / rows, None
    below, above = s[k, code] / n[k, code], s_above[k, code] / n_above[k, code]
    return total / rows, (int(k), int(code), float(gain[k, code]), float(below), float(above))


def _node_split(node: tuple, inputs: np.ndarray, periods: Periods, coding: Coding, bins: int, least: int) -> tuple:
    (i, place), sums = node
    return (i, place), best_split(by_input(sums, inputs, periods.fill[i], coding, bins), least)


def _advance(b: Block, trees: list[Tree], periods: Periods, coding: Coding) -> Block:
    """The block with the trees' values added to its predictions."""
    more = [t.value[t.nodes(b.codes, coding, periods.fill[i])] for i, t in enumerate(trees)]
    return Block(b.codes, b.label, b.since, b.bits, (b.predicted + np.array(more)).astype(np.float32))


def code_rows(rows: DataFrame, edges: list[np.ndarray], coding: Coding, periods: int, partitions: int) -> RDD:
    """Blocks of ``rows``: the inputs, then label, first period that trains on the row, and random bits."""
    coded = rows.mapInArrow(partial(_blocks, edges=edges, coding=coding), "codes binary, label binary, since binary, bits binary")
    return coded.repartition(partitions).rdd.map(partial(_unpack, periods=periods)).mapPartitions(_joined)


def grow(blocks: RDD, periods: Periods, coding: Coding, settings) -> list[list[Tree]]:
    """The trees of each period; its prediction is the sum of their values."""
    rng = np.random.default_rng(settings.seed)
    n_inputs, n_periods = periods.fill.shape[1], len(periods.scale)
    share = math.ceil(float(settings.feature_subset) * n_inputs)
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    grown: list[list[Tree]] = []
    done = None
    for round_ in range(settings.max_iter):
        inputs = np.sort(rng.choice(n_inputs, share, replace=False))
        draw = int(rng.integers(2**32))
        trees = [Tree(settings.max_depth) for _ in range(n_periods)]
        step = settings.step_size if round_ else 1.0
        for depth in range(settings.max_depth):
            sums = partial(
                _node_sums, trees=trees, depth=depth, inputs=inputs, periods=periods, coding=coding, draw=draw,
                rate=settings.subsampling_rate, first=not round_,
            )
            best = partial(_node_split, inputs=inputs, periods=periods, coding=coding, bins=settings.max_bins, least=settings.min_instances_per_node)
            found = blocks.mapPartitions(sums).reduceByKey(np.add, min(n_periods, blocks.getNumPartitions())).map(best).collect()
            if done is not None:
                done.unpersist()
                done = None
            for (i, place), (mean, split) in found:
                tree, node = trees[i], 2**depth - 1 + place
                if not depth:
                    tree.value[0] = step * mean
                if split:
                    k, tree.cut[node], tree.gain[node], below, above = split
                    tree.input[node] = inputs[k]
                    tree.value[2 * node + 1 : 2 * node + 3] = step * below, step * above
            if not any(split for _, (_, split) in found):
                break
        grown.append(trees)
        if round_ + 1 < settings.max_iter:
            done, blocks = blocks, blocks.map(partial(_advance, trees=trees, periods=periods, coding=coding)).persist(StorageLevel.MEMORY_AND_DISK)
    blocks.unpersist()
    return [list(own) for own in zip(*grown, strict=True)]


class BoostedTrees(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the trees' prediction for a vector column of inputs."""

    edges = Param(Params._dummy(), "edges", "thresholds of each input", TypeConverters.identity)
    trees = Param(Params._dummy(), "trees", "input, cut, value and gain of every node of each tree", TypeConverters.identity)

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    @classmethod
    def of(cls, trees: list[Tree], edges: list[np.ndarray], input_col: str, output_col: str) -> BoostedTrees:
        nodes = [[t.input.tolist(), t.cut.tolist(), t.value.tolist(), t.gain.tolist()] for t in trees]
        return cls(inputCol=input_col, outputCol=output_col, edges=[e.tolist() for e in edges], trees=nodes)

    def _grown(self) -> list[Tree]:
        out = []
        for nodes in self.getOrDefault(self.trees):
            tree = Tree(int(math.log2(len(nodes[0]) + 1)) - 1)
            tree.input, tree.cut, tree.value, tree.gain = map(np.array, nodes)
            out.append(tree)
        return out

    @property
    def importances(self) -> list[float]:
        """Each input's share of the split gain, averaged over the trees."""
        total = np.zeros(len(self.getOrDefault(self.edges)))
        for t in self._grown():
            if t.gain.any():
                np.add.at(total, t.input[t.input >= 0], t.gain[t.input >= 0] / t.gain.sum())
        return (total / max(total.sum(), 1e-300)).tolist()

    @property
    def toDebugString(self) -> str:
        """The trees in words."""
        edges = self.getOrDefault(self.edges)

        def lines(t: Tree, node: int, indent: str) -> list[str]:
            if t.input[node] < 0:
                return [f"{indent}Predict: {t.value[node]}"]
            test = f"(feature {t.input[node]} <= {edges[t.input[node]][t.cut[node]]})"
            below, above = (lines(t, 2 * node + k, indent + " ") for k in (1, 2))
            return [f"{indent}If {test}", *below, f"{indent}Else", *above]

        trees = self._grown()
        return "\n".join([f"{self.uid} with {len(trees)} trees", *(x for i, t in enumerate(trees) for x in [f" Tree {i}:", *lines(t, 0, "  ")])])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        edges, trees = [np.array(e) for e in self.getOrDefault(self.edges)], self._grown()
        coding = Coding([len(e) + 1 for e in edges], [True] * len(edges), MISSING + 1)
        # A value that is still missing counts as a large one.
        fill = np.full(len(edges), MISSING)

        @F.arrow_udf("double")
        def predict(rows: pa.Array) -> pa.Array:
            values = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), len(edges))
            codes = coding.pack([encode(values[:, j], e) for j, e in enumerate(edges)])
            return pa.array(sum(t.value[t.nodes(codes, coding, fill)] for t in trees))

        return dataset.withColumn(self.getOutputCol(), predict(vector_to_array(F.col(self.getInputCol()))))
