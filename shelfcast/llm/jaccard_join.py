"""Exact near-duplicate classes: a metric-space join on the Jaccard distance of word shingles.

Unrelated texts share no shingle, so whole texts used as pivots would leave almost
all documents at distance one.  The first level therefore uses single shingles as
pivots: a document's nearest ones are its rarest shingles, and two documents within
the radius must share one of the first few, so each document is replicated to just
those regions.  Overlapping regions are joined.  One too large for a task is divided
among a few of its documents: each set goes to its nearest pivot, and to those within
the window that the triangle inequality leaves for a partner, until the regions fit.
Inside a task, what lies within the radius of a pivot belongs to its class, and the
documents outside the largest class serve as pivots themselves until none is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components
from shelfcast.llm.text import give_back, unused
from shelfcast.operators.common import cut_lineage

WIDTH = 5
RADIUS = 0.2
# A document can only have a partner if four fifths of its shingles occur elsewhere.  Of its
# PROBED smallest hashes at least FOUND then do, but for a chance below 1e-8.
PROBED, KEPT, FOUND = 24, 48, 7
# A task joins regions of up to so many sets and shingles.
REGION_ROWS, REGION_SHINGLES = 1000, 2_000_000
PIVOTS = 16
BROADCAST_ROWS = 2_000_000


def shingle_hashes(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word shingles of the whole text, A-Z lower-cased.

    With fewer words the whole sequence is one shingle; without words there is none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.int64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WIDTH, len(h))
    n = len(h) - width + 1
    x = np.full(n, width, np.uint64)
    for i in range(width):
        x *= np.uint64(0x9E3779B97F4A7C15)
        x ^= x >> np.uint64(29)
        x += h[i : n + i]
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return np.unique(x.view(np.int64))


def describe_sets(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, n_shingles, ``node`` (a hash of the whole set, null if empty) and its ``KEPT`` smallest hashes."""

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            rows = []
            for doc_id, key, text in zip(f["doc_id"], f["text_key"], f["text"], strict=True):
                s = shingle_hashes(text)
                node = xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None
                rows.append((None if pd.isna(doc_id) else int(doc_id), key, len(s), node, s[:KEPT].copy()))
            yield pd.DataFrame({"doc_id": pd.array([r[0] for r in rows], "Int64"), "text_key": [r[1] for r in rows],
                                "n_shingles": [r[2] for r in rows], "node": pd.array([r[3] for r in rows], "Int64"),
                                "smallest": [r[4] for r in rows]})

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    return keyed.mapInPandas(give_back(describe), "doc_id long, text_key long, n_shingles long, node long, smallest array<long>")


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(node, n, shingles) for the documents named by ``wanted`` (node, doc_id, text_key); doc_id may be null."""

    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            found = [shingle_hashes(t) for t in f["text"]]
            nodes = [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) for s in found]
            out = pd.DataFrame({"node": nodes, "n": [len(s) for s in found], "shingles": found})
            yield out[out["node"] == f["node"].to_numpy()]

    wanted = wanted.select("node", F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
    side = F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("key"))
    rows = docs.select("doc_id", "text").join(side, same).select("node", "text")
    return rows.mapInPandas(give_back(sets), "node long, n long, shingles array<long>").dropDuplicates(["node"])


def possible_partners(classes: DataFrame) -> DataFrame:
    """The sets of which enough shingles occur in another set."""
    cells = classes.select("node", F.posexplode("smallest").alias("at", "cell"))
    shared = cells.groupBy("cell").count().where("count > 1").select("cell")
    hits = cells.where(F.col("at") < PROBED).join(shared, "cell").groupBy("node").agg(F.count("*").alias("hits"))
    need = F.when(F.col("n_shingles") <= PROBED, F.ceil(F.col("n_shingles") * 0.8 - 1e-9)).otherwise(FOUND)
    return classes.join(hits, "node").where(F.col("hits") >= need).select("node", "doc_id", "text_key")


def overlapping_regions(sets: DataFrame) -> DataFrame:
    """(node, region): sets that may be within the radius of each other have the same region.

    Shingles are ordered by how many sets hold them.  Sets of n and more shingles
    within the radius share one of the first n - ceil(0.8 n) + 1 of the smaller set,
    so only those name a cell; shingles of one set alone come first and name none.
    """
    cells = sets.select("node", "n", F.explode("shingles").alias("cell"))
    held = cells.groupBy("cell").agg(F.count("*").alias("held")).where("held > 1")
    shared = cells.join(held, "cell").groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("held", "cell"))).alias("s"))
    first = F.col("n") - F.ceil(F.col("n") * 0.8 - 1e-9) + 1 - (F.col("n") - F.size("s"))
    near = shared.withColumn("first", first.cast("int")).where("first > 0")
    near = cut_lineage(near.select("node", F.explode(F.slice("s", 1, F.col("first"))["cell"]).alias("cell")))
    centre = near.groupBy("cell").agg(F.min("node").alias("a"), F.count("*").alias("rows")).where("rows > 1")
    links = near.join(centre, "cell").select("a", F.col("node").alias("b")).distinct()
    return connected_components(links).select("node", F.col("label").alias("region"))


class Region:
    """Sets of one region with their shingles renumbered, to measure one against all at once."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)[:-1]]).astype(np.int64)
        values, self.items = np.unique(np.concatenate(sets), return_inverse=True)
        self.mark = np.zeros(len(values), bool)

    def compare(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """(linked, distance) of every set to set ``i``."""
        own = self.items[self.starts[i] : self.starts[i] + self.sizes[i]]
        self.mark[own] = True
        common = np.add.reduceat(self.mark[self.items], self.starts, dtype=np.int64)
        self.mark[own] = False
        union = self.sizes + self.sizes[i] - common
        return 100 * common >= 80 * union, 1 - common / union


def join_region(sets: list[np.ndarray]) -> np.ndarray:
    """Component number of each set under "within the radius", exactly.

    The first set is the first pivot.  As every link has an end outside the largest
    class or lies inside it, only sets outside it become pivots, and only while some
    set of another class is not excluded by the pivots' distances.
    """
    region, n = Region(sets), len(sets)
    label, tested, away = np.arange(n), np.zeros(n, bool), []
    i = 0
    while True:
        tested[i] = True
        linked, distance = region.compare(i)
        label[np.isin(label, label[linked])] = label[i]
        if len(away) < 8:
            away.append(distance)
        largest = np.bincount(label, minlength=n).argmax()
        for i in np.flatnonzero((label != largest) & ~tested):
            within = label != label[i]
            for d in away:
                within &= np.abs(d - d[i]) <= RADIUS + 1e-9
            if within.any():
                break
            tested[i] = True
        else:
            return label


def join_small_regions(members: DataFrame) -> DataFrame:
    """Links (a, b) that hold each class of each region together; a region is one group."""

    def join(f: pd.DataFrame) -> pd.DataFrame:
        f = f.sort_values("node")
        label = join_region(list(f["shingles"]))
        nodes = f["node"].to_numpy()
        _, first, which = np.unique(label, return_index=True, return_inverse=True)
        return pd.DataFrame({"a": nodes[first][which.ravel()], "b": nodes})

    return members.groupBy("region").applyInPandas(join, "a long, b long")


def in_blocks(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """``members`` with the ``blocks`` of its region and one ``block``, each small enough for a task."""
    return members.join(sizes.select("region", "blocks"), "region").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))


def first_nodes(nodes: np.ndarray, label: np.ndarray) -> np.ndarray:
    """For every row a node that all rows of its label share."""
    _, first, which = np.unique(label, return_index=True, return_inverse=True)
    return nodes[first][which.ravel()]


def place_in_cells(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """(region, node, link, cells) for every set of the regions: the Voronoi cells of a few pivots per region.

    A set belongs to the cell of its nearest pivot.  By the triangle inequality a partner's nearest
    pivot is at most twice the radius farther from the set than its own, so it is copied to
    those cells too.  ``link`` names the class that sets within the radius of the pivots form.
    """

    def place(f: pd.DataFrame) -> pd.DataFrame:
        f = f.sort_values(["pivot", "node"], ascending=[False, True], kind="stable")
        region, nodes, n = Region(list(f["shingles"])), f["node"].to_numpy(), int(f["pivot"].sum())
        label, away = np.arange(len(f)), np.empty((n, len(f)))
        for i in range(n):
            linked, away[i] = region.compare(i)
            label[np.isin(label, label[linked])] = label[i]
        near = away <= away.min(axis=0) + 2 * RADIUS + 1e-9
        near[:, :n] = False  # the copies that serve as pivots; the sets themselves are among the others
        cells = [nodes[:n][near[:, i]] for i in range(len(f))]
        return pd.DataFrame({"region": f["region"], "node": nodes, "link": first_nodes(nodes, label), "cells": cells})

    order = Window.partitionBy("region").orderBy(F.xxhash64("node", F.lit(1)))
    chosen = members.select("region", "node").withColumn("place", F.row_number().over(order)).where(F.col("place") <= PIVOTS)
    pivots = members.join(F.broadcast(chosen.drop("place")) if sizes.count() <= BROADCAST_ROWS // PIVOTS else chosen.drop("place"), ["region", "node"])
    everywhere = pivots.join(sizes.select("region", "blocks"), "region")
    everywhere = everywhere.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = in_blocks(members, sizes).withColumn("pivot", F.lit(False)).unionByName(everywhere.withColumn("pivot", F.lit(True)))
    return rows.groupBy("region", "block").applyInPandas(place, "region long, node long, link long, cells array<long>")


def compare_in_blocks(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Links (a, b) of regions that pivots do not divide: what lies outside the largest class meets the whole region.

    Every block of the one meets every block of the other.  Each such task returns one link per
    set, which is enough to hold the classes together.
    """

    def compare(f: pd.DataFrame) -> pd.DataFrame:
        region, nodes, label, classes = Region(list(f["shingles"])), f["node"].to_numpy(), np.arange(len(f)), f["label"].to_numpy()
        for i in np.flatnonzero(f["asks"].to_numpy()):
            linked, _ = region.compare(i)
            label[np.isin(label, label[linked & ((classes != classes[i]) | (nodes == nodes[i]))])] = label[i]
        links = pd.DataFrame({"a": first_nodes(nodes, label), "b": nodes})
        return links[links["a"] != links["b"]]

    counts = members.groupBy("region", "label").count()
    largest = counts.groupBy("region").agg(F.max_by("label", F.struct("count", "label")).alias("largest"))
    rows = in_blocks(members, sizes).join(largest, "region")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    columns = ["region", "node", "label", "shingles", "block", "other"]
    sets = rows.withColumn("other", every).select(*columns, F.lit(False).alias("asks"))
    outside = rows.where("label <> largest").withColumnRenamed("block", "other").withColumn("block", every)
    return sets.unionByName(outside.select(*columns, F.lit(True).alias("asks"))).groupBy("region", "block", "other").applyInPandas(compare, "a long, b long")


def region_sizes(members: DataFrame) -> DataFrame:
    """(region, rows, blocks): a region of one block fits a task."""
    load = F.greatest(F.count("*") / REGION_ROWS, F.sum(F.size("shingles")) / REGION_SHINGLES)
    return cut_lineage(members.groupBy("region").agg(F.count("*").alias("rows"), F.ceil(load).alias("blocks")))


def join_regions(members: DataFrame) -> DataFrame:
    """Links (a, b) that hold each class of each region together; ``members`` has region, node and shingles.

    Regions too large for a task are divided into the cells of their pivots, which are regions
    again, until they fit.  A cell whose sets are one class already needs no more work.  A region
    that its pivots do not divide well is compared in blocks.
    """
    links = None
    while True:
        sizes = region_sizes(members)
        found = join_small_regions(members.join(sizes.where("blocks <= 1").select("region"), "region", "left_semi"))
        links = found if links is None else links.union(found)
        large = cut_lineage(sizes.where("blocks > 1"))
        if large.isEmpty():
            return links
        members = members.join(large.select("region"), "region", "left_semi").select("region", "node", "shingles")
        placed = cut_lineage(place_in_cells(members, large))
        near = placed.select(F.col("link").alias("a"), F.col("node").alias("b"))
        links = links.union(near)
        label = connected_components(near)
        cells = placed.select("region", "node", F.explode("cells").alias("cell")).join(label, "node", "left")
        cells = cut_lineage(cells.withColumn("label", F.coalesce("label", "node")))
        open_cells = cells.groupBy("region", "cell").agg(F.count("*").alias("n"), F.min("label").alias("a"), F.max("label").alias("b")).where("a <> b")
        divided = open_cells.groupBy("region").agg(F.sum("n").alias("copies"), F.max("n").alias("most")).join(large, "region")
        well = (F.col("most") <= 0.7 * F.col("rows")) & (F.col("copies") <= 3 * F.col("rows"))
        divided = cut_lineage(divided.select("region", "rows", "blocks", well.alias("well")))
        whole = divided.where("not well")
        if not whole.isEmpty():
            labelled = members.join(label, "node", "left").withColumn("label", F.coalesce("label", "node"))
            links = links.union(compare_in_blocks(labelled.join(whole.select("region"), "region", "left_semi"), whole))
        further = cells.join(open_cells.select("region", "cell"), ["region", "cell"]).join(divided.where("well").select("region"), "region", "left_semi")
        further = members.join(further.select("region", "node", "cell"), ["region", "node"])
        members = cut_lineage(further.select(F.xxhash64("region", "cell").alias("region"), "node", "shingles"))


def classify_documents(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, n_shingles, component_id, first_key for every row of ``docs``: see ``near_duplicates``.

    ``text_key`` is a hash of the text.  component_id and ``first_key`` are the id and
    text hash of the class's first document; the id alone may name several texts.
    """
    described = cut_lineage(describe_sets(docs))
    # A set is named by its smallest doc_id, or by none if all its rows lack one, and that row's text.
    row = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("row")
    classes = described.where("node is not null").groupBy("node").agg(
        row, F.first("n_shingles").alias("n_shingles"), F.first("smallest").alias("smallest")
    )
    classes = cut_lineage(classes.select("node", "row.doc_id", "row.text_key", "n_shingles", "smallest"))
    sets = cut_lineage(shingle_sets(docs, cut_lineage(possible_partners(classes))))
    members = cut_lineage(sets.join(overlapping_regions(sets), "node").select("region", "node", "shingles"))
    label = connected_components(join_regions(members))
    named = classes.join(label, "node", "left").select("node", "doc_id", "text_key", F.coalesce("label", "node").alias("label"))
    first = named.groupBy("label").agg(row).select("label", F.col("row.doc_id").alias("component_id"), F.col("row.text_key").alias("first_key"))
    named = cut_lineage(named.join(first, "label").select("node", "component_id", "first_key"))
    answer = described.drop("smallest").join(named, "node", "left")
    return answer.select("doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "first_key")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id for every row of ``docs`` (doc_id, text).

    Two documents are linked when the Jaccard similarity of their shingle sets is at
    least 0.8; component_id is the smallest doc_id reachable by links.  Documents
    without words (null or blank text) are linked with nothing.  Equal sets meet
    once, whatever their number.
    """
    return classify_documents(docs).select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate class, the one with the smallest doc_id.

    Texts that share a doc_id are judged each by itself, and rows equal in both keep
    one.  Documents without an id or without words stay.
    """
    rows = cut_lineage(classify_documents(docs).where("doc_id is not null and n_shingles > 0"))
    own_id, own_key = unused(docs, "_id"), unused(docs, "_key")
    same = (F.col("doc_id") == F.col(own_id)) & (F.xxhash64("text") == F.col(own_key))
    names = [F.col("doc_id").alias(own_id), F.col("text_key").alias(own_key)]
    surplus = rows.where("component_id <> doc_id or first_key <> text_key").select(*names).distinct()
    surplus = F.broadcast(surplus) if surplus.count() <= BROADCAST_ROWS else surplus
    kept = docs.join(surplus, same, "left_anti")
    repeated = rows.select(*names).groupBy(own_id, own_key).count().where("count > 1").drop("count")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, same, "left_anti").unionByName(once)
