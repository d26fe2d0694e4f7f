"""Spelling variants: words one letter apart, found by partitioned signatures of their letters.

A word is a binary vector with one place for the first ``e``, one for the second ``e``
and so on.  One inserted, deleted or replaced letter changes at most two places.  The
places are dealt to ``PARTITIONS`` partitions, and a word gets one signature for every
way to leave two partitions out; two vectors that differ in at most two places agree on
one of these.  Signatures are joined by equality and every match is verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.common import cut_lineage

PARTITIONS = 4
LETTERS = r"[A-Za-zÀ-ÿ]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(word: Column) -> Column:
    """``word`` with A-Z lower-cased; most words have no capital and skip the slow replacement."""
    return F.when(F.lower(word) == word, word).otherwise(F.translate(word, CAPITALS, CAPITALS.lower()))


def letter_runs(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """(doc_id, word) for every maximal run of at least ``min_length`` letters in the texts, A-Z lower-cased.

    Null and empty texts have none.  Letters are A-Z, a-z and U+00C0 to U+00FF.
    """
    runs = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", lower_ascii(F.col("run")).alias("word"))


def describe_letters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(total, mask, signatures) of each word's letters; equal for words with the same letters in another order.

    ``total`` differs between words one letter apart.  Their ``mask`` differs in at most two bits.
    """
    lengths = np.array([len(w) for w in words])
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    # The same letters of a word side by side, to number them.
    order = np.lexsort((letters, np.repeat(np.arange(len(words)), lengths)))
    letters, word = letters[order], np.repeat(np.arange(len(words)), lengths)
    starts = np.flatnonzero(np.r_[True, (letters[1:] != letters[:-1]) | (word[1:] != word[:-1])])
    repeat = np.arange(len(letters)) - np.repeat(starts, np.diff(np.r_[starts, len(letters)]))
    # One number per place; every step can be undone, so different places keep different numbers.
    place = (letters << np.uint64(40)) + repeat.astype(np.uint64) + np.uint64(1)
    for factor, shift in ((0x9E3779B97F4A7C15, 31), (0xBF58476D1CE4E5B9, 29)):
        place *= np.uint64(factor)
        place ^= place >> np.uint64(shift)
    part = ((place >> np.uint64(20)) % np.uint64(PARTITIONS)).astype(np.int64)
    sums = np.zeros(len(words) * PARTITIONS, np.uint64)
    np.add.at(sums, word * PARTITIONS + part, place)
    sums = sums.reshape(-1, PARTITIONS)
    total = sums.sum(axis=1)
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    mask = np.bitwise_xor.reduceat(np.uint64(1) << (place >> np.uint64(58)), first)
    left_out = [total - sums[:, i] - sums[:, j] + np.uint64(i * PARTITIONS + j) for i, j in combinations(range(PARTITIONS), 2)]
    return total.view(np.int64), mask.view(np.int64), np.stack(left_out, axis=1).view(np.int64)


def near_words(words: DataFrame, min_length: int) -> DataFrame:
    """(word, near, near_n) for every two of ``words`` (word, n) one letter apart, in both directions.

    The words are distinct and have at least ``min_length`` letters.  One changed letter leaves
    the first letters or the last ones of both words alike, so signatures meet only where these agree.
    """

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                total, mask, signatures = describe_letters(f["word"].tolist())
                yield f.assign(total=total, mask=mask, signatures=list(signatures))

    head = (min_length - 1) // 2
    ends = F.array(F.concat(F.lit("<"), F.substring("word", 1, head)), F.concat(F.lit(">"), F.expr(f"right(word, {min_length - head})")))
    described = words.select("word", "n").mapInPandas(describe, "word string, n long, total long, mask long, signatures array<long>")
    rows = described.select("word", "n", "total", "mask", F.explode("signatures").alias("signature"), ends.alias("ends"))
    rows = rows.select("word", "n", "total", "mask", "signature", F.explode("ends").alias("end"))
    rows = cut_lineage(rows.select(F.xxhash64("signature", "end").alias("cell"), "word", "n", "total", "mask"))
    a, b = rows.alias("a"), rows.alias("b")
    apart = (
        (F.col("a.cell") == F.col("b.cell"))
        & (F.col("a.total") < F.col("b.total"))
        & (F.bit_count(F.col("a.mask").bitwiseXOR(F.col("b.mask"))) <= 2)
        & (F.levenshtein(F.col("a.word"), F.col("b.word"), 1) == 1)
    )
    pairs = a.join(b, apart).select(F.col("a.word").alias("a"), F.col("a.n").alias("a_n"), F.col("b.word").alias("b"), F.col("b.n").alias("b_n"))
    both = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                             F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))))
    return pairs.distinct().select(both.alias("x")).select("x.*")


def follow_forms(forms: DataFrame, steps: int) -> DataFrame:
    """(word, root) for every row of ``forms`` (word, form): the end of its chain of up to ``steps`` forms."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        further = roots.select(F.col("word").alias("at"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(further, F.col("root") == F.col("at"), "left").select("word", F.coalesce("next", "root").alias("root")))
    return roots


def group_variants(occurrences: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """word, n, n_near, form, form_n, root for every distinct ``word`` of ``occurrences``.

    Words are those of at least ``min_length`` letters that occur ``n`` >= ``min_count`` times;
    null words are none.  n_near counts the words one letter apart.  ``form`` is the most frequent
    of them (ties: smallest), if it occurs at least ``ratio`` (at least 2) times as often as the
    word, else null.  ``root`` follows the forms to the last one and is the word itself if it has none.
    """
    words = occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    words = cut_lineage(words.where(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words, min_length).groupBy("word").agg(F.count("*").alias("n_near"), best)
    often = -F.col("best.less") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, F.col("best.near")).alias("form"), F.when(often, -F.col("best.less")).alias("form_n"),
    )
    found = cut_lineage(found)
    # Each form occurs ``ratio`` times as often as the one before, which bounds the length of a chain.
    top = words.agg(F.max("n")).first()[0] or 1
    roots = follow_forms(found.where("form is not null"), math.ceil(math.log(top, ratio)) + 1)
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
