"""Text expressions shared by the operators: words, their count, and stable sampling."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than the six ASCII white-space characters.
SPACES = " \t\n\x0b\x0c\r"
GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null or blank text."""
    body = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, GAP))


def count_words(text: Column) -> Column:
    """Number of words as a long; 0 for null or blank text."""
    return F.size(split_words(text)).cast("long")


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int = 0) -> DataFrame:
    """About ``max_rows`` rows of ``df`` chosen by a hash of ``key`` (all rows if there are fewer).

    The choice depends only on the keys, so a rerun takes the same rows.
    """
    n = df.count()
    if n <= max_rows:
        return df
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1_000_000))
    return df.where(bucket < int(1_000_000 * max_rows / n))


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def give_back(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` on the batches of a task, after which its worker returns free memory: Spark keeps workers for later stages."""

    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return run
