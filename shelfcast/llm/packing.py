"""Packing tokenized documents into fixed-length sequences, bounded-space best fit.

A task keeps a fixed number of open sequences, at most one bit per amount of free
space, so the tightest fit is one bit operation.  When too many are open, the
fullest closes.  What is still open when a task ends is packed once more together
with the rest of its neighbours.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from shelfcast.llm.text import give_back
from shelfcast.operators.common import cut_lineage

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
END_OF_DOCUMENT = 0
CACHED_WORDS = 400_000
MARKS = b".,;:!?#$%&*"


class WordIds(dict):
    """Token ids (little-endian 32-bit integers) by word, each encoded when first asked for.

    The tokenizer must fold case, split letters from marks and never join words.
    Up to ``CACHED_WORDS`` words are kept; rarer words that come later are encoded anew.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.special]

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(MARKS)
        if word.isalpha():  # ASCII letters alone need no normalising or splitting
            ids = np.array([t.id for t in self.model.tokenize(word.decode())], "<u4").tobytes()
        elif 0 < len(stem) < len(word) and stays_letters(stem):
            ids = self[stem] + self[word[len(stem) :]]
        else:
            ids = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Token ids of a whole text; none for null.  The tokenizer's special tokens count as such where a text spells them out."""
        if text and any(token in text for token in self.special):
            self.tokenizer.encode_special_tokens = False
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            self.tokenizer.encode_special_tokens = True
            return np.array(ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, (text or "").encode().lower().split()))


def stays_letters(word: bytes) -> bool:
    """Whether normalising leaves only letters: an accent split off one would join the marks after it."""
    return word.isalpha() or unicodedata.normalize("NFC", word.decode()).lower().isalpha()


@cache
def shared_encoder(path: str) -> WordIds:
    """One encoder for all tasks that a worker process runs; each task forgets its words when it ends."""
    return WordIds(path)


class OpenSequences:
    """At most ``limit`` open sequences of ``size`` tokens; bit f of ``free`` is set while one has f free tokens."""

    def __init__(self, size: int, limit: int, first_id: int):
        self.size, self.limit, self.next_id = size, limit, first_id
        self.free = 0
        self.count = 0
        self.by_free: dict[int, list[int]] = {}

    def _take(self, free: int) -> int:
        same = self.by_free[free]
        chosen = same.pop()
        if not same:
            self.free &= ~(1 << free)
        self.count -= 1
        return chosen

    def place(self, length: int) -> tuple[int, int]:
        """(sequence id, offset) for a piece: the open sequence with the least room that holds it."""
        fitting = self.free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            chosen = self._take(free)
        else:
            free, chosen = self.size, self.next_id
            self.next_id += 1
        left = free - length
        if left:
            self.by_free.setdefault(left, []).append(chosen)
            self.free |= 1 << left
            self.count += 1
            if self.count > self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
        return chosen, self.size - free

    def open_ids(self) -> set[int]:
        return {i for same in self.by_free.values() for i in same}


def place_longest_first(lengths: np.ndarray, bins: OpenSequences) -> tuple[np.ndarray, np.ndarray]:
    """Sequence ids and offsets of a window of pieces, the longest placed first."""
    ids, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        ids[i], offsets[i] = bins.place(int(lengths[i]))
    return ids, offsets


def cut_pieces(doc_id: object, data: bytes, size: int) -> Iterator[tuple]:
    """Only documents longer than ``size`` are cut; the last piece may be shorter."""
    for piece, at in enumerate(range(0, len(data), 4 * size)):
        part = data[at : at + 4 * size]
        yield doc_id, piece, at // 4, len(part) // 4, part


def pack_documents(
    docs: DataFrame, tokenizer: str, size: int = 2048, open_limit: int = 256, window: int = 1024, with_ids: bool = True
) -> DataFrame:
    """Pieces of every row of ``docs`` (doc_id, text) placed into sequences of at most ``size`` tokens.

    Returns doc_id, piece, start, length, sequence_id, offset, ids_crc32 and, if
    asked for, ``ids`` (little-endian 32-bit token ids).  A document is its token ids
    followed by one end token, so a null or empty text is a piece of length one.
    Rows with equal doc_id are packed each on their own.  ``tokenizer`` is a
    tokenizer file that every executor can open at that path.
    """
    columns = ["doc_id", "piece", "start", "length", "ids"]
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def tokenize(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(tokenizer)
        for frame in frames:
            for at in range(0, len(frame), 500):
                part = frame.iloc[at : at + 500]
                rows = [
                    row
                    for doc_id, text in zip(part["doc_id"], part["text"], strict=True)
                    for row in cut_pieces(None if pd.isna(doc_id) else int(doc_id), encoder.encode(text) + end, size)
                ]
                yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})
        encoder.clear()

    pieces = docs.select("doc_id", "text").mapInPandas(give_back(tokenize), PIECE_SCHEMA)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids"))
    if not with_ids:
        pieces = pieces.drop("ids")
    fields = [(f.name, f.dataType.simpleString()) for f in pieces.schema] + [("sequence_id", "bigint"), ("offset", "bigint")]
    schema = ", ".join(f"{name} {kind}" for name, kind in fields)

    first = cut_lineage(pieces.mapInPandas(give_back(_packer(size, open_limit, window)), schema + ", task int, open boolean"))
    closed = first.where(~F.col("open")).drop("task", "open")
    # Left-over pieces of 64 neighbouring tasks at a time share sequences anew.
    rest = first.where("open").withColumn("task", F.floor(F.col("task") / 64).cast("int")).drop("open")

    def repack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        bins = OpenSequences(size, len(frame), -1 - (int(frame["task"].iloc[0]) + 1 << 32))
        ids, offsets = place_longest_first(frame["length"].to_numpy(), bins)
        return frame.assign(sequence_id=ids, offset=offsets).drop(columns="task")

    return closed.unionByName(rest.groupBy("task").applyInPandas(repack, schema))


def _packer(size: int, open_limit: int, window: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Packs one partition, ``window`` pieces at a time; pieces of sequences still open at its end are marked."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()
        bins = OpenSequences(size, open_limit, task << 32)
        held: list[pd.DataFrame] = []
        for frame in frames:
            for at in range(0, len(frame), window):
                part = frame.iloc[at : at + window]
                ids, offsets = place_longest_first(part["length"].to_numpy(), bins)
                held.append(part.assign(sequence_id=ids, offset=offsets, task=task))
                still = bins.open_ids()
                for i, earlier in enumerate(held):
                    done = ~earlier["sequence_id"].isin(still)
                    if done.any():
                        yield earlier[done].assign(open=False)
                        held[i] = earlier[~done]
                held = [x for x in held if len(x)]
        for rest in held:
            yield rest.assign(open=True)

    return pack
