"""Log probability of texts under a subword unigram model, summed over all ways to split them.

An existing vocabulary names the pieces and orders them by score.  That order gives each
piece a first probability.  The training texts then count every piece as often as the
possible splits of their words expect it, and the score is the marginal probability
over all splits under these counts.  Pieces never cross a word's end, so the forward
recursion runs once per distinct word, and word tables meet texts in joins.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.common import cut_lineage

# Each text ends with this token.  No word holds a space.
END = b" "
END_PIECE = "</s>"
# The most frequent words are looked up where the texts are; the others are joined.
HEAD_WORDS = 100_000
NO_PIECE = -math.inf
RARE = pa.list_(pa.struct([("word", pa.binary()), ("k", pa.int64())]))


class Pieces:
    """Natural log probabilities of subword pieces, for sums over all splits of a word."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        # Every beginning of a piece, so that a search stops where no piece goes on.
        self.known = {p[:i]: NO_PIECE for p in weights for i in range(1, len(p))} | weights

    def edges(self, text: str, start: int) -> list[tuple[int, float]]:
        """(end, log probability) of every piece at ``start``; a character that is no piece is spelled in bytes."""
        found, known = [], self.known
        for end in range(start + 1, len(text) + 1):
            weight = known.get(text[start:end])
            if weight is None:
                break
            if weight != NO_PIECE:
                found.append((end, weight))
        if not found or found[0][0] != start + 1:
            found.append((start + 1, sum(self.weights[b] for b in in_bytes(text[start]))))
        return found

    def forward(self, text: str, lattice: list | None = None) -> list[float]:
        """Log probability of every beginning of ``text``, over all its splits; ``lattice`` takes the edges met."""
        total = [0.0] + [NO_PIECE] * len(text)
        for start in range(len(text)):
            at, edges = total[start], self.edges(text, start)
            if lattice is not None:
                lattice.append(edges)
            for end, weight in edges:
                total[end] = log_sum(total[end], at + weight)
        return total

    def expected(self, text: str) -> dict[str, float]:
        """How often the splits of ``text`` hold each piece, weighted by their probability.

        A character that is no piece is counted as itself.
        """
        lattice: list[list[tuple[int, float]]] = []
        ahead, counts = self.forward(text, lattice), {}
        after = [NO_PIECE] * len(text) + [0.0]
        whole = ahead[-1]
        for start in range(len(text) - 1, -1, -1):
            sum_after, before = NO_PIECE, ahead[start] - whole
            for end, weight in lattice[start]:
                way = weight + after[end]
                sum_after = log_sum(sum_after, way)
                piece = text[start:end]
                counts[piece] = counts.get(piece, 0.0) + math.exp(before + way)
            after[start] = sum_after
        return counts


def in_bytes(character: str) -> list[str]:
    """The pieces that spell a character byte by byte."""
    return [f"<0x{b:02X}>" for b in character.encode()]


def log_sum(a: float, b: float) -> float:
    """log(exp(a) + exp(b)) without overflow."""
    if a < b:
        a, b = b, a
    return a if b == NO_PIECE else a + math.log1p(math.exp(b - a))


def spelled(word: bytes) -> str:
    """The word as the vocabulary writes it, with the mark of a word's start."""
    return "▁" + word.decode()


def vocabulary_weights(path: str) -> dict[str, float]:
    """First log probabilities of the pieces of a sentencepiece model file.

    Files of merged pairs give ranks as scores, not probabilities; the piece of rank r gets
    a share of 1 / (r + 1), as words of that rank have in natural texts.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not model.is_unknown(i) and (not model.is_control(i) or model.id_to_piece(i) == END_PIECE)]
    ranked = sorted(ids, key=lambda i: (-model.get_score(i), i))
    total = sum(1 / (r + 1) for r in range(len(ranked)))
    return {model.id_to_piece(i): -math.log((r + 1) * total) for r, i in enumerate(ranked)}


def split_tokens(text: str | None) -> list[bytes]:
    """The words of ``text``, A-Z lower-cased, and the end token."""
    return [*(text or "").encode().lower().split(), END]


def count_tokens(texts: DataFrame) -> DataFrame:
    """(word, n, known) for every distinct token of ``texts`` (text, trained): all its occurrences and those in training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[bool, Counter] = {True: Counter(), False: Counter()}
            for text, trained in zip(batch.column("text"), batch.column("trained"), strict=True):
                seen[trained.as_py()].update(split_tokens(text.as_py()))
            for trained, words in seen.items():
                yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.binary()), "k": pa.array(words.values(), pa.int64()),
                                                  "trained": pa.array([trained] * len(words), pa.bool_())})

    counted = texts.select("text", "trained").mapInArrow(count, "word binary, k long, trained boolean")
    known = F.sum(F.when(F.col("trained"), F.col("k")).otherwise(0)).alias("known")
    return cut_lineage(counted.groupBy("word").agg(F.sum("k").alias("n"), known))


def learn_pieces(words: DataFrame, first: dict[str, float]) -> dict[str, float]:
    """Log probabilities of the pieces from their expected counts in the training words.

    The first weights count like one occurrence per piece of the vocabulary, so no piece is impossible.
    """

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, total = Pieces(first), {}
        for batch in batches:
            for word, known in zip(batch.column("word").to_pylist(), batch.column("known").to_pylist(), strict=True):
                for piece, share in ({END_PIECE: 1.0} if word == END else pieces.expected(spelled(word))).items():
                    total[piece] = total.get(piece, 0.0) + share * known
        for character in total.keys() - first.keys():
            share = total.pop(character)
            for piece in in_bytes(character):
                total[piece] = total.get(piece, 0.0) + share
        yield pa.RecordBatch.from_pydict({"piece": pa.array(total, pa.string()), "expected": pa.array(total.values(), pa.float64())})

    counts = words.where("known > 0").select("word", "known").mapInArrow(expect, "piece string, expected double")
    found = {r.piece: r.expected for r in counts.groupBy("piece").agg(F.sum("expected").alias("expected")).collect()}
    total = math.log(sum(found.values()) + len(first))
    return {p: math.log(found.get(p, 0.0) + len(first) * math.exp(w)) - total for p, w in first.items()}


def score_words(words: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``words`` with ``score``, the log10 probability of each over all its splits."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(weights)
        for batch in batches:
            natural = [weights[END_PIECE] if w == END else pieces.forward(spelled(w))[-1] for w in batch.column("word").to_pylist()]
            yield batch.append_column("score", pa.array([x / math.log(10) for x in natural], pa.float64()))

    return cut_lineage(words.mapInArrow(score, "word binary, n long, known long, score double"))


def score_texts(docs: DataFrame, trained: Column, vocabulary: str) -> DataFrame:
    """doc_id, trained, n_tokens, n_known, train_tokens, base_score, score for every row of ``docs`` (doc_id, text).

    Rows where ``trained`` is true are learned from; null counts as false.  Tokens are the words,
    A-Z lower-cased, and one end per text; null and blank texts have the end only.  n_known
    counts the tokens that training texts hold, train_tokens all tokens of these.  ``base_score``
    is the log10 probability by token counts plus one, ``score`` that of the subword model.
    Repeated rows count as often as they occur.  Other columns are ignored.
    """
    texts = docs.select("doc_id", "text", F.coalesce(trained, F.lit(False)).alias("trained"))
    words = count_tokens(texts)
    weights = learn_pieces(words, vocabulary_weights(vocabulary))
    size = words.where("known > 0").agg(F.coalesce(F.sum("known"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    every = math.log10(size.tokens + size.distinct + 1)
    words = score_words(words, weights)
    head = words.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).select("word", "known", "score").collect()
    shared = docs.sparkSession.sparkContext.broadcast({bytes(r.word): (r.known > 0, math.log10(r.known + 1) - every, r.score) for r in head})

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                tokens, known, base, score, rare = split_tokens(text.as_py()), 0, 0.0, 0.0, []
                for word, k in Counter(tokens).items():
                    if word in frequent:
                        is_known, by_count, by_pieces = frequent[word]
                        known += k * is_known
                        base += k * by_count
                        score += k * by_pieces
                    else:
                        rare.append({"word": word, "k": k})
                rows.append((len(tokens), known, base, score, rare))
            if rows:
                n_tokens, n_known, base_score, scores, rest = map(list, zip(*rows, strict=True))
                kept = {c: batch.column(c) for c in ("row", "doc_id", "trained")}
                sums = {"n_tokens": n_tokens, "n_known": n_known, "base_score": base_score, "score": scores}
                yield pa.RecordBatch.from_pydict({**kept, **sums, "rare": pa.array(rest, RARE)})

    kinds = f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, trained boolean, n_tokens long, n_known long, base_score double, score double"
    numbered = texts.withColumn("row", F.monotonically_increasing_id())
    found = cut_lineage(numbered.mapInArrow(look_up, f"{kinds}, rare array<struct<word: binary, k: long>>"))
    rare = found.select("row", F.explode("rare").alias("x")).select("row", "x.*").join(words.drop("n"), "word")
    parts = {
        "n_known": F.when(F.col("known") > 0, F.col("k")).otherwise(0),
        "base_score": F.col("k") * (F.log10(F.col("known") + 1) - every),
        "score": F.col("k") * F.col("score"),
    }
    rest = rare.groupBy("row").agg(*[F.sum(x).alias(f"rare_{c}") for c, x in parts.items()])
    whole = [(F.col(c) + F.coalesce(f"rare_{c}", F.lit(0))).alias(c) for c in parts]
    counted = found.join(rest, "row", "left").withColumn("train_tokens", F.lit(size.tokens).cast("long"))
    return counted.select("doc_id", "trained", "n_tokens", whole[0], "train_tokens", *whole[1:])
