"""Language identification by error-correcting output codes.

Each language has a codeword; one linear trigram classifier per bit predicts it,
and the codeword with the least total loss names the language.  A wrong bit or two
therefore does not change the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.llm.hashed import collect_profiles, fit_least_squares, trigram_profile

UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``codes``: a row of +1 and -1 for each language."""

    languages: tuple[str, ...]
    codes: np.ndarray
    coefficients: np.ndarray
    intercepts: np.ndarray

    def decode(self, text: str | None) -> tuple[str, float, bool]:
        """(language, share of the decoding weight it gets, whether the runner-up is close)."""
        if not self.languages or text is None or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        bits = trigram_profile(text, fold_case=True) @ self.coefficients + self.intercepts
        # Each bit counts by its margin; exp loss makes confident bits weigh more.
        loss = np.exp(-self.codes * np.clip(bits, -2, 2)).mean(axis=1)
        odds = np.exp(-8 * (loss - loss.min()))
        odds /= odds.sum()
        best, second = np.argsort(-odds, kind="stable")[:2]
        return self.languages[best], float(odds[best]), bool(odds[best] < 2 * odds[second])


def codewords(n: int, seed: int = 0) -> np.ndarray:
    """``n`` codewords: all useful bits for up to five languages, else random ones far apart."""
    if n <= 5:
        bits = [[1 if (b >> i) & 1 else -1 for b in range(1, 1 << (n - 1))] for i in range(n - 1)]
        return np.array([[-1] * len(bits[0]), *bits]) if n > 1 else np.ones((n, 1))
    rng, length = np.random.default_rng(seed), int(np.ceil(10 * np.log2(n)))
    tries = [rng.choice([-1, 1], (n, length)) for _ in range(200)]
    return max(tries, key=lambda c: length - (c @ c.T - 2 * length * np.eye(n)).max())


def fit_languages(labelled: DataFrame, per_language: int = 800, max_texts: int = 16_000, seed: int = 0) -> LanguageModel:
    """Learn from rows with text and a non-null ``lang``, about ``per_language`` of each language.

    The sample holds about ``max_texts`` texts at most, shared evenly if there are so many
    languages that they would need more, and is chosen by a hash of the text; of equal
    texts one is learned from, so a text copied many times can't swell it.
    """
    rows = labelled.select("text", "lang").where("lang is not null and text is not null")
    distinct = F.approx_count_distinct(F.xxhash64("text")).alias("texts")
    counts = {r.lang: r.texts for r in rows.groupBy("lang").agg(distinct).collect()}
    languages = tuple(sorted(counts))
    if not languages:
        return LanguageModel((), np.ones((0, 1)), np.zeros((0, 1)), np.zeros(1))
    per_language = min(per_language, max(1, max_texts // len(languages)))
    chosen = F.lit(False)
    bucket = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000))
    for lang, n in counts.items():
        chosen = chosen | ((F.col("lang") == lang) & (bucket < int(1_000_000 * min(1.0, per_language / n))))
    x, target = collect_profiles(rows.where(chosen).dropDuplicates(["text", "lang"]), "lang", fold_case=True)
    codes = codewords(len(languages))
    place = np.array([languages.index(t) for t in target])
    share = np.bincount(place, minlength=len(languages))
    coefficients, intercepts = fit_least_squares(x, codes[place], 1.0 / share[place])
    return LanguageModel(languages, codes, coefficients, intercepts)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` plus ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, from the whole text alone.

    Null text and text without a letter give ``und`` with score 0.  Columns of
    ``docs`` with those names are replaced.
    """
    new = ["lang_pred", "score", "ambiguous"]
    docs = docs.drop(*new)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            answers = pd.DataFrame([shared.value.decode(t) for t in f["text"]], columns=new, index=f.index)
            yield pd.concat([f, answers], axis=1)

    schema = StructType(docs.schema.fields[:]).add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")
    return docs.mapInPandas(predict, schema)
