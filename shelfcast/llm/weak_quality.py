"""Quality classifier trained without labels.

Overlapping heuristic labellers vote on every document.  Expectation maximisation
over the counts of vote patterns estimates how accurate each labeller is, and the
posterior of each pattern labels the documents that train a hashed linear scorer.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.hashed import collect_profiles, fit_least_squares, trigram_profile
from shelfcast.llm.text import bounded_sample, split_words
from shelfcast.operators.common import cut_lineage

VOTES = "_votes"
# Labellers are set to spare good documents: at most this share of them gets a bad vote.
# Without the bound the good class would explain rare defects by itself.
GOOD_FLAGGED = 0.02


def labellers() -> dict[str, Column]:
    """Votes on one text: 1 good, -1 bad, 0 no opinion.  Cheap expressions over the whole text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    chars, words = F.greatest(F.length(text), F.lit(1)), F.greatest(F.size("_words"), F.lit(1))
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>{}=\\^~]")) / words
    capitals = F.regexp_count(text, F.lit(r"\p{Lu}")) / chars
    variety = F.size(F.array_distinct("_words")) / words
    marks = F.regexp_count(text, F.lit(r"[!?]")) / words
    length = chars / words

    def vote(bad: Column, good: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    return {
        "few_symbols": vote(symbols > 0.3, symbols < 0.05),
        "few_capitals": vote(capitals > 0.4, capitals < 0.1),
        "varied_words": vote(variety < F.least(F.lit(0.2), 20 / F.sqrt(words.cast("double")) / 10), variety > 0.4),
        "calm_marks": vote(marks > 0.3, marks < 0.05),
        "usual_word_length": vote((length > 15) | (length < 3), length.between(4, 9)),
        "enough_words": vote(F.size("_words") < 1, F.size("_words") >= 20),
    }


def cast_votes(docs: DataFrame) -> DataFrame:
    """``docs`` plus one array of votes, in the order of ``labellers``."""
    split = docs.withColumn("_words", split_words(F.col("text")))
    return split.withColumn(VOTES, F.array(*[v.cast("int") for v in labellers().values()])).drop("_words")


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """(accuracy of each labeller when it votes, chance of "good" for each vote pattern).

    Documents are good or have one main defect, the one some labeller looks for and
    the others may miss.  Every class has its own rates of good, bad and no votes for
    each labeller; the first guess trusts every bad vote.
    """
    bad = patterns == -1
    belief = np.column_stack([np.where(bad.any(axis=1), 0.05, 0.95), bad + 0.01]).T.astype(float)
    belief /= belief.sum(axis=0)
    votes = np.stack([patterns == v for v in (-1, 0, 1)]).astype(float)
    for _ in range(rounds):
        by_class = belief * counts
        rates = np.einsum("cp,vpl->cvl", by_class, votes) + 0.5
        rates /= rates.sum(axis=1, keepdims=True)
        rates[0, 0] = np.minimum(rates[0, 0], GOOD_FLAGGED)
        size = np.log(by_class.sum(axis=1) + 0.5)
        odds = size[:, None] + np.einsum("vpl,cvl->cp", votes, np.log(rates))
        belief = np.exp(odds - odds.max(axis=0))
        belief /= belief.sum(axis=0)
    good = belief[0]
    right = (votes[0] * (1 - good)[:, None] + votes[2] * good[:, None]) * counts[:, None]
    voted = (votes[0] + votes[2]) * counts[:, None]
    return right.sum(axis=0) / np.maximum(voted.sum(axis=0), 1e-9), good


def score_quality(docs: DataFrame, train_rows: int = 3000, threshold: float = 0.25) -> DataFrame:
    """``docs`` plus ``quality`` (0 to 1) and ``kept`` (quality at or above ``threshold``).

    Accuracies come from the votes on all documents; the linear scorer is fitted on
    about ``train_rows`` of them.  Null and empty texts score 0.
    """
    voted = cut_lineage(cast_votes(docs.select("doc_id", "text")).select("doc_id", VOTES))
    table = voted.groupBy(VOTES).count().collect()  # at most 3 to the power of the labellers
    unscored = docs.withColumns({"quality": F.lit(0.0), "kept": F.lit(False)})
    if not table:
        return unscored
    patterns, counts = np.array([r[VOTES] for r in table]), np.array([r["count"] for r in table], float)
    _, good = estimate_accuracies(patterns, counts)
    posterior = docs.sparkSession.createDataFrame(
        [(list(map(int, p)), float(g)) for p, g in zip(patterns, good, strict=True)], f"{VOTES} array<int>, _good double"
    )
    # Half of the sample from patterns that look bad, else the scorer would see few of them.
    rated = voted.join(F.broadcast(posterior), VOTES).select("doc_id", "_good").dropDuplicates(["doc_id"])
    sides = [bounded_sample(rated.where(side), "doc_id", train_rows // 2) for side in ("_good < 0.5", "_good >= 0.5")]
    chosen = F.broadcast(sides[0].union(sides[1]))
    sample = docs.select("doc_id", "text").where("length(text) > 0").join(chosen, "doc_id").dropDuplicates(["doc_id"])
    xs, target = collect_profiles(sample, "_good", fold_case=False)
    if not len(xs):
        return unscored
    target = np.array(target)
    low = (target < 0.5).sum()
    weight = np.where(target < 0.5, 1 / max(low, 1), 1 / max(len(target) - low, 1))
    coefficients, intercept = fit_least_squares(xs, 2 * target[:, None] - 1, weight)
    shared = docs.sparkSession.sparkContext.broadcast((coefficients[:, 0], float(intercept[0])))

    @F.pandas_udf("double")
    def scorer(texts: pd.Series) -> pd.Series:
        w, b = shared.value
        raw = [4 * (float(trigram_profile(t, fold_case=False) @ w) + b) if t else -np.inf for t in texts]
        return pd.Series(1 / (1 + np.exp(-np.array(raw, float))))

    return docs.withColumn("quality", scorer("text")).withColumn("kept", F.col("quality") >= threshold)
