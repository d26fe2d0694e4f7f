"""Toxicity grades by cumulative-link ordinal regression over sparse word features.

One weight per feature is shared by all thresholds: P(grade > k) is the logistic
of the document's score less threshold k.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.llm.text import bounded_sample, give_back, split_words
from shelfcast.operators.common import cut_lineage

LETTERS = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6)


def text_features(text: str | None) -> set[str]:
    """The distinct lower-case words of the whole text, and their stems of 4 to 6 letters marked ``*``."""
    words = set(LETTERS.findall((text or "").lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in STEMS))


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` by feature; rising ``thresholds`` between the grades 0 to ``len(thresholds)``."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def exceed(self, text: str | None) -> np.ndarray:
        """P(grade > k) for each threshold k."""
        words = LETTERS.findall((text or "").lower())
        known, hits = self.weights, set()
        for w in set(words):
            hits.update(f for f in (w, *(w[:n] + "*" for n in STEMS if len(w) > n)) if f in known)
        return _logistic(sum(known[f] for f in hits) - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_ordinal(x: np.ndarray, grade: np.ndarray, grades: int, ridge: float = 1e-4, steps: int = 800) -> tuple[np.ndarray, np.ndarray]:
    """(weights, thresholds) of the cumulative-link model, by gradient steps on the mean log loss.

    Thresholds are kept in order by fitting the gaps between them.
    """
    w, first, gaps = np.zeros(x.shape[1]), 1.0, np.zeros(grades - 2)
    above = grade[:, None] > np.arange(grades - 1)
    moments = [np.zeros(len(w) + grades - 1), np.zeros(len(w) + grades - 1)]
    for step in range(1, steps + 1):
        thresholds = first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
        error = (_logistic((x @ w.astype(x.dtype))[:, None] - thresholds) - above) / len(x)
        to_threshold = -error.sum(axis=0)
        later = np.cumsum(to_threshold[::-1])[::-1]
        slope = np.concatenate([x.T @ error.sum(axis=1).astype(x.dtype) + ridge * w, [later[0]], later[1:] * np.exp(gaps)])
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope**2
        move = 0.05 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        w, first, gaps = w - move[: len(w)], first - move[len(w)], gaps - move[len(w) + 1 :]
    return w, first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])


def _copy_key() -> Column:
    """The smallest hash of three neighbouring words: mostly the same for near copies, so one of them is learned from."""
    words = split_words(F.col("text"))

    def smallest(w: Column) -> Column:
        return F.array_min(F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))))

    return F.array_min(F.transform(F.array(words), smallest))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000, max_features: int = 500, grades: int = 4) -> ToxicityModel:
    """Learn from about ``max_labels`` labelled documents (labels: doc_id, toxic 0 or 1).

    Features are the words and stems at least ten times as frequent in toxic
    documents, the ``max_features`` most frequent of them.  The labels only say toxic or not, so toxic documents are graded 1
    to ``grades`` - 1 by how many of those features they hold, in equal parts.
    """
    known = labels.select("doc_id", "toxic").where("doc_id is not null and toxic is not null").dropDuplicates(["doc_id"])
    chosen = bounded_sample(known, "doc_id", max_labels)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("_key", _copy_key())
    sample = cut_lineage(sample.dropDuplicates(["_key"]).select("text", "toxic"))

    def count_features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic, clean, n = Counter(), Counter(), [0, 0]
        for f in frames:
            for text, label in zip(f["text"], f["toxic"], strict=True):
                n[int(label)] += 1
                (toxic if label else clean).update(text_features(text))
        names = ["feature", "toxic", "clean"]
        yield pd.DataFrame([("", n[1], n[0])], columns=names)
        features = iter(toxic.keys() | clean.keys())
        while part := list(islice(features, 20_000)):
            yield pd.DataFrame([(k, toxic[k], clean[k]) for k in part], columns=names)

    # Every task reports all its features: one that it saw only in clean texts may be in toxic ones of others.
    sample = sample.repartition(4)
    counts = sample.mapInPandas(give_back(count_features), "feature string, toxic long, clean long").groupBy("feature").sum("toxic", "clean")
    counts = counts.toDF("feature", "toxic", "clean")
    total = counts.where("feature = ''").first()
    if total is None or not total.toxic or not total.clean:
        return ToxicityModel({}, np.full(grades - 1, 5.0))
    lift = (F.col("toxic") / total.toxic) / ((F.col("clean") + 0.5) / total.clean)
    least = max(3, total.toxic // 100)
    rows = counts.where((F.col("feature") != "") & (F.col("toxic") >= least) & (lift >= 10)).orderBy(
        F.col("toxic").desc(), "feature"
    )
    features = {r.feature: i for i, r in enumerate(rows.limit(max_features).collect())}

    def hits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            found = [sorted(features[x] for x in text_features(t) if x in features) for t in f["text"]]
            yield pd.DataFrame({"toxic": f["toxic"], "hits": found})

    table = sample.mapInPandas(give_back(hits), "toxic int, hits array<int>").groupBy("toxic", "hits").count().collect()
    table.sort(key=lambda r: (r.toxic, r.hits))
    table = [r for r in table for _ in range(r["count"])]
    x = np.zeros((len(table), len(features)), np.float32)
    for i, r in enumerate(table):
        x[i, r.hits] = 1
    toxic, n_hits = np.array([r.toxic for r in table]), x.sum(axis=1)
    cuts = np.quantile(n_hits[toxic == 1], np.arange(1, grades - 1) / (grades - 1))
    grade = np.where(toxic == 1, 1 + (n_hits[:, None] > cuts).sum(axis=1), 0)
    weights, thresholds = fit_ordinal(x, grade, grades)
    return ToxicityModel({f: float(weights[i]) for f, i in features.items()}, thresholds)


def grade_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` plus ``severity`` (expected grade), ``grade`` (most likely) and ``toxic``.

    A document is toxic when P(grade > 0) reaches ``threshold``.  Null and empty
    texts have no features and are graded as such.  Columns of ``docs`` with those
    names are replaced.
    """
    new = ["severity", "grade", "toxic"]
    docs = docs.drop(*new)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            above = np.array([shared.value.exceed(t) for t in f["text"]]).reshape(len(f), -1)
            each = -np.diff(np.hstack([np.ones((len(f), 1)), above, np.zeros((len(f), 1))]), axis=1)
            yield f.assign(severity=above.sum(axis=1), grade=each.argmax(axis=1), toxic=above[:, 0] >= threshold)

    schema = StructType(docs.schema.fields[:]).add("severity", "double").add("grade", "integer").add("toxic", "boolean")
    return docs.mapInPandas(score, schema)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents graded toxic by a model learned from ``labels``; null and empty texts stay."""
    model = fit_toxicity(docs, labels)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([bool(shared.value.exceed(t)[0] >= 0.5) for t in texts], dtype=bool)

    @F.pandas_udf("boolean")
    def is_toxic(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return give_back(judge)(batches)

    return docs.where(~is_toxic("text"))
