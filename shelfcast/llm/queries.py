"""The operators applied to whole tables: functions of (spark, folder of Parquet tables)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (
    identifiers,
    jaccard_join,
    language,
    mixing,
    nearest,
    packing,
    quality_rules,
    subword_scores,
    toxicity,
    url_trust,
    vector_codes,
    weak_quality,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; those with crc32(doc_id) mod 4 = 2 are held out of the training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.fit_languages(docs.where(~held_out))
    answered = language.identify_languages(docs.select("doc_id", "text"), model)
    return answered.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document from the weak-label model, and whether to keep it."""
    return weak_quality.score_quality(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    return nearest.nearest_neighbours(_table(spark, folder, "embeddings"), "vec_id % 50 = 0")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity and grade of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels"))
    return toxicity.grade_toxicity(docs, model).drop("text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the 2048-token training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer(), with_ids=False)


def rule_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and the verdict of the rule table."""
    judged = quality_rules.judge_quality(_table(spark, folder, "documents").select("doc_id", "text"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    docs = _table(spark, folder, "documents")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return jaccard_join.near_duplicates(_table(spark, folder, "documents"))


# Host and path prefixes with the verdict they give.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the url of every page, by rule or by the trust of its host."""
    return url_trust.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers in every document: how many of each kind, and where."""
    found = identifiers.find_identifiers(_table(spark, folder, "documents").select("doc_id", "text"), ["doc_id"])
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in identifiers.KINDS]
    digest = F.sha2(identifiers.span_list("base").cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, identifiers.span_list("spans").alias("spans"))


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Code of every vector, its error, and the error of all vectors with its label."""
    coded, codebooks = vector_codes.encode_vectors(_table(spark, folder, "embeddings"), ["vec_id", "label"])
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("same")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; those with crc32(doc_id) mod 7 = 2 are held out of the training."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scored = subword_scores.score_texts(docs, ~held_out, path)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
