"""Operators applied to a folder of tables, against plain Python versions.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries, url_trust

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def holds(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return kind != "phone" or 9 <= len(digits) <= 15


def base_spans(text: str | None) -> list[tuple[int, int, str, int]]:
    found = []
    for rank, (kind, pattern) in enumerate(KINDS.items()):
        found += [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text or "") if holds(kind, m.group())]
    return sorted(found)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(21)
    parts = ["a.b@", "x-y.org", "@", ".", "..", "-", " ", " ", "+", "+1 ", "(", ") ", "10.0.0.1", "255.256.1.1", "007", "12", "4111 1111 1111 1111", "é", "\U0001f600", "\n", "555-010-2030", "call "]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(600)]
    texts += [None, "", "7" * 5000, "1." * 3000, "a@b." * 2000, "+1 555 010 2030 " * 500]
    sources = [None, "b", "a", "Z", "é", "c"]
    rows = [(i, t, rng.choice(["xx", "yy", None]), sources[min(5, int(rng.expovariate(1)))]) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, "no id 10.0.0.1", None, "a")]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    return path


def test_personal_data_equals_plain_patterns(spark, folder):
    texts = {(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    expected = {}
    for doc_id, text in texts:
        spans = base_spans(text)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        counts = [sum(s[2] == kind for s in spans) for kind in KINDS]
        expected[doc_id] = (*counts, hashlib.sha256(listed.encode()).hexdigest(), set(listed.split(",")) - {""})
    got = queries.personal_data(spark, folder).collect()
    assert len(got) == spark.read.parquet(f"{folder}/documents.parquet").count()
    for r in got:
        *counts, digest, listed = expected[r.doc_id]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256] == [*counts, digest], r.doc_id
        assert listed <= set(r.spans.split(","))


def test_targets_of_the_mix_equal_plain_sharing(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    sizes: dict = {}
    for r in docs:
        sizes[r.source] = sizes.get(r.source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, free, target = Fraction(3 * sum(sizes.values()), 2), set(order), {}
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s for s in free if share[s] > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] for s in full} if full else share
        left -= sum(2 * sizes[s] for s in full)
        free = free - full if full else set()
    got = queries.source_mix(spark, folder).collect()
    assert len(got) == len(docs)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(float(target[r.source]))
    for s in order:
        assert abs(sum(r.taken for r in got if r.source == s) - target[s]) <= 64


def test_held_out_documents_never_teach_languages(spark, folder, tmp_path):
    got = queries.document_languages(spark, folder).collect()
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in got)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs.withColumn("lang", F.when(out, "zz").otherwise(F.col("lang"))).write.parquet(f"{tmp_path}/documents.parquet")
    again = queries.document_languages(spark, str(tmp_path)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_trust_equals_power_iteration(spark):
    rng = np.random.default_rng(3)
    n, damping = 40, 0.5
    links = np.triu(rng.integers(0, 3, (n, n)) * (rng.random((n, n)) < 0.1), 1)
    links[20:, :20] += rng.integers(0, 2, (20, 20)) * (rng.random((20, 20)) < 0.1)
    seeds = np.where(rng.random(n) < 0.2, rng.random(n), 0.0)
    passes = links / np.maximum(links.sum(axis=1, keepdims=True), 1)
    exact = np.linalg.solve(np.eye(n) - damping * passes.T, (1 - damping) * seeds)
    table = [(f"h{a}", f"h{b}", int(links[a, b])) for a, b in zip(*np.nonzero(links), strict=True)]
    found = url_trust.spread(
        spark.createDataFrame(table, "a string, b string, links long"),
        spark.createDataFrame([(f"h{i}", float(s)) for i, s in enumerate(seeds)], "host string, seed double"), 1e-6, damping,
    )
    scores = {r.host: r.score for r in found.collect()}
    assert np.allclose([scores.get(f"h{i}", 0.0) for i in range(n)], exact, atol=1e-5)


def test_long_chains_end_after_bounded_turns(spark, monkeypatch):
    turns = []
    monkeypatch.setattr(url_trust, "cut_lineage", lambda df, f=url_trust.cut_lineage: turns.append(1) or f(df))
    links = spark.createDataFrame([(f"h{i}", f"h{i + 1}", 1) for i in range(300)], "a string, b string, links long")
    scores = url_trust.spread(links, spark.createDataFrame([("h0", 1.0)], "host string, seed double"), 1e-3, 0.5)
    assert len(turns) < 15 and scores.count() < 15
