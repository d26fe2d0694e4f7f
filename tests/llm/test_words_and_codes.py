"""Spelling variants, vector codes and subword scores against brute force.  All words and vectors are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfcast.llm import spelling, subword_scores, vector_codes

ODD = [(None, None, "x"), (None, "Abcdefgh abcdefgh", "x"), (900, "", None), (901, " \n", None), (902, "q" * 30_000, "y"), (903, "ab×ézzzzz", "y")]


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1 :] or a[i + 1 :] == b[i + 1 :]


@pytest.mark.parametrize("ratio", [10, 2])
def test_variants_equal_brute_force(spark, ratio):
    rng = random.Random(3)
    counts: Counter = Counter()
    for _ in range(60):
        word = "".join(rng.choices("abcé", k=rng.randint(5, 10)))
        counts[word] += rng.choice([1, 2, 40, 600])
        for _ in range(8):
            i, letter = rng.randrange(len(word)), rng.choice("abcé")
            changed = rng.choice([word[:i] + word[i + 1 :], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1 :]])
            counts[changed] += rng.choice([1, 2, 3, 30])
            word = rng.choice([word, changed])
    counts["a" * 5000] = counts["a" * 5001] = 2
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)]
    kept = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in kept if one_apart(w, v)] for w in kept}
    best = {w: min(v, key=lambda x: (-kept[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if kept[v] >= ratio * kept[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    got = spelling.group_variants(spark.createDataFrame(rows, "word string"), ratio=ratio).collect()
    expected = {w: (n, len(near[w]), form.get(w), kept.get(form.get(w)), root(w)) for w, n in kept.items()}
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in got} == expected and len(got) == len(expected)
    assert len(form) > 20 and any(w in form and form[w] in form for w in form)


def test_letter_runs(spark):
    docs = spark.createDataFrame([*ODD, (1, "Überaus-lange WÖRTER, ABCDEFGÉ short", None)], "doc_id long, text string, word string")
    got = sorted((r.doc_id or 0, r.word) for r in spelling.letter_runs(docs).collect())
    assert got == [(0, "abcdefgh"), (0, "abcdefgh"), (1, "abcdefgÉ"), (1, "Überaus"), (902, "q" * 30_000), (903, "ab×ézzzzz")]
    assert spelling.group_variants(spelling.letter_runs(docs.limit(0))).count() == 0


def lloyd(x: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, errors and codebooks by comparing every part with every entry."""
    x = x.reshape(len(x), parts, -1)
    books = x[:256].swapaxes(0, 1).copy()
    for turn in range(5):
        away = ((x.swapaxes(0, 1)[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        codes = away.argmin(axis=2)
        if turn < 4:
            for p in range(parts):
                for e in set(codes[p]):
                    own = x[codes[p] == e, p]
                    books[p, e] = own.sum(axis=0) // len(own)
    return codes.T, away.min(axis=2).sum(axis=0), books


@pytest.mark.parametrize("rows", [3, 700, 2500])
def test_codes_equal_brute_force(spark, rows):
    rng = np.random.default_rng(rows)
    centres = rng.normal(size=(40, 8))
    x = centres[rng.integers(40, size=rows)] + rng.normal(size=(rows, 8)) * rng.choice([0, 0.01, 0.5], size=(rows, 1))
    x[rows // 2 :: 7] = x[0]
    odd = [(9000, None), (9001, []), (9002, [1.0]), (9003, [float("nan")] + [1.0] * 7), (-1, [None] + [1.0] * 7), (9004, [float("-inf")] * 8)]
    table = [(i, v.tolist(), "c") for i, v in enumerate(x)] + [(*r, None) for r in odd]
    random.Random(1).shuffle(table)
    vectors = spark.createDataFrame(table, "vec_id long, embedding array<double>, code string")
    coded, books = vector_codes.encode_vectors(vectors, ["vec_id"])
    codes, errors, expected = lloyd(np.floor(x * 1024).astype(np.int64), 4)
    got = sorted(map(tuple, coded.collect()))
    assert np.array_equal(books, expected)
    assert got == [(i, bytes(c.tolist()).hex(), e) for i, (c, e) in enumerate(zip(codes, errors.tolist(), strict=True))]


def test_codes_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert vector_codes.encode_vectors(spark.createDataFrame([], schema), ["vec_id", "label"])[0].count() == 0
    # Repeated and missing ids, a length that four does not divide, components beyond the range.
    rows = [(1, [1.0, 2.0, 3.0, 4.0, 5.0], None), (1, [1.0, 2.0, 3.0, 4.0, 5.0], 3), (None, [1e30, -1e30, 0.0, 0.0, 0.0], None)]
    coded, _ = vector_codes.encode_vectors(spark.createDataFrame(rows, schema), ["vec_id", "label"])
    assert sorted((r.vec_id or 0, r.label or 0, r.error) for r in coded.collect()) == [(0, 0, 0), (1, 0, 0), (1, 3, 0)]


def splits(text: str, weights: dict[str, float]) -> float:
    """Probability of ``text`` by trying every split."""
    found = [weights[text[:i]] * splits(text[i:], weights) for i in range(1, len(text) + 1) if text[:i] in weights]
    return sum(found) if text else 1.0


def test_all_splits_count():
    shares = {"a": 0.2, "b": 0.1, "ab": 0.3, "aba": 0.05, "ba": 0.2, "abab": 0.01, "<0xC3>": 0.1, "<0xA9>": 0.04}
    pieces = subword_scores.Pieces({p: math.log(x) for p, x in shares.items()})
    for text in ("a", "ab", "ababab", "bbaabab"):
        assert math.exp(pieces.forward(text)[-1]) == pytest.approx(splits(text, shares))
        held = sum(len(p) * n for p, n in pieces.expected(text).items())
        assert held == pytest.approx(len(text))
    assert math.exp(pieces.forward("aé")[-1]) == pytest.approx(0.2 * 0.1 * 0.04)
    assert pieces.expected("aé") == pytest.approx({"a": 1, "é": 1})
    assert math.isfinite(pieces.forward("ab" * 20_000)[-1])


@pytest.mark.parametrize("head_words", [100_000, 5])
def test_scores_of_texts(spark, monkeypatch, head_words):
    monkeypatch.setattr(subword_scores, "HEAD_WORDS", head_words)
    rng = random.Random(4)
    texts = [(i, " ".join(rng.choices(["The", "cat", "sat,", "on", "a", "mat", "é", "dogs"], k=rng.randint(0, 30))), None) for i in range(40)]
    rows = [*texts, (40, "unseen zebra the", None), texts[3], *ODD]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = subword_scores.score_texts(docs, docs.doc_id < 30, path).collect()
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), " "] for _, t, _ in rows]
    known = Counter(w for (i, *_), ws in zip(rows, tokens, strict=True) if i is not None and i < 30 for w in ws)
    total = sum(known.values())
    expected = [
        (i or 0, len(ws), sum(w in known for w in ws), total, sum(math.log10((known[w] + 1) / (total + len(known) + 1)) for w in ws))
        for (i, *_), ws in zip(rows, tokens, strict=True)
    ]
    found = sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got)
    assert len(found) == len(expected)
    for a, b in zip(found, sorted(expected), strict=True):
        assert a[:4] == b[:4] and a[4] == pytest.approx(b[4])
    score = {r.doc_id: r.score / r.n_tokens for r in got if r.doc_id is not None}
    assert all(s < 0 for s in score.values()) and score[40] < min(score[i] for i, t, _ in texts if t)
    assert subword_scores.score_texts(docs.limit(0), docs.doc_id < 30, path).count() == 0
