"""Operators on documents, against brute force and on odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import identifiers, jaccard_join, language, mixing, packing, quality_rules, toxicity, weak_quality

SCHEMA = "doc_id long, text string, lang string, source string, size string, node string"
ODD = [
    (900, None, None, None, "x", None),
    (901, "", "en", "a", None, "n"),
    (902, " \n\t ", None, None, None, None),
    (903, "one", "en", "b", None, None),
    (904, "one", "en", "b", None, None),
    (904, "one", "en", "b", None, None),
    (None, "no id at all here", "de", None, None, None),
    (905, "x" * 50_000, None, "b", None, None),
    (906, "ab " * 30_000, None, "b", None, None),
]


def prose(rng: random.Random, words: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(5)
    rows, passage = list(ODD), prose(rng, 40)
    for i in range(60):
        base = prose(rng, rng.randint(3, 200)).split()
        if i % 4 == 0:
            base += passage.split()
        rows.append((i * 10, " ".join(base), "en", f"s{i % 3}", None, None))
        for copy in range(i % 4):
            changed = list(base)
            for _ in range(rng.randint(0, 4)):
                changed[rng.randrange(len(changed))] = "Changed"
            rows.append((i * 10 + copy + 1, " ".join(changed), "en", f"s{copy}", None, None))
    return rows


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def classes(rows: list[tuple]) -> list[int | None]:
    sets, label = [shingles(r[1]) for r in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                label = [label[i] if x == label[j] else x for x in label]
    ids: dict[int, int] = {}
    for r, x in zip(rows, label, strict=True):
        if r[0] is not None:
            ids[x] = min(ids.get(x, r[0]), r[0])
    return [ids.get(x) for x in label]


@pytest.mark.parametrize("region_rows", [1000, 3])
def test_near_duplicates_equal_brute_force(spark, corpus, monkeypatch, region_rows):
    monkeypatch.setattr(jaccard_join, "REGION_ROWS", region_rows)
    monkeypatch.setattr(jaccard_join, "PIVOTS", 2)
    got = jaccard_join.near_duplicates(spark.createDataFrame(corpus, SCHEMA)).collect()
    def key(r: tuple) -> tuple:
        return tuple((x is None, x or 0) for x in r)

    expected = [(r[0], len(shingles(r[1])), c) for r, c in zip(corpus, classes(corpus), strict=True)]
    assert sorted(map(tuple, got), key=key) == sorted(expected, key=key)


def test_classes_of_one_template_give_few_links(spark, monkeypatch):
    # Two large classes: pages of one template whose shared text is too short to link them.
    monkeypatch.setattr(jaccard_join, "REGION_ROWS", 50)
    rng = random.Random(12)
    shared, own = prose(rng, 100), [prose(rng, 60), prose(rng, 60)]
    rows = [(i, f"{shared} {own[i % 2]} {prose(rng, 6)}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id % 2, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()} == {(0, 0), (1, 1)}
    sets = [(1, i, jaccard_join.shingle_hashes(t).tolist()) for i, t in rows]
    links = jaccard_join.join_regions(spark.createDataFrame(sets, "region long, node long, shingles array<long>"))
    assert links.where("a <> b").count() <= 12 * len(rows)


def test_pivots_divide_a_chain(spark, monkeypatch):
    # Each set shares most of its numbers with the next ones: a long chain that no single pivot covers.
    monkeypatch.setattr(jaccard_join, "REGION_ROWS", 40)
    compared = []
    monkeypatch.setattr(jaccard_join, "compare_in_blocks", lambda *args, f=jaccard_join.compare_in_blocks: compared.append(args[0].count()) or f(*args))
    sets = [(1, i, list(range(i * 10, i * 10 + 1000))) for i in range(400) if i % 100 >= 30]
    members = spark.createDataFrame(sets, "region long, node long, shingles array<long>")
    labels = jaccard_join.connected_components(jaccard_join.join_regions(members)).collect()
    assert {(r.node, r.label) for r in labels} == {(i, i // 100 * 100 + 30) for _, i, _ in sets}
    assert max(compared, default=0) < 200


def test_texts_without_id_link_documents(spark):
    words = prose(random.Random(8), 200).split()
    chain = [(2, " ".join(words[:80])), (None, " ".join(words[:70])), (1, " ".join(words[:60]))]
    rows = [*chain, (3, " ".join(words[100:160])), (None, " ".join(words[100:165])), (None, " ".join(words[100:165]))]
    assert classes(rows) == [1, 1, 1, 3, 3, 3] and classes([chain[0], chain[2]]) == [2, 1]
    got = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 1), (0, 3), (0, 3), (1, 1), (2, 1), (3, 3)]


def test_one_document_of_each_class_stays(spark, corpus):
    docs = spark.createDataFrame(corpus, SCHEMA)
    kept = jaccard_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.where("doc_id is not null").collect()]
    firsts = {c for r, c in zip(corpus, classes(corpus), strict=True) if r[0] is not None}
    assert sorted(ids) == sorted(firsts)


def test_texts_sharing_an_id_are_judged_apart(spark):
    rng = random.Random(9)
    a, b, c, d, e = (prose(rng, 60) for _ in range(5))
    rows = [(5, a), (5, b), (3, a + " more"), (7, c), (7, d), (7, d), (8, e), (8, e + " more"), (9, d)]
    kept = jaccard_join.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = sorted((r.doc_id, r.text) for r in kept)
    assert len(left) == 5 and {(3, a + " more"), (5, b), (7, c), (7, d)} < set(left) and left[-1][0] == 8


def test_counts_equal_brute_force(spark, corpus):
    rows = [*corpus, (907, "a b c a b c a\n# x\n# x\n\n|&", "en", "s", None, None)]
    got = quality_rules.judge_quality(spark.createDataFrame(rows, SCHEMA).select("doc_id", "text")).collect()
    for r in got:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen: dict[tuple, list[int]] = {}
        for i in range(len(words) - 2):
            seen.setdefault(tuple(words[i : i + 3]), []).append(i)
        repeated = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_packing_round_trip(spark, corpus):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [r for r in corpus if r[0] != 904] + [(908, "It's THE <|ENDOFTEXT|> é. ΑΣ Σ. don't, a.. xİ. \ufb1d. a1. 's. Naïve!?", "en", "s", None, None)]
    rows.append((909, "Ends here.<|endoftext|>And  GOES on <|startoftext|>", "en", "s", None, None))
    pieces = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), path, size=256).collect()
    by_doc: dict = {}
    for p in sorted(pieces, key=lambda p: p.piece):
        assert p.start == len(by_doc.get(p.doc_id, b"")) // 4 and p.ids_crc32 == zlib.crc32(p.ids) and len(p.ids) == 4 * p.length
        by_doc[p.doc_id] = by_doc.get(p.doc_id, b"") + bytes(p.ids)
    for r in rows:
        ids = [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(by_doc[r[0]], "<u4").tolist() == ids
    sequences: dict = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 256
    assert len(sequences) <= 1.05 * sum(sequences.values()) / 256 + 1


def test_mix_reaches_its_targets(spark, corpus):
    docs = spark.createDataFrame(corpus, SCHEMA)
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(corpus) and all(0 <= r.taken <= 2 * r["size"] for r in got)
    total = sum(r["size"] for r in got)
    by_source = {r.source: r for r in got}
    assert sum(r.target for r in by_source.values()) == pytest.approx(1.5 * total)
    for source, r in by_source.items():
        taken = sum(x.taken for x in got if x.source == source)
        assert r.target <= 2 * r.source_size + 1e-6 and abs(taken - r.target) <= 64
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.where("text is null or text = ''").isEmpty()


def test_mix_of_small_sources_and_repeated_ids(spark):
    rng = random.Random(13)
    rows = [(1, prose(rng, rng.randint(1, 9)), f"s{i % 4}") for i in range(50)] + [(2, prose(rng, 12), "tiny"), (None, prose(rng, 20), None)]
    schema = "doc_id long, text string, source string"
    got, again = (sorted(map(str, mixing.mix_sources(spark.createDataFrame(r, schema)).drop("_start").collect())) for r in (rows, rows[::-1]))
    assert got == again
    taken = mixing.mix_sources(spark.createDataFrame(rows, schema)).groupBy("source").agg(F.sum("taken").alias("n"), F.first("target").alias("t")).collect()
    assert all(abs(r.n - r.t) <= 3 for r in taken)


def test_stages_keep_columns_of_any_name(spark, corpus):
    names = ["_id", "_key", "_row", "_size", "base", "spans", "_doc", "doc", "_base", "_block", "toxic", "node", "label"]
    docs = spark.createDataFrame([(*r[:2], r[3]) for r in corpus], "doc_id long, text string, source string")
    docs = docs.select("*", *[F.concat(F.lit(c), F.col("doc_id").cast("string")).alias(c) for c in names])
    labels = spark.createDataFrame([(0, 1), (10, 0)], "doc_id long, toxic int")
    for stage in (lambda d: toxicity.drop_toxic(d, labels), jaccard_join.drop_near_duplicates, identifiers.mask_identifiers, mixing.mixed_documents):
        out = stage(docs)
        assert out.columns == docs.columns and not out.isEmpty()
        assert out.where(" or ".join(f"`{c}` <> concat('{c}', doc_id)" for c in names)).isEmpty()


def test_mixed_texts_have_no_gaps(spark):
    rng = random.Random(7)
    texts = {i: f" {prose(rng, 150)}\n{prose(rng, 150)} " for i in range(90)}
    # Source s9 is a single long document, so both ends of what is taken lie in it.
    rows = [(i, t, f"s{i % 3}") for i, t in texts.items()] + [(99, prose(rng, 2000), "s9")]
    texts[99] = rows[-1][1]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(3):
        taken = {r.doc_id: r.taken for r in mixing.mix_sources(docs, seed).collect()}
        cut: dict[str, set] = {}
        words = dict.fromkeys(texts, 0)
        for r in mixing.mixed_documents(docs, seed).collect():
            assert r.text in texts[r.doc_id]
            words[r.doc_id] += len(r.text.split())
            if r.text != texts[r.doc_id]:
                cut.setdefault(r.source, set()).add(r.doc_id)
        assert words == taken and all(len(ids) <= 2 for ids in cut.values())


def test_identifiers_are_found_and_masked(spark):
    # Invented addresses and numbers.
    text = "Mail a.b@c.example.org, x@y or 10.0.0.1 and 300.1.1.1; +1 (555) 010-2030, 4111 1111 1111 1111."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "é é 10.0.0.1"), (4, "")], "doc_id long, text string")
    found = identifiers.find_identifiers(docs, ["doc_id"]).select("doc_id", identifiers.span_list("base").alias("s"))
    spans = {r.doc_id: r.s for r in found.collect()}
    assert [s.split(":")[0] for s in spans[1].split(",")] == ["email", "ip", "phone", "card"]
    assert spans[2] == "" and spans[3] == "ip:4:12" and spans[4] == ""
    masked = {r.doc_id: r.text for r in identifiers.mask_identifiers(docs).collect()}
    assert masked[1] == "Mail <email>, x@y or <ip> and 300.1.1.1; <phone>, <card>." and masked[2] is None


def test_context_discovers_unseen_identifiers(spark):
    # Invented phone numbers: the word before them gives those without a country code away.
    known = [(i, f"text {i % 7} call +1 555 010 {1000 + i} now") for i in range(30)]
    docs = spark.createDataFrame([*known, (99, "please call 555-010-9999 now")], "doc_id long, text string")
    found = identifiers.find_identifiers(docs, ["doc_id"]).where("doc_id = 99").first()
    assert found.base == [] and [(s.kind, s.start, s.end) for s in found.spans] == [("phone", 12, 24)]


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, 30, letters), lang) for i in range(120) for lang, letters in (("aa", "abcde"), ("bb", "defgh"), ("cc", "ghijk"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id < 80"))
    tested = language.identify_languages(docs.where("doc_id >= 80"), model)
    assert tested.where("lang = lang_pred").count() >= 0.95 * tested.count()
    odd = language.identify_languages(spark.createDataFrame(ODD, SCHEMA), model).collect()
    assert {r.lang_pred for r in odd if not r.text or not r.text.strip()} == {"und"} and len(odd) == len(ODD)
    assert model.decode("½ ² Ⅷ 12_")[0] == "und" and model.decode("½ é")[0] != "und"
    assert language.fit_languages(docs.limit(0)).decode("abc") == ("und", 0.0, True)


def test_a_language_of_copies_is_learned(spark):
    rng = random.Random(6)
    copied = prose(rng, 30, "abcde")
    rows = [(copied, "aa")] * 3000 + [(prose(rng, 30, "ghijk"), "bb") for _ in range(100)]
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"), per_language=20)
    assert model.decode(copied)[0] == "aa" and model.decode(prose(rng, 30, "ghijk"))[0] == "bb"


def test_toxic_words_raise_the_grade(spark):
    # "zork" and its inflections stand for abusive words.
    rng = random.Random(2)
    rows = [(i, prose(rng, 40) + (" zork zorkish" * (i % 20 // 10) + " zorking" if i % 5 == 0 else "")) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    graded = toxicity.grade_toxicity(docs.where("doc_id >= 200"), model).collect()
    assert [r.toxic for r in graded] == [r.doc_id % 5 == 0 for r in graded]
    assert toxicity.drop_toxic(spark.createDataFrame(ODD, SCHEMA), labels).count() == len(ODD)


def test_chance_words_are_no_toxic_features(spark):
    # "zork" stands for an abusive word.  Each "q" word is in 3 of 60 toxic and 5 of 540 clean texts: under tenfold.
    rng = random.Random(10)
    texts = [[*(["zork"] if i < 60 else []), prose(rng, 20)] for i in range(600)]
    chance = ["q" + "".join(rng.choices("rstuvwxyz", k=2)) for _ in range(60)]
    for word in set(chance):
        for i in rng.sample(range(60), 3) + rng.sample(range(60, 600), 5):
            texts[i].insert(0, word)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(600)], "doc_id long, toxic int")
    weights = toxicity.fit_toxicity(docs, labels).weights
    assert "zork" in weights and not set(chance) & set(weights)


def test_weak_labels_separate_junk(spark):
    rng = random.Random(3)
    good = [(i, prose(rng, 60)) for i in range(200)]
    junk = [(1000 + i, " ".join(w + "$$$" for w in prose(rng, 60).split())) for i in range(30)]
    junk += [(2000 + i, prose(rng, 60).upper() + " !!") for i in range(30)]
    scored = weak_quality.score_quality(spark.createDataFrame([*good, *junk], "doc_id long, text string")).collect()
    assert sum(r.kept == (r.doc_id < 1000) for r in scored) >= 0.97 * len(scored)
    assert weak_quality.score_quality(spark.createDataFrame(ODD, SCHEMA)).count() == len(ODD)
    assert weak_quality.score_quality(spark.createDataFrame([], SCHEMA)).count() == 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (
        jaccard_join.near_duplicates(docs), jaccard_join.drop_near_duplicates(docs), quality_rules.judge_quality(docs),
        mixing.mix_sources(docs), mixing.mixed_documents(docs), identifiers.mask_identifiers(docs), packing.pack_documents(docs, path),
        toxicity.drop_toxic(docs, spark.createDataFrame([], "doc_id long, toxic int")),
    ):
        assert result.count() == 0
