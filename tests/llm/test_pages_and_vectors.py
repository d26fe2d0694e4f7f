"""URL trust and nearest neighbours on small made-up tables."""

from __future__ import annotations

import numpy as np

from shelfcast.llm import nearest, url_trust


def test_rules_and_link_trust(spark):
    link = '<a href="https://{}/x">'
    rows = [
        (1, "https://Good.example/a?b", link.format("friend.example")),
        (2, "http://bad.example", ""),
        (3, "https://friend.example/", None),
        (4, "https://farm.example/p#q", link.format("bad.example")),
        (5, None, None),
        (6, "no scheme", ""),
        (7, "https://sub.good.example/private/1", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = {"good.example/": "allow", "good.example/private/": "block", "bad.example": "block"}
    got = {r.page_id: r for r in url_trust.judge_urls(pages, rules).collect()}
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("good.example", "/a", "good.example/", "allow")
    assert got[3].verdict == "allow" and got[3].trust > 0
    assert got[4].verdict == "block" and got[4].path == "/p"
    assert (got[5].host, got[5].path, got[6].host) == ("", "", "")
    assert (got[7].rule, got[7].verdict) == ("good.example/private/", "block")
    assert url_trust.judge_urls(pages.limit(0), rules).count() == 0


def test_trust_reaches_distant_hosts(spark):
    hosts = [f"h{i}.example" for i in range(12)]
    rows = [(i, f"http://{h}/", f'<a href="http://{b}/">') for i, (h, b) in enumerate(zip(hosts, [*hosts[1:], "bad.example"], strict=True))]
    pages = spark.createDataFrame([*rows, (99, "http://bad.example/", "")], "page_id long, url string, html string")
    got = url_trust.judge_urls(pages, {"bad.example": "block"}).collect()
    assert {r.verdict for r in got} == {"block"}
    # Two hosts that link each other: the sum over all walks is known.
    links = spark.createDataFrame([("a", "b", 1), ("b", "a", 1)], "a string, b string, links long")
    seeds = spark.createDataFrame([("a", 1.0), ("b", 0.0)], "host string, seed double")
    scores = {r.host: r.score for r in url_trust.spread(links, seeds, 1e-2, 0.5).collect()}
    assert abs(scores["a"] - 2 / 3) < 0.02 and abs(scores["b"] - 1 / 3) < 0.02


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1500, 8))
    x[200:500] = x[200]  # many equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(2000, None), (2050, [0.0] * 8), (2100, [float("nan")] + [1.0] * 7), (2150, [None] + [1.0] * 7), (2200, [1.0])]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(vectors, "vec_id % 50 = 0", shard_rows=600, query_rows=20).orderBy("query_id", "rank").collect()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    for q in range(0, 1500, 50):
        cosine = np.round(unit @ unit[q], 12)
        cosine[q] = -2
        best = np.lexsort((np.arange(1500), -cosine))[:5]
        assert [r.vec_id for r in found if r.query_id == q] == best.tolist()
    assert {r.query_id for r in found} == set(range(0, 1500, 50))
    assert nearest.nearest_neighbours(vectors.limit(0), "vec_id % 50 = 0").count() == 0


def test_ties_go_to_the_smaller_id(spark):
    # Sixty vectors at the same angle to the query, and scaled copies of one vector.
    rows = [(0, [1.0, 0.0, 0.0])] + [(i, [1.0, float(np.cos(i)), float(np.sin(i))]) for i in range(1, 61)]
    rows += [(50 + 50 * 100, [0.0, 0.0, -1.0])] + [(100 + i, [0.0, 0.1 * (70 - i), -0.3 * (70 - i)]) for i in range(50)]
    rows += [(1, rows[1][1])]
    found = nearest.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id in (0, 5050)")
    by_query = {}
    for r in found.orderBy("query_id", "rank").collect():
        by_query.setdefault(r.query_id, []).append(r.vec_id)
    assert by_query == {0: [1, 2, 3, 4, 5], 5050: [100, 101, 102, 103, 104]}
