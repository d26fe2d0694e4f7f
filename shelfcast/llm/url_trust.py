"""URL filter: explicit rules, and for the rest the trust that hosts pass on by links.

Personalised PageRank spreads trust from hosts whose pages the rules allow along the
links, and distrust from hosts whose pages they block against the links: who links to
a bad host is suspect.  A host is blocked when its distrust outweighs its trust.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.common import cut_lineage

LINK = r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def split_url(url: Column) -> tuple[Column, Column]:
    """(host, path): both empty for a null url or one without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^([^/?#]*)", 1)
    return lower_ascii(host), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def match_rule(rules: dict[str, str]) -> Column:
    """The longest rule (host and path as one string) that fits ``host`` and ``path``; null if none does."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host = rule.split("/", 1)[0]
        same = (F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host))
        fitting = F.when(same & F.startswith(F.col("path"), F.lit(rule[len(host) :])), rule).otherwise(fitting)
    return fitting


def host_links(pages: DataFrame) -> DataFrame:
    """(a, b, links): links from pages (host, html) to other hosts, counted."""
    target = F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))))
    links = pages.where("host <> '' and html is not null").select(F.col("host").alias("a"), target.alias("b"))
    links = links.withColumn("b", lower_ascii(F.col("b"))).where("a <> b")
    return links.groupBy("a", "b").agg(F.count("*").alias("links"))


def spread(links: DataFrame, seeds: DataFrame, tolerance: float, damping: float) -> DataFrame:
    """(host, score): personalised PageRank of ``seeds`` (host, seed) along ``links`` (a, b, links).

    Scores only grow from turn to turn, each turn by at most ``damping`` of what the turn
    before added.  The last turn is the one that adds no more than ``tolerance`` to the sum
    of all scores, so the number of turns is bounded however long a chain of links is.
    """
    out = links.groupBy("a").agg(F.sum("links").alias("all"))
    weighted = cut_lineage(links.join(out, "a").select("a", "b", (F.col("links") / F.col("all")).alias("weight")))
    scores = seeds.select("host", F.col("seed").alias("score")).where("score > 0")
    if weighted.isEmpty():
        return scores
    base = seeds.select("host", ((1 - damping) * F.col("seed")).alias("score"))
    scores = base.where("score > 0")
    while True:
        passed = weighted.join(scores, F.col("a") == F.col("host")).select(F.col("b").alias("host"), (damping * F.col("weight") * F.col("score")).alias("score"))
        new = base.unionByName(passed).withColumn("before", F.lit(0.0))
        old = scores.select("host", F.lit(0.0).alias("score"), F.col("score").alias("before"))
        both = new.unionByName(old).groupBy("host").agg(F.sum("score").alias("score"), F.sum("before").alias("before"))
        both = cut_lineage(both.where("score > 0"))
        scores = both.select("host", "score")
        grown = both.agg(1 - F.sum("before") / F.sum("score")).first()[0]
        if grown is None or grown <= tolerance:
            return scores


def judge_urls(pages: DataFrame, rules: dict[str, str], tolerance: float = 1e-6, damping: float = 0.85, ratio: float = 1.0) -> DataFrame:
    """page_id, host, path, rule, verdict, trust, distrust for every row of ``pages`` (page_id, url, html).

    ``rules`` maps host and path prefixes to ``allow`` or ``block``; the longest
    fitting rule decides.  Other pages are blocked if their host's distrust exceeds
    ``ratio`` times its trust.  A host's seeds are the shares of its pages that the
    rules allow and block.  Pages without a host, or of hosts nothing is known of, are allowed.
    """
    host, path = split_url(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    verdict = F.element_at(F.create_map(*[F.lit(x) for kv in rules.items() for x in kv]), F.col("rule")) if rules else F.lit(None)
    ruled = split.withColumn("rule", match_rule(rules)).withColumn("ruled", verdict.cast("string"))
    seeds = cut_lineage(
        ruled.where("host <> ''").groupBy("host").agg(
            (F.count_if(F.col("ruled") == "allow") / F.count("*")).alias("good"),
            (F.count_if(F.col("ruled") == "block") / F.count("*")).alias("bad"),
        )
    )
    links = cut_lineage(host_links(split))
    trust = spread(links, seeds.select("host", F.col("good").alias("seed")), tolerance, damping)
    back = links.select(F.col("b").alias("a"), F.col("a").alias("b"), "links")
    distrust = spread(back, seeds.select("host", F.col("bad").alias("seed")), tolerance, damping)
    hosts = trust.withColumnRenamed("score", "trust").join(distrust.withColumnRenamed("score", "distrust"), "host", "full")
    hosts = hosts.na.fill(0.0, ["trust", "distrust"])
    judged = ruled.drop("html").join(hosts, "host", "left").na.fill(0.0, ["trust", "distrust"])
    by_links = F.when(F.col("distrust") > ratio * F.col("trust"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", by_links).alias("verdict"), "trust", "distrust")
