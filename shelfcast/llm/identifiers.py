"""Personal identifiers in text: fixed patterns, and more found by their context.

The fixed patterns give seed entities.  The words beside them induce lexical patterns;
a pattern is as good as the entities it surrounds, an entity as good as its patterns,
and a few turns of scoring that graph decide which further words with digits or an at
sign are identifiers.  Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text import SPACES
from shelfcast.operators.common import cut_lineage

# Possessive repeats and the look-behind only spare the matcher useless attempts.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
NEEDS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
OTHER = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"
CONTEXT = 30


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: p.rlike("^0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _located(text: Column, pattern: str) -> Column:
    """Every match with its place (code points, end exclusive) and the text just before and after it."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    both = F.transform(
        found,
        lambda value, i: F.struct(
            value.alias("value"),
            F.length(F.get(between, i)).alias("gap"),
            F.right(F.get(between, i), F.lit(CONTEXT)).alias("before"),
            F.left(F.get(between, i + 1), F.lit(CONTEXT)).alias("after"),
        ),
    )
    kind = "array<struct<start:int,end:int,value:string,before:string,after:string>>"
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans"))

    def step(seen: Column, m: Column) -> Column:
        start = seen["at"] + m["gap"]
        end = start + F.length(m["value"])
        span = F.struct(start.alias("start"), end.alias("end"), m["value"].alias("value"), m["before"].alias("before"), m["after"].alias("after"))
        return F.struct(end.alias("at"), F.concat(seen["spans"], F.array(span)).alias("spans"))

    return F.aggregate(both, empty, step, lambda seen: seen["spans"])


def locate_identifiers(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``_row``, ``_base`` (spans of the fixed patterns by start, then kind) and ``_other`` (further candidates)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    has_digit = text.rlike("[0-9]")
    none = "array<struct<start:int,kind_no:int,end:int,kind:string,value:string,before:string,after:string>>"

    def spans_of(no: int, kind: str) -> Column:
        def tagged(s: Column) -> Column:
            tags = {"start": s["start"], "kind_no": F.lit(no), "end": s["end"], "kind": F.lit(kind)}
            rest = {c: s[c] for c in ("value", "before", "after")}
            return F.struct(*[v.alias(k) for k, v in {**tags, **rest}.items()])

        ready = F.contains(text, F.lit(NEEDS[kind])) if NEEDS[kind] else has_digit
        ready = ready if kind == "email" else ready & has_digit
        spans = F.transform(F.filter(_located(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"])), tagged)
        return F.when(ready, spans).otherwise(F.array().cast(none))

    parts = [spans_of(no, kind) for no, kind in enumerate(KINDS)]
    based = docs.withColumn("_base", F.sort_array(F.concat(*parts)))
    others = F.filter(
        _located(text, OTHER),
        lambda s: ~F.exists("_base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])),
    )
    ready = has_digit | F.contains(text, F.lit("@"))
    return based.withColumn("_other", F.when(ready, others)).withColumn("_row", F.monotonically_increasing_id())


def _occurrences(located: DataFrame) -> DataFrame:
    """One row per span and neighbouring word: _row, start, end, value, kind (null: unknown), pattern."""
    fields = ["start", "end", "value", "before", "after"]
    base = located.select("_row", F.explode("_base").alias("s")).select("_row", *[f"s.{c}" for c in fields], "s.kind")
    other = located.select("_row", F.explode("_other").alias("s")).select("_row", *[f"s.{c}" for c in fields], F.lit(None).cast("string").alias("kind"))
    word = r"[^\x20\x09-\x0D]+"
    left = F.regexp_extract(F.rtrim(F.col("before"), F.lit(SPACES)), f"({word})$", 1)
    right = F.regexp_extract(F.ltrim(F.col("after"), F.lit(SPACES)), f"^({word})", 1)
    patterns = F.array(F.concat(F.lit("after "), F.lower(left)), F.concat(F.lit("before "), F.lower(right)))
    rows = base.unionByName(other).withColumn("pattern", F.explode(patterns)).drop("before", "after")
    return rows.where(~F.col("pattern").isin("after ", "before "))


def discover(located: DataFrame, turns: int = 3, support: int = 5, confidence: float = 0.8) -> DataFrame:
    """(_row, start, end, kind) of candidates that confident patterns surround.

    A pattern's confidence in a kind is the belief in that kind summed over its
    distinct entities, over their number plus one, so copies of a text add nothing.
    ``support`` is the least sum.  Entities found in one turn are evidence in the next.
    """
    rows = cut_lineage(_occurrences(located))
    graph = cut_lineage(rows.groupBy("pattern", "value").agg(F.max("kind").alias("kind")))
    sizes = graph.groupBy("pattern").agg(F.count("*").alias("n"))
    believed = graph.where("kind is not null").select("value", "kind").distinct().withColumn("belief", F.lit(1.0))
    seeds, good = believed, None
    for _ in range(turns):
        scored = graph.select("pattern", "value").join(believed, "value").groupBy("pattern", "kind").agg(F.sum("belief").alias("sum"))
        scored = scored.join(sizes, "pattern").withColumn("confidence", F.col("sum") / (F.col("n") + 1))
        good = cut_lineage(scored.where((F.col("sum") >= support) & (F.col("confidence") >= confidence)).select("pattern", "kind", "confidence"))
        if good.isEmpty():
            break
        new = graph.where("kind is null").select("pattern", "value").join(good, "pattern")
        new = new.groupBy("value", "kind").agg(F.max("confidence").alias("belief"))
        believed = cut_lineage(seeds.unionByName(new.join(seeds.select("value"), "value", "left_anti")))
    found = rows.where("kind is null").drop("kind").join(good, "pattern")
    return found.groupBy("_row", "start", "end").agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind"))


def find_identifiers(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every row of ``docs``, ``base`` and ``spans``: arrays of (start, kind_no, end, kind).

    ``base`` holds the matches of the fixed patterns, ``spans`` those and the
    discovered ones; both are ordered by start, then kind.  Null text counts as empty.
    """
    located = locate_identifiers(docs)
    located = cut_lineage(located.select(*keep, "_row", "_base", "_other"))
    number = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).cast("int") - 1
    new = discover(located).select("_row", F.struct("start", number.alias("kind_no"), "end", "kind").alias("s"))
    new = new.groupBy("_row").agg(F.collect_list("s").alias("_new"))
    slim = F.transform("_base", lambda s: F.struct(s["start"].alias("start"), s["kind_no"].alias("kind_no"), s["end"].alias("end"), s["kind"].alias("kind")))
    joined = located.join(new, "_row", "left").withColumn("base", slim)
    spans = F.when(F.col("_new").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", "_new")))
    return joined.select(*keep, "base", spans.alias("spans"))


def span_list(spans: str) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_identifiers(docs: DataFrame) -> DataFrame:
    """``docs`` with every identifier in ``text`` replaced by its kind in angle brackets; other columns stay.

    Null texts stay null.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    found = find_identifiers(docs.select(others.alias("doc"), "text"), ["doc", "text"])
    text = F.col("text")

    def step(done: Column, s: Column) -> Column:
        before = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        next_text = F.concat(done["out"], before, F.lit("<"), s["kind"], F.lit(">"))
        inside = s["start"] < done["at"]
        return F.struct(
            F.greatest(done["at"], s["end"]).alias("at"), F.when(inside, done["out"]).otherwise(next_text).alias("out")
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate("spans", start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    new = F.when(F.size("spans") > 0, masked).otherwise(text)
    return found.select(*[new.alias("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
