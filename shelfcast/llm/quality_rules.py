"""Rule-based quality filter: a threshold table compiled into one Spark projection.

Every measure is a built-in expression over the whole text, so the filter is a
single narrow pass without user functions or shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text import SPACES, split_words

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from have in is it of on or that the this to was were which with you "
    "auf das dem den der des die ein eine einer für ist mit nicht sich sind und von zu "
    "au aux avec ce dans des du elle est et il la le les ne pas pour que qui sur un une "
    "al como con de del el en es esta las los más no para pero por se su una y"
).split()


@dataclass(frozen=True)
class Rule:
    """Keep a document only while ``measure`` lies in [least, most] (None: open)."""

    measure: str
    least: float | None = None
    most: float | None = None


# Ratios per word unless the name says otherwise.
RULES = (
    Rule("chars_per_word", 2.0, 14.0),
    Rule("symbol_ratio", None, 0.25),
    Rule("stop_word_ratio", 0.02, None),
    Rule("duplicate_line_ratio", None, 0.5),
    Rule("letter_ratio", 0.5, None),
    Rule("upper_char_ratio", None, 0.5),
)


def measure_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus the counts the rules use.

    Null text counts as empty.  Adds ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols`` (``#*$%&|<>``), ``n_lines`` and ``n_dup_lines`` (lines with
    a word; those equal to an earlier one), ``n_repeat_words`` (words inside a
    three-word window that occurs at least twice), ``n_stop_words`` (of 5 bytes at most),
    ``n_letters`` and ``n_upper`` (capital letters).
    """
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    split = docs.withColumns({"_words": split_words(F.col(text)), "_lines": lines})

    def window(word: Column, i: Column) -> Column:
        return F.xxhash64(word, F.get(F.col("_words"), i + 1), F.get(F.col("_words"), i + 2))

    hashes = F.when(F.size("_words") >= 3, F.transform(F.slice("_words", 1, F.size("_words") - 2), window))
    hashed = split.withColumn("_hashes", hashes)
    # Sorting the windows by hash puts equal ones side by side; many texts repeat none.
    windows = F.when(
        F.size(F.array_distinct("_hashes")) < F.size("_hashes"),
        F.sort_array(F.transform("_hashes", lambda key, i: F.struct(key.alias("key"), i.alias("at")))),
    )
    hashed = hashed.withColumn("_windows", windows)

    def repeated(x: Column, i: Column) -> Column:
        w = F.col("_windows")
        return F.coalesce(x["key"] == F.get(w, i - 1)["key"], F.lit(False)) | F.coalesce(
            x["key"] == F.get(w, i + 1)["key"], F.lit(False)
        )

    starts = F.sort_array(F.transform(F.filter("_windows", repeated), lambda x: x["at"]))
    placed = hashed.withColumn("_starts", starts)
    # Each repeated window adds the words up to the next repeated one, three at most.
    covered = F.aggregate(
        F.transform("_starts", lambda x, i: F.least(F.lit(3), F.coalesce(F.get(F.col("_starts"), i + 1) - x, F.lit(3)))),
        F.lit(0),
        lambda total, x: total + x,
    )
    stop = F.filter("_words", lambda x: (F.octet_length(x) <= 5) & F.lower(x).isin(STOP_WORDS))
    return placed.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(t, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
            "n_stop_words": F.size(stop).cast("long"),
            "n_letters": F.length(F.regexp_replace(t, r"\P{L}+", "")).cast("long"),
            "n_upper": F.regexp_count(t, F.lit(r"\p{Lu}")).cast("long"),
        }
    ).drop("_words", "_lines", "_hashes", "_windows", "_starts")


def ratios() -> dict[str, Column]:
    """The measures a rule can name, as expressions over the counts."""
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "chars_per_word": F.col("word_chars") / words,
        "symbol_ratio": F.col("n_symbols") / words,
        "stop_word_ratio": F.col("n_stop_words") / words,
        "duplicate_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "letter_ratio": F.col("n_letters") / chars,
        "upper_char_ratio": F.col("n_upper") / chars,
    }


def compile_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """One boolean expression: true while every rule holds."""
    known, ok = ratios(), F.lit(True)
    for rule in rules:
        value = known[rule.measure]
        if rule.least is not None:
            ok = ok & (value >= rule.least)
        if rule.most is not None:
            ok = ok & (value <= rule.most)
    return ok


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 50) -> DataFrame:
    """``docs`` plus its counts, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than ``min_words`` words (so null and
    empty texts do) or when over half of its words lie in repeated windows; of
    the rest, those are kept that satisfy the threshold table.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measure_text(docs).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & compile_rules(rules))
