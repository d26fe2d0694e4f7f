"""Exact quantiles of many columns without gathering all values in one task.

Spark's exact ``percentile`` merges one map of every distinct value into a
single buffer, which cannot hold a column with billions of distinct values.
Here the exact, linearly interpolated quantile is found in two passes:

1. per column, the row count and two sketch quantiles (``percentile_approx``)
   a few rank-errors below and above the wanted one; the order statistics the
   interpolation needs lie between them;
2. per column, the rows below the lower bound are counted, and the values
   inside the bounds are counted per distinct value; a running count over
   that narrow window (a few rank-errors wide, so bounded by the sketch
   accuracy, not by the data) locates the two order statistics exactly.

If a window should miss its target (the sketch guarantee failing), that
column is redone over its whole range.  Results equal
``percentile(c, q)``: position ``(n - 1) q`` between the order statistics at
its floor and ceiling.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import nan_to_null

# Relative rank error of the sketch; the exact window holds about
# 2 * MARGIN * n / ACCURACY values per column.  Every task hands on a sketch of up to
# ACCURACY values per column.
ACCURACY = 10_000
MARGIN = 3


@dataclass(frozen=True)
class _Target:
    """Where to look for one column's order statistics: positions ``first`` and ``last`` lie within [lo, hi]."""

    column: str
    lo: float
    hi: float
    first: int
    last: int


def _value(column: str) -> Column:
    return nan_to_null(F.col(column).cast("double"))


def _resolve(df: DataFrame, targets: list[_Target]) -> dict[str, tuple[float, float] | None]:
    """Order statistics at the 0-based positions of each target; None if they lie outside its bounds."""
    below = df.agg(*[F.count_if(_value(t.column) < F.lit(t.lo)).alias(f"n{i}") for i, t in enumerate(targets)]).first()
    inside = F.array(*[
        F.struct(F.lit(i).alias("i"), F.when(_value(t.column).between(t.lo, t.hi), _value(t.column)).alias("v"))
        for i, t in enumerate(targets)
    ])
    values = df.select(F.inline(F.filter(inside, lambda x: x["v"].isNotNull()))).groupBy("i", "v").agg(F.count(F.lit(1)).alias("k"))
    running = Window.partitionBy("i").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = values.withColumn("end", F.sum("k").over(running))

    def at(positions: list[int]) -> Column:
        wanted = F.array(*[F.lit(p - n).cast("long") for p, n in zip(positions, below, strict=True)])
        return F.min(F.when(F.col("end") > wanted[F.col("i")], F.col("v")))

    picked = ranked.groupBy("i").agg(at([t.first for t in targets]).alias("first"), at([t.last for t in targets]).alias("last"))
    found = {r["i"]: (r["first"], r["last"]) for r in picked.collect()}
    out = {}
    for i, t in enumerate(targets):
        pair = found.get(i, (None, None))
        out[t.column] = pair if None not in pair and below[i] <= t.first else None
    return out


def exact_quantiles(df: DataFrame, columns: list[str], q: float) -> dict[str, float | None]:
    """Exact interpolated ``q`` quantile of each column's non-null values; None for a column without values."""
    if not columns:
        return {}
    if not 0.0 <= q <= 1.0:
        raise ValueError("q must lie in [0, 1]")
    eps = MARGIN / ACCURACY
    around = F.array(F.lit(max(q - eps, 0.0)), F.lit(min(q + eps, 1.0)))
    stats = df.agg(*[
        F.struct(
            F.count(_value(c)).alias("n"),
            F.percentile_approx(_value(c), around, ACCURACY).alias("b"),
            F.min(_value(c)).alias("min"),
            F.max(_value(c)).alias("max"),
        ).alias(f"s{i}")
        for i, c in enumerate(columns)
    ]).first()
    known = {c: s for c, s in zip(columns, stats, strict=True) if s["n"]}
    result: dict[str, float | None] = {c: None for c in columns}
    if not known:
        return result
    position = {c: (s["n"] - 1) * q for c, s in known.items()}

    def target(c: str, lo: float, hi: float) -> _Target:
        return _Target(c, lo, hi, math.floor(position[c]), math.ceil(position[c]))

    found = _resolve(df, [target(c, *s["b"]) for c, s in known.items()])
    missed = [target(c, known[c]["min"], known[c]["max"]) for c, pair in found.items() if pair is None]
    if missed:
        found.update(_resolve(df, missed))
    for c, (v_lo, v_hi) in found.items():
        pos, first, last = position[c], math.floor(position[c]), math.ceil(position[c])
        result[c] = v_lo if last == first else (last - pos) * v_lo + (pos - first) * v_hi
    return result


def exact_median(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact median of each column (mean of the two middle values on an even count)."""
    return exact_quantiles(df, columns, 0.5)
