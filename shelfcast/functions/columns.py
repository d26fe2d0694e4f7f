"""Column helpers whose obvious Spark spelling gives a different answer.

* ``strip`` removes every kind of leading and trailing white space; ``trim``
  only removes ASCII spaces and leaves tabs and Unicode spaces behind.
* ``title`` capitalises each run of letters; ``initcap`` splits on spaces only,
  so ``t-SHIRT`` would become ``T-shirt`` instead of ``T-Shirt``.
* ``rnd`` rounds half to even on the binary value, the way ``numpy.round`` does;
  Spark's ``round`` rounds half up on the decimal expansion.
* ``clip`` keeps nulls; ``greatest(NULL, 0)`` is 0.
* ``last_valid`` skips nulls; ``max_by`` alone returns the value of the latest
  row even when that value is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java-regex class of white space: ASCII controls \t..\r and \x1c..\x1f (via
# javaWhitespace), every Unicode separator including no-break spaces (\p{Z}),
# and NEXT LINE \x85.
_WS = r"[\p{javaWhitespace}\p{Z}\x{85}]"
_STRIP_PATTERN = rf"^{_WS}+|{_WS}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind; null stays null.

    Text that begins and ends with a visible ASCII character, as nearly all ids do, is not searched.
    """
    text = _col(c)
    clean = F.ascii(text).between(33, 126) & F.ascii(F.right(text, F.lit(1))).between(33, 126)
    return F.when(clean, text).otherwise(F.regexp_replace(text, _STRIP_PATTERN, ""))


def title(c: Column | str) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    Characters that are not letters are left alone and end a run, so
    ``'t-SHIRT'`` gives ``'T-Shirt'`` and ``'toys & games'`` gives
    ``'Toys & Games'``.  Null stays null.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
    )
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def rnd(c: Column | str, digits: int) -> Column:
    """Round half to even at ``digits`` decimals, on the double value."""
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def clip(c: Column | str, lo: float | None = None, hi: float | None = None) -> Column:
    """Limit to ``[lo, hi]``; either bound may be omitted and null stays null."""
    x = _col(c)
    out = x
    if hi is not None:
        out = F.when(x > F.lit(hi), F.lit(hi)).otherwise(out)
    if lo is not None:
        out = F.when(x < F.lit(lo), F.lit(lo)).otherwise(out)
    return out


def last_valid(value: Column | str, order: Column | str) -> Column:
    """Aggregate: the non-null ``value`` with the greatest ``order``; null if none."""
    v = _col(value)
    return F.max_by(v, F.when(v.isNotNull(), _col(order)))


def monday(c: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.trunc(_col(c), "week")


def iso_week(c: Column | str) -> Column:
    """ISO 8601 week number (weeks start on Monday; 2024-12-30 is week 1)."""
    return F.weekofyear(_col(c))


def day_of_week(c: Column | str) -> Column:
    """Weekday number with Monday 0 and Sunday 6."""
    return F.weekday(_col(c))


def utc_date(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))


def nan_to_null(c: Column | str) -> Column:
    """Turn a floating NaN into null so it counts as missing everywhere."""
    x = _col(c)
    return F.nanvl(x, F.lit(None).cast("double"))
