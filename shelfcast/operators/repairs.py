"""What cleaning changed in the raw extracts: every value it filled or corrected and every row it dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.operators import cleaning
from shelfcast.operators.common import union_all
from shelfcast.sources.extracts import Extracts

# Equal log rows are written out in arrays of at most this many, so an often repeated row needs little memory.
BLOCK = 10_000


def _entry(change: Column, column: str | None, old: Column, new: Column, is_text: bool, times: Column) -> Column:
    nothing = F.lit(None)
    texts, numbers = ((old, new), (nothing, nothing)) if is_text else ((nothing, nothing), (old, new))
    return F.struct(
        change.alias("change"),
        F.lit(column).cast("string").alias("column_name"),
        *[c.cast("string").alias(name) for c, name in zip(texts, ("old_text", "new_text"), strict=True)],
        *[c.cast("double").alias(name) for c, name in zip(numbers, ("old_number", "new_number"), strict=True)],
        times.cast("long").alias("times"),
    )


def table_repairs(table: str, raw: DataFrame, cleaned: list[Column], copies: Column | None = None) -> DataFrame:
    """Log rows of one table, whose ``cleaned`` columns are named like the ``raw`` ones they replace.

    ``copies`` says how many raw rows each row stands for; all but one of them were dropped.
    """
    both = raw.select("*", F.struct(*cleaned).alias("_clean"))
    one, entries = F.lit(1), []
    for field in both.schema["_clean"].dataType:
        old, new = F.col(field.name), F.col("_clean")[field.name]
        # Cleaning leaves dates alone, and they fit neither pair of values.
        if not isinstance(field.dataType, T.DateType):
            change = F.when(old.isNull(), "filled").otherwise("corrected")
            entry = _entry(change, field.name, old, new, isinstance(field.dataType, T.StringType), one)
            entries.append(F.when(~old.eqNullSafe(new), entry))
    if copies is not None:
        none = F.lit(None)
        entries.append(F.when(copies > 1, _entry(F.lit("dropped"), None, none, none, True, copies - 1)))
    own = [F.col(c).alias(c) if c in raw.columns else F.lit(None).cast(t).alias(c) for c, t in (("date", "date"), ("sku_id", "string"))]
    found = both.select(*own, F.inline(F.filter(F.array(*entries), lambda e: e.isNotNull())))
    blocks = found.withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((F.col("times") - 1) / BLOCK))))
    size = F.least(F.col("times") - F.col("_block") * BLOCK, F.lit(BLOCK)).cast("int")
    rows = blocks.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), size)))
    return rows.select(
        F.lit(table).alias("table_name"), "date", "sku_id", "change", "column_name", "old_text", "new_text", "old_number", "new_number"
    )


def repair_log(extracts: Extracts) -> DataFrame:
    """One row per raw value that cleaning changed, and one per sales or master row dropped as a repeat.

    ``change`` is filled (the raw value was null), corrected or dropped.  ``date`` and ``sku_id`` are the raw
    row's own.  Repeats are counted before they are logged, so one row repeated many times stays cheap.
    """
    sales = extracts.sales.groupBy(*cleaning.SALES_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return union_all([
        table_repairs("sales", sales, cleaning.repair_columns(), F.col("copies")),
        table_repairs("sku_master", cleaning.first_master_rows(extracts.sku_master), cleaning.master_columns(), F.col("copies")),
        table_repairs("calendar", extracts.calendar, cleaning.calendar_columns()),
        table_repairs("inventory", extracts.inventory, cleaning.inventory_columns(extracts.inventory)),
    ])


def repair_counts(log: DataFrame) -> DataFrame:
    """Number of log rows per table, column and change."""
    return log.groupBy("table_name", "column_name", "change").agg(F.count(F.lit(1)).alias("repairs"))
