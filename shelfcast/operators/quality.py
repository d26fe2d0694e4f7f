"""Data-quality profiling of the raw extracts and of the finished feature table.

The checks run on the raw tables, before cleaning, and only report: no finding
ever stops the feature job.  Each check is one aggregation pass; wide results
are unpivoted with ``inline`` rather than by unioning one query per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.functions.columns import monday, utc_date
from shelfcast.operators.common import cut_lineage, union_all
from shelfcast.sources import schemas
from shelfcast.sources.extracts import Extracts

# Profile of the weekly table excludes the indicator columns.
PROFILE_COLUMN_COUNT = 32


def _declared(short: str) -> list[str]:
    return [f.name for f in schemas.RAW_EXTRACTS[short][1].fields]


# Columns checked for negative values, and the tables whose date range is reported.
NEGATIVE_COLUMNS = {"sales": ["unit_price", "units_sold"], "inventory": ["on_hand_units"]}
DATED_TABLES = ("sales", "calendar")


def table_facts(short: str, df: DataFrame) -> DataFrame:
    """One aggregation pass over a raw table: rows, nulls per declared column, negatives, date range."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null__{c}") for c in _declared(short)]
    aggs += [F.count_if(F.col(c) < 0).alias(f"neg__{c}") for c in NEGATIVE_COLUMNS.get(short, [])]
    if short in DATED_TABLES:
        aggs += [F.min("date").alias("min_date"), F.max("date").alias("max_date")]
    return df.agg(*aggs)


def collect_facts(extracts: Extracts, tables: list[str] | None = None) -> dict:
    """The one-row facts of each table (a fixed number of values, whatever the table size).

    Row, null, negative and date checks all read these rows, so each raw table
    is scanned once for all of them.
    """
    return {short: table_facts(short, df).first() for short, df in extracts.by_name().items() if not tables or short in tables}


def dq_nulls(extracts: Extracts, facts: dict | None = None) -> DataFrame:
    """Rows and nulls per declared column of each raw extract."""
    facts = facts or collect_facts(extracts)
    rows = [
        (short, c, facts[short]["row_count"], facts[short][f"null__{c}"])
        for short in extracts.by_name()
        for c in _declared(short)
    ]
    spark = extracts.sales.sparkSession
    return spark.createDataFrame(rows, "table_name string, column_name string, row_count bigint, null_count bigint")


def dq_duplicates(extracts: Extracts) -> DataFrame:
    """Copies beyond the first of whole declared rows (nulls equal), per raw extract."""
    parts = []
    for short, df in extracts.by_name().items():
        cols = _declared(short)
        groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicate_rows")).select(
                F.lit(short).alias("table_name"), "duplicate_rows"
            )
        )
    return union_all(parts)


def dq_negatives(extracts: Extracts, facts: dict | None = None) -> DataFrame:
    """Negative unit prices and units in sales, negative on-hand stock in inventory."""
    facts = facts or collect_facts(extracts, list(NEGATIVE_COLUMNS))
    rows = [(short, c, facts[short][f"neg__{c}"]) for short, cols in NEGATIVE_COLUMNS.items() for c in cols]
    spark = extracts.sales.sparkSession
    return spark.createDataFrame(rows, "table_name string, column_name string, negative_count bigint")


def dq_date_range(extracts: Extracts, facts: dict | None = None) -> DataFrame:
    """Smallest and largest non-null date of raw sales and of the calendar."""
    facts = facts or collect_facts(extracts, list(DATED_TABLES))
    rows = [(short, facts[short]["min_date"], facts[short]["max_date"]) for short in DATED_TABLES]
    spark = extracts.sales.sparkSession
    return spark.createDataFrame(rows, "table_name string, min_date date, max_date date")


def dq_labels(sku_master: DataFrame) -> DataFrame:
    """Distinct raw ids and the sorted distinct raw category spellings of the master."""
    return sku_master.agg(
        F.count_distinct("sku_id").alias("unique_skus"),
        F.sort_array(F.collect_set("category")).alias("category_labels"),
    )


def dq_orphans(extracts: Extracts) -> DataFrame:
    """Raw ids of sales or inventory that no raw master row carries, compared exactly."""
    known = extracts.sku_master.select("sku_id").where(F.col("sku_id").isNotNull()).distinct()
    parts = []
    for short, df in (("sales", extracts.sales), ("inventory", extracts.inventory)):
        counts = df.where(F.col("sku_id").isNotNull()).groupBy("sku_id").agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(counts.join(known, "sku_id", "left_anti").select(F.lit(short).alias("table_name"), "sku_id", "row_count"))
    return union_all(parts)


def dq_output_profile(weekly_features: DataFrame, columns: list[str]) -> DataFrame:
    """Shape, SKUs, week range, nulls and SQL type per column of the weekly table."""
    types = {f.name: f.dataType.simpleString().lower() for f in weekly_features.schema.fields}
    nulls = [F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(columns)]
    agg = weekly_features.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("sku_id").alias("n_skus"),
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        *nulls,
    )
    total = sum((F.col(f"n_{i}") for i in range(len(columns))), F.lit(0).cast("long"))
    per_col = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"), F.col(f"n_{i}").alias("null_count"))
            for i, c in enumerate(columns)
        ]
    )
    return agg.select(
        F.inline(per_col),
        "n_rows",
        F.lit(len(columns)).alias("n_columns"),
        "n_skus",
        "first_week",
        "last_week",
        total.alias("total_nulls"),
    )


def _row(table: Column | str, check: str, column: Column | str | None, value: Column) -> list[Column]:
    tc = F.lit(table) if isinstance(table, str) else table
    if column is None:
        cc = F.lit(None).cast("string")
    else:
        cc = F.lit(column) if isinstance(column, str) else column
    return [tc.alias("table_name"), F.lit(check).alias("check_name"), cc.alias("column_name"), value.cast("string").alias("value")]


def dq_report(extracts: Extracts, profile: DataFrame | None = None) -> DataFrame:
    """Every finding as one long (table_name, check_name, column_name, value) table."""
    facts = collect_facts(extracts)
    nulls = dq_nulls(extracts, facts)
    parts = [
        nulls.select("table_name", "row_count").distinct().select(*_row(F.col("table_name"), "rows", None, F.col("row_count"))),
        nulls.select(*_row(F.col("table_name"), "nulls", F.col("column_name"), F.col("null_count"))),
        dq_duplicates(extracts).select(*_row(F.col("table_name"), "duplicates", None, F.col("duplicate_rows"))),
        dq_negatives(extracts, facts).select(*_row(F.col("table_name"), "negatives", F.col("column_name"), F.col("negative_count"))),
    ]
    dates = dq_date_range(extracts, facts)
    parts.append(dates.select(*_row(F.col("table_name"), "min_date", "date", F.date_format("min_date", "yyyy-MM-dd"))))
    parts.append(dates.select(*_row(F.col("table_name"), "max_date", "date", F.date_format("max_date", "yyyy-MM-dd"))))
    labels = dq_labels(extracts.sku_master)
    parts.append(labels.select(*_row("sku_master", "unique_skus", "sku_id", F.col("unique_skus"))))
    parts.append(
        labels.select(F.explode("category_labels").alias("label")).select(*_row("sku_master", "category_label", "category", F.col("label")))
    )
    parts.append(dq_orphans(extracts).select(*_row(F.col("table_name"), "orphan", "sku_id", F.col("sku_id"))))
    if profile is not None:
        parts.append(profile_report_rows(profile))
    return union_all(parts)


def profile_report_rows(profile: DataFrame) -> DataFrame:
    """The feature-table profile as quality-report rows (table ``weekly_features``).

    The profile has one row per column; it is computed once and stored, as every part below reads it.
    """
    profile = cut_lineage(profile)
    head = profile.select("n_rows", "n_skus", "first_week", "last_week", "total_nulls").limit(1)
    return union_all(
        [
            head.select(*_row("weekly_features", "rows", None, F.col("n_rows"))),
            head.select(*_row("weekly_features", "unique_skus", "sku_id", F.col("n_skus"))),
            head.select(*_row("weekly_features", "min_date", "week_start", F.date_format("first_week", "yyyy-MM-dd"))),
            head.select(*_row("weekly_features", "max_date", "week_start", F.date_format("last_week", "yyyy-MM-dd"))),
            head.select(*_row("weekly_features", "nulls", None, F.col("total_nulls"))),
            profile.select(*_row("weekly_features", "profile_nulls", F.col("column_name"), F.col("null_count"))),
            profile.select(*_row("weekly_features", "profile_type", F.col("column_name"), F.col("data_type"))),
        ]
    )


def dq_approx_profile(sales: DataFrame, relative_sd: float = 0.01, accuracy: int = 10_000) -> DataFrame:
    """Per sales week: exact rows, approximate distinct ids and approximate unit quantiles.

    Uses HyperLogLog++ and a quantile sketch, whose memory stays fixed however
    many rows and ids a week holds.  ``relative_sd`` 0.01 keeps the distinct
    estimate well within 5%; ``accuracy`` 10,000 keeps quantile ranks within
    0.01% of the row count.
    """
    return (
        sales.withColumn("week_start", monday("date"))
        .groupBy("week_start")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("sku_id", relative_sd).alias("approx_skus"),
            F.percentile_approx("units_sold", [0.5, 0.95], accuracy).alias("q"),
        )
        .select(
            "week_start",
            "rows",
            F.col("approx_skus").cast("long").alias("approx_skus"),
            F.col("q")[0].cast("double").alias("units_p50"),
            F.col("q")[1].cast("double").alias("units_p95"),
        )
    )


def late_arrival_profile(sales_with_export: DataFrame) -> DataFrame:
    """Rows and units per export week and lateness in whole weeks (0 = first export after the week)."""
    s = sales_with_export.where(F.col("date").isNotNull() & F.col("exported_at").isNotNull())
    export_week = monday(utc_date("exported_at"))
    lag = (F.datediff(export_week, monday("date")) / 7).cast("int") - 1
    return (
        s.select(export_week.alias("export_week"), lag.alias("lag_weeks"), "units_sold")
        .groupBy("export_week", "lag_weeks")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.col("units_sold").cast("decimal(38,9)")).cast("double").alias("units_sold"),
        )
    )


